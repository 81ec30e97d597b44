"""Per-language lexicons for the abuse grammar.

A word's class can differ between languages ("die", "du"), so each clause is tagged using the
lexicon that matches the most words. ``OTHER`` lists common words used only for language detection.
Additional insults learned from labelled documents apply to every language.
"""

from collections.abc import Mapping, Sequence

from fleetfold.llm.abuse_grammar import Kind

Lexicon = Mapping[Kind, Sequence[str]]

QUOTES = ['"', "“", "”", "„", "«", "»"]
PAUSE_PUNCTUATION = [",", ":"]

ENGLISH = {
    Kind.INSULT: """asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid worthless""".split(),
    Kind.INTENT: "deserve deserves going gonna i'll ought shall should want we'll will".split(),
    Kind.HARM: "die hurt kill lynch murder punch rape shoot stab strangle torture".split(),
    Kind.TARGET: "ya you you'll you're your yours yourself yourselves".split(),
    Kind.NEGATION: """ain't aren't cannot didn't doesn't don't isn't never nobody not wasn't weren't
        won't wouldn't""".split(),
    Kind.REPORT: "alleged called claimed claims quoted said says shouted told wrote yelled".split(),
    Kind.QUOTE: QUOTES,
    Kind.PAUSE: [*PAUSE_PUNCTUATION, "but"],
    Kind.OTHER: "a an and are as for he i in is it of on she that the this to was with".split(),
}
GERMAN = {
    Kind.INSULT: "abschaum arschloch dumm dummkopf idiot idioten trottel versager".split(),
    Kind.INTENT: "sollst solltest verdienst werde werden will wirst wollen".split(),
    Kind.HARM: "erschießen erstechen erwürgen foltern sterben töten umbringen verprügeln".split(),
    Kind.TARGET: "dein deine dich dir du euch".split(),
    Kind.NEGATION: "kein keine keinen nicht nie niemals niemand".split(),
    Kind.REPORT: "behauptet behauptete nannte rief sagt sagte schrie schrieb".split(),
    Kind.QUOTE: QUOTES,
    Kind.PAUSE: [*PAUSE_PUNCTUATION, "aber", "sondern"],
    Kind.OTHER: "auf bist das den der die ein eine er es ich in ist mit sie und von zu".split(),
}
FRENCH = {
    Kind.INSULT: "abruti connard crétin idiot idiote imbécile minable salaud stupide".split(),
    Kind.INTENT: "allons devrais mérites va vais vas veux".split(),
    Kind.HARM: "crever étrangler frapper mourir poignarder torturer tuer".split(),
    Kind.TARGET: "t'es te toi tu vous".split(),
    Kind.NEGATION: "jamais n'es n'est n'êtes ne pas".split(),
    Kind.REPORT: "affirme crié disait dit écrit prétend traité".split(),
    Kind.QUOTE: QUOTES,
    Kind.PAUSE: [*PAUSE_PUNCTUATION, "mais"],
    Kind.OTHER: "a dans de des du elle en es est et il je la le les pour que qui un une".split(),
}
SPANISH = {
    Kind.INSULT: "cabrón cretino escoria estúpida estúpido gilipollas idiota imbécil".split(),
    Kind.INTENT: "deberías mereces quiero vamos vas voy".split(),
    Kind.HARM: "apuñalar disparar estrangular golpear matar morir torturar".split(),
    Kind.TARGET: "eres sois te tú usted ustedes".split(),
    Kind.NEGATION: "jamás nadie no nunca".split(),
    Kind.REPORT: "afirma afirmó dice dijo escribió gritó llamó".split(),
    Kind.QUOTE: QUOTES,
    Kind.PAUSE: [*PAUSE_PUNCTUATION, "pero", "sino"],
    Kind.PARTICLE: ["a"],
    Kind.OTHER: "con de del el él ella en es la las los para por que se un una y ya".split(),
}
LEXICONS = (ENGLISH, GERMAN, FRENCH, SPANISH)
