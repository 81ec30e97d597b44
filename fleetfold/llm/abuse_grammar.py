"""A grammar of abusive clauses, as a cascade of five weighted transducers over word classes.

The negation and reported-speech transducers annotate the words in their scope. The insult and
threat transducers use those annotations to score abusive words and record the extra weight each
would get if targeted at someone. The target transducer adds that weight when a target is nearby.
"""

from enum import IntEnum
from typing import NamedTuple

from fleetfold.llm.transducers import Arc, Transducer, compose

Kind = IntEnum(
    "Kind",
    "OTHER INSULT INTENT HARM TARGET NEGATION REPORT QUOTE PAUSE PARTICLE",
    start=0,
)


class Word(NamedTuple):
    """A word's class and the annotations added by the transducers."""

    kind: Kind
    force: float = 1.0
    if_aimed: float = 0.0


# Base weight of an insult, and the extra weights for targeted insults and threats.
INSULT_WEIGHT = 1.0
AIMED_INSULT_WEIGHT = 2.0
AIMED_THREAT_WEIGHT = 4.0
# Weight multiplier for words in reported speech.
REPORTED_SPEECH_WEIGHT = 0.2
# Scope size per word class: the number of following words it affects.
NEGATION_REACH = 3
REPORT_REACH = 6
INTENT_REACH = 3
TARGET_REACH = 4


def _update_scope(left: int, word: Word, trigger_kind: Kind, scope_size: int) -> int:
    """Count the non-particle words left in a scope that a trigger opens and a pause closes."""
    if word.kind == trigger_kind:
        return scope_size
    return 0 if word.kind == Kind.PAUSE else max(left - (word.kind != Kind.PARTICLE), 0)


def _negation_transition(left: int, word: Word) -> Arc:
    """Zero the weight of the first abusive word in a negation scope, e.g. "you are not stupid"."""
    if left and word.kind in (Kind.INSULT, Kind.HARM):
        return Arc(0, word._replace(force=0.0))
    return Arc(_update_scope(left, word, Kind.NEGATION, NEGATION_REACH), word)


def _reported_speech_transition(state: tuple[int, bool], word: Word) -> Arc:
    """Down-weight words in a reporting verb's scope, or in a quotation that opens within it."""
    left, in_quote = state
    weighted_word = (
        word._replace(force=word.force * REPORTED_SPEECH_WEIGHT)
        if left or in_quote
        else word
    )
    if in_quote or (left and word.kind == Kind.QUOTE):
        return Arc((0, in_quote != (word.kind == Kind.QUOTE)), weighted_word)
    # A pause ends reported speech unless a quotation follows immediately: 'he said, "..."'.
    if word.kind == Kind.PAUSE:
        return Arc((min(left, 1), False), word)
    return Arc(
        (_update_scope(left, word, Kind.REPORT, REPORT_REACH), False), weighted_word
    )


def _insult_transition(state: None, word: Word) -> Arc:
    """Emit an insult's base weight, even without a target, and record its targeted weight."""
    if word.kind != Kind.INSULT:
        return Arc(state, word)
    annotated_word = word._replace(if_aimed=AIMED_INSULT_WEIGHT * word.force)
    return Arc(state, annotated_word, INSULT_WEIGHT * word.force)


def _threat_transition(left: int, word: Word) -> Arc:
    """Mark a harm verb after an intent word as a threat if targeted, e.g. "will hurt you"."""
    if left and word.kind == Kind.HARM:
        return Arc(0, word._replace(if_aimed=AIMED_THREAT_WEIGHT * word.force))
    return Arc(_update_scope(left, word, Kind.INTENT, INTENT_REACH), word)


def _target_transition(state: tuple[int, float], word: Word) -> Arc:
    """Add an abusive word's targeted weight when a target occurs shortly before or after it."""
    left, pending_weight = state
    if word.kind == Kind.TARGET:
        return Arc((TARGET_REACH, 0.0), word, pending_weight)
    if word.if_aimed and left and not pending_weight:
        return Arc(state, word, word.if_aimed)
    if word.if_aimed:
        return Arc((TARGET_REACH, word.if_aimed), word)
    left = _update_scope(left, word, Kind.TARGET, TARGET_REACH)
    return Arc((left, pending_weight if left else 0.0), word)


ALPHABET = tuple(Word(kind) for kind in Kind)
GRAMMAR = compose(
    Transducer(0, _negation_transition),
    Transducer((0, False), _reported_speech_transition),
    Transducer(None, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer((0, 0.0), _target_transition),
)
