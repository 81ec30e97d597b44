"""Batch byte-pair encoding (BPE) of words in a single depth-first traversal of their trie.

Removing the last token from a word's encoding leaves the encoding of the remaining prefix. Each
prefix therefore only needs its last token: the unique token that ends there and would not be merged
with the preceding token (van Antwerpen and Neubeck's incremental BPE). The traversal computes that
token once per trie node, regardless of how many words share the node.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

NO_MERGE_RANK = 2**31


class Branch(NamedTuple):
    """The nodes that a word adds to a trie: its symbols from depth ``fork`` onwards."""

    fork: int
    word: str


def build_trie(words: Iterable[str]) -> list[Branch]:
    """Build a trie from distinct words and return its branches in depth-first order.

    Words are inserted in sorted order, so each one branches off the previous word's path.
    """
    branches, prev_word = [], ""
    for word in sorted(words):
        common_prefix_len = 0
        for char, prev_char in zip(word, prev_word):
            if char != prev_char:
                break
            common_prefix_len += 1
        branches.append(Branch(common_prefix_len, word))
        prev_word = word
    return branches


class Merges:
    """The tokens reachable from an ordered list of BPE merges, ranked in creation order.

    A symbol is a single character of a token string. ``ids`` maps token strings to token ids.
    """

    def __init__(self, ids: Mapping[str, int], merges: Iterable[tuple[str, str]]):
        ranks = {
            token: rank
            for rank, token in enumerate(token for token in ids if len(token) == 1)
        }
        self.halves: list[tuple[int, int] | None] = [None] * len(ranks)
        self.fused: dict[tuple[int, int], int] = {}
        known_tokens = set(ranks)
        for left, right in merges:
            if not known_tokens >= {left, right}:
                raise ValueError(
                    f"{left!r} and {right!r} are merged before both of them are made"
                )
            known_tokens.add(left + right)
            pair = ranks.get(left), ranks.get(right)
            # A merge is unreachable if an earlier one crosses the boundary between its two tokens.
            if None not in pair and self.stay_apart(*pair):
                self.fused[pair] = ranks[left + right] = len(ranks)
                self.halves.append(pair)

        self.ids = [ids[token] for token in ranks]
        self.sizes = [*map(len, ranks)]
        prefixes = {token[: end + 1] for token in ranks for end in range(len(token))}
        # Map each token prefix to the longest token that is a suffix of it.
        self.longest: dict[str, int | None] = {"": None}
        for prefix in sorted(prefixes, key=len):
            self.longest[prefix] = ranks.get(prefix, self._longest_ending(prefix[1:]))
        self.shorter = [self._longest_ending(token[1:]) for token in ranks]

    def _longest_ending(self, suffix: str) -> int | None:
        while suffix not in self.longest:
            suffix = suffix[1:]
        return self.longest[suffix]

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenation of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order to check whether a merge across the boundary would
        apply first. Ties between equal merges go to the leftmost.
        """
        merge_ranks = self.fused
        children = self.halves
        rank_limit = NO_MERGE_RANK
        while merge_ranks.get((left, right), NO_MERGE_RANK) >= rank_limit:
            if not (pair := children[left if left > right else right]):
                return True
            if left > right:
                rank_limit, left = left, pair[1]
            else:
                rank_limit, right = right + 1, pair[0]
        return False

    def encode(self, trie: Sequence[Branch]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word in the trie with its token ids."""
        longest = self.longest
        shorter = self.shorter
        sizes = self.sizes
        # Per node on the current path: its last token and longest suffix that is a token prefix.
        last_tokens, suffixes = [None], [""]
        for depth, word in trie:
            del last_tokens[depth + 1 :], suffixes[depth + 1 :]
            suffix = suffixes[depth]
            for symbol in word[depth:]:
                depth, suffix = depth + 1, suffix + symbol
                while suffix not in longest:
                    suffix = suffix[1:]
                token = longest[suffix]
                while (start := depth - sizes[token]) and not self.stay_apart(
                    last_tokens[start], token
                ):
                    token = shorter[token]
                last_tokens.append(token)
                suffixes.append(suffix)
            reversed_ids = []
            while depth:
                reversed_ids.append(self.ids[last_tokens[depth]])
                depth -= sizes[last_tokens[depth]]
            yield word, reversed_ids[::-1]
