"""Word probabilities marginalised over subword segmentations, and expected subword counts."""

from collections.abc import Iterator, Mapping, Sequence
from math import exp, log1p
from pathlib import Path
from typing import NamedTuple

import numpy as np

WORD_START = "▁"
N_CODE_POINTS = 0x110000
# Approximate number of characters per batch when processing word lattices.
CHARS_AT_ONCE = 2**17
# Words of this length or longer are too rare to benefit from vectorising across words.
LONG_WORD = 512


class Vocabulary(NamedTuple):
    """A trie of subword pieces with natural-log scores.

    Edge ``n`` leads to node ``n + 1``. ``edges`` is sorted ascending and encodes each edge as
    ``parent_node * N_CODE_POINTS + code_point``. ``byte_scores`` provides the byte fallback for
    out-of-vocabulary characters.
    """

    edges: np.ndarray
    node_scores: np.ndarray
    byte_scores: np.ndarray
    longest_piece: int

    @classmethod
    def of(
        cls, pieces: Mapping[str, float], byte_scores: Sequence[float]
    ) -> "Vocabulary":
        """Build a vocabulary from the log probabilities of its pieces and of the 256 bytes."""
        prefixes = {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(["", *sorted_prefixes])}
        edges = [
            nodes[prefix[:-1]] * N_CODE_POINTS + ord(prefix[-1])
            for prefix in sorted_prefixes
        ]
        scores = [pieces.get(prefix, -np.inf) for prefix in nodes]
        arrays = (
            np.array(edges, np.int64),
            np.array(scores),
            np.array(byte_scores, float),
        )
        return cls(*arrays, max(map(len, pieces)))

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model file, normalising probabilities to sum to 1.

        Unigram model scores are log probabilities. BPE scores are only merge ranks, so they are
        converted using Zipf's law (1 / rank). Each byte gets the probability of the rarest piece.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.append(scores, np.full(256, scores.min()))
        scores -= np.logaddexp.reduce(scores)
        return cls.of(dict(zip(model.id_to_piece(ids), scores)), scores[-256:])

    def log_marginals(self, words: Sequence[str]) -> np.ndarray:
        """Return the log marginal probability of each word, prefixed with ``WORD_START``."""
        short_words = ["" if len(word) >= LONG_WORD else word for word in words]
        marginals = np.concatenate(
            [np.empty(0), *map(self._forward, _batch_words(short_words))]
        )
        for i, word in enumerate(words):
            if len(word) >= LONG_WORD:
                marginals[i] = self._forward_alone(word)
        return marginals

    def expected_uses(self, words: Sequence[str]) -> np.ndarray:
        """Return expected counts over all segmentations: one per trie node, then one per byte.

        Long words are split into chunks of ``LONG_WORD`` characters rather than truncated.
        """
        chunks = [
            text[start : start + LONG_WORD]
            for text in (WORD_START + word for word in words)
            for start in range(0, len(text), LONG_WORD)
        ]
        zero_counts = np.zeros(len(self.node_scores) + len(self.byte_scores))
        return sum(map(self._forward_backward, _batch_words(chunks)), zero_counts)

    def reweighted(self, uses: np.ndarray) -> "Vocabulary":
        """Return a copy with probabilities re-estimated from ``expected_uses`` counts.

        The current probabilities act as a prior with a total weight of one pseudocount per piece,
        so no word gets zero probability.
        """
        scores = np.append(self.node_scores, self.byte_scores)
        with np.errstate(divide="ignore"):
            scores = np.logaddexp(
                np.log(uses), scores + np.log(np.isfinite(scores).sum())
            )
        node_scores, byte_scores = np.split(
            scores - np.logaddexp.reduce(scores), [len(self.node_scores)]
        )
        return self._replace(node_scores=node_scores, byte_scores=byte_scores)

    def _forward_backward(self, texts: Sequence[str]) -> np.ndarray:
        """Compute expected counts from the posterior probability of each lattice arc."""
        lengths = np.array([len(text) for text in texts])
        chars = _to_code_points("".join(texts))
        starts = np.cumsum(lengths) - lengths
        text_ids = np.repeat(np.arange(len(texts)), lengths)
        positions = np.arange(len(chars)) - starts[text_ids]
        nodes = self._nodes(chars)
        arcs = self._scores(chars, nodes)
        offsets, ends = np.nonzero(
            np.isfinite(arcs) & (np.arange(len(arcs))[:, None] <= positions)
        )
        order = np.argsort(positions[ends].astype(np.uint16), kind="stable")
        offsets, ends = offsets[order], ends[order]

        # A text of n characters has n + 1 states. Each step handles arcs ending at one position.
        scores = arcs[offsets, ends]
        heads = ends + text_ids[ends] + 1
        tails = heads - offsets - 1
        start_states = starts + np.arange(len(texts))
        boundaries = np.cumsum(np.bincount(positions[ends]))[:-1]
        steps = list(
            zip(*(np.split(array, boundaries) for array in (tails, heads, scores)))
        )
        alpha, beta = np.full((2, len(chars) + len(texts)), -np.inf)
        alpha[start_states] = 0
        for tail, head, score in steps:
            np.logaddexp.at(alpha, head, alpha[tail] + score)
        beta[start_states + lengths] = -alpha[start_states + lengths]
        for tail, head, score in reversed(steps):
            np.logaddexp.at(beta, tail, beta[head] + score)

        posteriors = np.exp(alpha[tails] + scores + beta[heads])
        arc_nodes = nodes[offsets, ends]
        is_piece = np.isfinite(self.node_scores[arc_nodes])
        n_nodes = len(self.node_scores)
        counts = np.bincount(
            arc_nodes, posteriors * is_piece, n_nodes + len(self.byte_scores)
        )
        unknown_chars, inverse = np.unique(chars[ends[~is_piece]], return_inverse=True)
        for char, count in zip(
            unknown_chars, np.bincount(inverse, posteriors[~is_piece])
        ):
            np.add.at(counts[n_nodes:], list(chr(char).encode()), count)
        return counts

    def _forward_alone(self, word: str) -> float:
        """Run the forward algorithm on a single word, one arc at a time."""
        text, alpha = WORD_START + word, [0.0]
        for start in range(0, len(text), CHARS_AT_ONCE):
            overlap = min(start, self.longest_piece)
            alpha = alpha[-self.longest_piece :]
            arcs = self._arcs(text[start - overlap : start + CHARS_AT_ONCE])[
                :, overlap:
            ].T
            ends, offsets = np.nonzero(np.isfinite(arcs))
            for offset, score in zip(offsets.tolist(), arcs[ends, offsets].tolist()):
                if not offset:
                    alpha.append(alpha[-1] + score)
                    continue
                total = alpha[-1]
                path_score = alpha[-2 - offset] + score
                alpha[-1] = max(total, path_score) + log1p(
                    exp(-abs(total - path_score))
                )
        return alpha[-1]

    def _forward(self, words: Sequence[str]) -> np.ndarray:
        """Run the forward algorithm vectorised across words, one character position at a time."""
        lengths = np.array([len(word) + 1 for word in words])
        arcs = self._arcs(WORD_START + WORD_START.join(words))

        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        marginals = np.empty(len(words))
        # Row k is the log probability of the prefix ending k characters back. States before the
        # start of a word are -inf, so arcs that cross a word boundary contribute nothing.
        alpha = np.full((len(arcs), len(words)), -np.inf)
        alpha[0] = 0
        for position, n_active in enumerate(
            len(words) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            path_scores = alpha[:, :n_active] + arcs[:, starts[:n_active] + position]
            max_scores = path_scores.max(axis=0)
            marginals[:n_active] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
            alpha = np.vstack([marginals[:n_active], alpha[:-1, :n_active]])
        return marginals[np.argsort(order)]

    def _arcs(self, text: str) -> np.ndarray:
        """Return arc scores, where [k, i] scores the piece of length k + 1 ending at index i."""
        chars = _to_code_points(text)
        return self._scores(chars, self._nodes(chars))

    def _nodes(self, chars: np.ndarray) -> np.ndarray:
        """Look up the trie node of each substring.

        Entry [k, i] is the node for the k + 1 characters ending at index i, or the root if absent.
        """
        levels = []
        ends = np.arange(len(chars))
        nodes = np.zeros(len(chars), np.int64)
        while len(ends):
            edge_keys = nodes * N_CODE_POINTS + chars[ends]
            edge_ids = np.searchsorted(self.edges, edge_keys).clip(
                max=len(self.edges) - 1
            )
            exists = self.edges[edge_ids] == edge_keys
            ends, nodes = ends[exists], edge_ids[exists] + 1
            levels.append(np.zeros(len(chars), np.int32))
            levels[-1][ends] = nodes
            nodes = nodes[ends + 1 < len(chars)]
            ends = ends[ends + 1 < len(chars)] + 1
        return np.array(levels)

    def _scores(self, chars: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        arcs = self.node_scores.take(nodes)
        is_unknown = np.isinf(arcs[0])
        unknown_chars, inverse = np.unique(chars[is_unknown], return_inverse=True)
        fallback_scores = [
            self.byte_scores[list(chr(char).encode())].sum() for char in unknown_chars
        ]
        arcs[0][is_unknown] = np.array(fallback_scores)[inverse]
        return arcs


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _batch_words(words: Sequence[str]) -> Iterator[Sequence[str]]:
    """Split words into batches of about ``CHARS_AT_ONCE`` characters."""
    ends = np.cumsum([len(word) + 1 for word in words])
    boundaries = [0, *np.flatnonzero(np.diff(ends // CHARS_AT_ONCE)) + 1, len(words)]
    return (words[start:end] for start, end in zip(boundaries, boundaries[1:]) if end)
