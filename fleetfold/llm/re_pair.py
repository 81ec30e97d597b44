"""Re-Pair compression (Larsson and Moffat, 2000) of multiple sequences with a shared grammar."""

from collections import defaultdict
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise
from typing import NamedTuple


class Grammar(NamedTuple):
    """A grammar where symbol ``n_terminals + n`` expands to two earlier symbols, ``rules[n]``."""

    rules: list[tuple[int, int]]
    sequences: list[list[int]]


def re_pair(sequences: Sequence[Sequence[int]], n_terminals: int) -> Grammar:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice."""
    # Store all sequences in one linked list. None marks both separators and deleted positions.
    symbols = [
        None,
        *(symbol for sequence in sequences for symbol in (*sequence, None)),
    ]
    prev_pos = [*range(-1, len(symbols))]
    next_pos = [*range(1, len(symbols) + 1)]
    occurrences = defaultdict(set)
    for pos, pair in enumerate(pairwise(symbols)):
        occurrences[pair].add(pos)
    heap = [
        (-len(positions), pair)
        for pair, positions in occurrences.items()
        if None not in pair
    ]
    heapify(heap)

    rules = []
    while heap and -heap[0][0] > 1:
        neg_count, pair = heappop(heap)
        if len(occurrences[pair]) != -neg_count:
            heappush(heap, (-len(occurrences[pair]), pair))
            continue
        new_pairs = set()
        for pos in sorted(occurrences[pair]):
            if pos not in occurrences[pair]:
                continue
            right_pos = next_pos[pos]
            for stale_pos in (prev_pos[pos], pos, right_pos):
                occurrences[symbols[stale_pos], symbols[next_pos[stale_pos]]].discard(
                    stale_pos
                )
            symbols[pos], symbols[right_pos] = n_terminals + len(rules), None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for pair_pos in (prev_pos[pos], pos):
                new_pairs.add(
                    new_pair := (symbols[pair_pos], symbols[next_pos[pair_pos]])
                )
                occurrences[new_pair].add(pair_pos)
        rules.append(pair)
        for new_pair in new_pairs:
            if None not in new_pair:
                heappush(heap, (-len(occurrences[new_pair]), new_pair))

    bounds = pairwise(
        accumulate((len(sequence) + 1 for sequence in sequences), initial=0)
    )
    spans = (symbols[start:end] for start, end in bounds)
    return Grammar(
        rules, [[symbol for symbol in span if symbol is not None] for span in spans]
    )
