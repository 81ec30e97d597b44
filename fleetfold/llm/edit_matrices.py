"""Min-plus matrices for the minimum-cost edits that give a conversation a valid role order.

A valid conversation is either empty, or has at most one system turn followed by user/assistant
pairs. Each segment of turns is represented by a matrix holding the minimum-cost edits for every
pair of start and end states. Re-Pair grammar compression finds repeated segments, within and across
conversations, so that their matrices are computed only once.

Each matrix row is sorted lexicographically by audit string. Every audit string ends with the edit
for the segment's last turn, so none is a prefix of another, and appending edits cannot change
their order. Ties are therefore broken by position, without materializing the audit strings.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from fleetfold.llm.re_pair import re_pair

START, INSTRUCTED, ASKED, ANSWERED, END = range(5)
STATES = range(END)
NEXT_STATE = {
    (START, "s"): INSTRUCTED,
    (START, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
# Turn encoding: role initial ('o' for other roles), uppercase if truncated, 'x' to force deletion.
TERMINALS = "suaoSUAOx"
# Approximate number of turns per batch. Each batch gets its own grammar.
MAX_TURNS_PER_BATCH = 2**16

# A rope is either a string or a pair of ropes, which may be shared with other ropes.
Rope = str | tuple


class EditCosts(NamedTuple):
    """Cost of each edit, plus a penalty for retaining a truncated turn. A keep edit is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Path(NamedTuple):
    """A path to state ``end``. ``audit`` has a letter per edit: Delete, Insert, Keep or Rerole."""

    end: int
    cost: int
    audit: Rope


Matrix = Sequence[Sequence[Path]]


def flatten_rope(rope: Rope) -> str:
    """Concatenate the leaves of a rope into a string."""
    leaves, stack = [], [rope]
    while stack:
        if isinstance(rope := stack.pop(), str):
            leaves.append(rope)
        else:
            stack += reversed(rope)
    return "".join(leaves)


def extended(paths: Sequence[Path], matrix: Matrix) -> list[Path]:
    """Return the min-plus product of a row of paths and a matrix."""
    return _select_cheapest_paths(
        Path(end, prefix.cost + cost, (prefix.audit, audit))
        for prefix in paths
        for end, cost, audit in matrix[prefix.end]
    )


def find_best_paths(state: int, matrices: Iterable[Matrix]) -> list[Path]:
    """Find the cheapest path from ``state`` to each reachable state across consecutive segments."""
    return reduce(extended, matrices, [Path(state, 0, "")])


def build_closing_matrix(costs: EditCosts) -> Matrix:
    """Build the matrix of trailing insertions that take each state to ``END``."""
    return [
        _select_cheapest_paths(
            path._replace(end=END)
            for path in _iter_insertion_paths(state, costs)
            if path.end in (START, ANSWERED)
        )
        for state in STATES
    ]


def factorize_sequences(
    sequences: Iterable[str], costs: EditCosts
) -> Iterator[tuple[str, list[Matrix]]]:
    """Yield each distinct sequence of ``TERMINALS`` with the matrices of its grammar symbols."""
    terminal_matrices = [_build_turn_matrix(symbol, costs) for symbol in TERMINALS]
    for batch in _batch_sequences(dict.fromkeys(sequences)):
        grammar = re_pair(
            [[*map(TERMINALS.index, sequence)] for sequence in batch], len(TERMINALS)
        )
        matrices = list(terminal_matrices)
        for left, right in grammar.rules:
            matrices.append([extended(row, matrices[right]) for row in matrices[left]])
        for sequence, symbols in zip(batch, grammar.sequences):
            yield sequence, [matrices[symbol] for symbol in symbols]


def build_edit_script(
    sequence: str, state: int, audit: str
) -> list[tuple[int | None, str | None]]:
    """Return (original position, new role) for each turn of the repaired conversation.

    The position is None for an inserted turn, and the role is None if it is unchanged.
    """
    script, turns = [], enumerate(sequence.lower())
    for edit in audit:
        position, role_initial = (None, None) if edit == "I" else next(turns)
        if edit != "D":
            role = None if edit == "K" else _get_expected_role(state)
            script.append((position, role))
            state = NEXT_STATE[state, role[0] if role else role_initial]
    return script


def _batch_sequences(sequences: Iterable[str]) -> Iterator[list[str]]:
    batch, n_turns = [], 0
    for sequence in sequences:
        if n_turns >= MAX_TURNS_PER_BATCH:
            yield batch
            batch, n_turns = [], 0
        batch.append(sequence)
        n_turns += len(sequence)
    yield batch


def _select_cheapest_paths(paths: Iterable[Path]) -> list[Path]:
    """Return the cheapest path per end state, in input order. Ties go to the earliest path."""
    best_paths = {}
    for path in paths:
        if path.end not in best_paths or path.cost < best_paths[path.end].cost:
            best_paths.pop(path.end, None)
            best_paths[path.end] = path
    return [*best_paths.values()]


def _get_expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _advance_with_expected_role(state: int) -> int:
    return NEXT_STATE[state, _get_expected_role(state)[0]]


def _iter_insertion_paths(state: int, costs: EditCosts) -> Iterator[Path]:
    """Yield paths with zero to two insertions. Three would reach the same state as one."""
    for count in range(3):
        yield Path(state, count * costs.insert, "I" * count)
        state = _advance_with_expected_role(state)


def _build_turn_matrix(symbol: str, costs: EditCosts) -> Matrix:
    def iter_candidate_paths(state: int) -> Iterator[Path]:
        for current_state, cost, audit in _iter_insertion_paths(state, costs):
            yield Path(current_state, cost + costs.delete, f"{audit}D")
            cost += costs.truncated * symbol.isupper()
            if (current_state, symbol.lower()) in NEXT_STATE:
                yield Path(NEXT_STATE[current_state, symbol.lower()], cost, f"{audit}K")
            if symbol != "x":
                yield Path(
                    _advance_with_expected_role(current_state),
                    cost + costs.rerole,
                    f"{audit}R",
                )

    return [
        _select_cheapest_paths(
            sorted(iter_candidate_paths(state), key=lambda path: path.audit)
        )
        for state in STATES
    ]
