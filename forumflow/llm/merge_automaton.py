"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Construction starts from a single state with a self-loop for each alphabet symbol. Each merge
``u v -> w`` then adds a gadget (Berglund, Martens and van der Merwe, 2024):

* every path ``u v`` gets a parallel arc ``w`` to the target of ``v``;
* every arc ``u`` is redirected to a new copy of its target state that has no arc ``v``.

All arcs with the same label share a target, so a state only stores its disallowed labels. A state
that disallows ``v`` also disallows every token that later merges build with ``v`` as a prefix. Labels
are numbered so that those tokens directly follow ``v``, which compresses each row of the transition
table to a short list of ranges.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass

# (left token id, right token id, merged token id)
Merge = tuple[int, int, int]

# (label, length in symbols, column in the transition table, target state)
Arc = tuple[int, int, int, int]

START_STATE = 0


@dataclass(frozen=True)
class MergeAutomaton:
    """Lookup tables for the DFA. Every state is accepting, and every word has exactly one path.

    * ``arcs``: for each label, the properties shared by all arcs with that label.
    * ``gaps``: for each state, the alternating starts and ends of its disallowed column ranges.
    * ``spelling``: a trie over the labels' symbols, mapping a node and a symbol to the child node.
    * ``spelled``: for each trie node, the arcs whose labels are prefixes of it, longest first.
    """

    arcs: dict[int, Arc]
    gaps: list[array]
    spelling: dict[int, int]
    spelled: list[tuple[Arc, ...]]

    @classmethod
    def compile(
        cls, alphabet: Collection[int], merges: Sequence[Merge]
    ) -> MergeAutomaton:
        """Build the automaton by adding one gadget per merge, in priority order.

        Each merge must create a new token from two existing tokens, as BPE training does.
        """
        columns, disallowed_ranges = _number_labels(alphabet, merges)
        symbols = {symbol: (symbol,) for symbol in alphabet}
        # During construction a state is just its row, so states with no incoming arcs are freed.
        start_row = array("H" if len(columns) < 2**16 else "I")
        target_rows = dict.fromkeys(alphabet, start_row)
        for (left, right, merged), disallowed in zip(merges, disallowed_ranges):
            if (
                left in target_rows
                and right in target_rows
                and _has_arc(target_rows[left], columns[right])
            ):
                symbols[merged] = symbols[left] + symbols[right]
                target_rows[merged] = target_rows[right]
                target_rows[left] = _remove_arcs(target_rows[left], *disallowed)

        state_ids = {start_row.tobytes(): START_STATE}
        arcs = {}
        for label, row in target_rows.items():
            target = state_ids.setdefault(row.tobytes(), len(state_ids))
            arcs[label] = (label, len(symbols[label]), columns[label], target)
        gaps = [array(start_row.typecode, row) for row in state_ids]
        return cls(arcs, gaps, *_build_token_trie(symbols, arcs))

    def step(self, state: int, label: int) -> int | None:
        """Return the state reached from ``state`` on ``label``, or None if there is no such arc."""
        if label not in self.arcs:
            return None
        *_, column, target = self.arcs[label]
        return target if _has_arc(self.gaps[state], column) else None

    def path(self, word: Sequence[int]) -> list[int]:
        """Tokenize ``word`` by returning the labels along its unique path through the automaton.

        Longer arcs are tried first. At most one path reaches each position in the word, so
        backtracking never revisits a position and the running time is linear in the word's length.
        """
        labels, stack = [], array("q")
        pos = 0
        state = START_STATE
        num_tried = 0
        end = len(word)
        while pos < end:
            node, lookahead = 0, pos
            while lookahead < end and (
                child := self.spelling.get(node << 32 | word[lookahead])
            ):
                node, lookahead = child, lookahead + 1
            for label, length, column, target in self.spelled[node][num_tried:]:
                num_tried += 1
                if _has_arc(self.gaps[state], column):
                    labels.append(label)
                    stack.extend((num_tried, state, pos))
                    pos, state, num_tried = pos + length, target, 0
                    break
            else:
                labels.pop()
                pos = stack.pop()
                state = stack.pop()
                num_tried = stack.pop()
        return labels


def _number_labels(
    alphabet: Collection[int], merges: Sequence[Merge]
) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """Return each token's column and, for each merge, the column range its new state disallows.

    Each token is followed by all tokens built with it as a prefix, latest merge first.
    """
    subtree_sizes = dict.fromkeys(alphabet, 1)
    for left, right, merged in merges:
        if (
            left not in subtree_sizes
            or right not in subtree_sizes
            or merged in subtree_sizes
        ):
            raise ValueError(f"Token {merged} is not made once, of two earlier tokens.")
        subtree_sizes[merged] = 1
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]

    columns, ends, next_column = {}, {}, 0
    for symbol in alphabet:
        columns[symbol] = next_column
        ends[symbol] = next_column = next_column + subtree_sizes[symbol]
    disallowed_ranges = []
    for left, right, merged in merges:
        disallowed_ranges.append((columns[right], ends[right]))
        ends[merged] = ends[left]
        columns[merged] = ends[left] = ends[left] - subtree_sizes[merged]
    return columns, disallowed_ranges


def _has_arc(gaps: array, column: int) -> bool:
    return bisect_right(gaps, column) % 2 == 0


def _remove_arcs(gaps: array, start: int, end: int) -> array:
    """Return a copy of ``gaps`` with ``[start, end)`` added, merging overlapping or adjacent gaps."""
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return gaps[:lo] + array(gaps.typecode, bounds) + gaps[hi:]


def _build_token_trie(
    symbols: dict[int, tuple[int, ...]], arcs: dict[int, Arc]
) -> tuple[dict, list]:
    trie, prefix_arcs = {}, [()]
    for label in sorted(symbols, key=lambda label: len(symbols[label])):
        node = 0
        for symbol in symbols[label]:
            if (edge := node << 32 | symbol) not in trie:
                trie[edge] = len(prefix_arcs)
                prefix_arcs.append(prefix_arcs[node])
            node = trie[edge]
        prefix_arcs[node] = (arcs[label], *prefix_arcs[node])
    return trie, prefix_arcs
