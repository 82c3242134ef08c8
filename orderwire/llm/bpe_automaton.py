"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair encoding can produce. The construction follows
Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts from a single state with a
self-loop per symbol, which accepts the unmerged encodings. Each merge (u, v) then adds an arc uv parallel to every
path u, v, and a copy of the state after u without the arc v. A word's encoding is the unique path that matches it.

All arcs with the same label lead to the same state, so a state is fully described by its set of forbidden labels.
With tokens numbered by ``_number_tokens``, each merge forbids one contiguous range. This keeps the transition table
at a few megabytes, whereas a dense state-by-token table would have billions of entries.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np

from orderwire.llm.arrays import lengths_to_offsets

Merge = tuple[int, int, int]
# Partially matched labels at the current position in a word, as (trie node, start state) pairs.
OpenLabels = tuple[tuple[int, int], ...]

# A vectorized step costs as much as this many scalar steps, so the longest few words are finished individually.
_SMALL_BATCH_WORDS = 8


def _number_tokens(
    symbols: Sequence[int], merges: Sequence[Merge], n_tokens: int
) -> tuple[list[int], list[int]]:
    """Return each token's preorder number and subtree size, treating a merged token as a child of its left token.

    Each token is followed by its children's subtrees, latest merge first. Subtree sizes include the token itself.
    """
    subtree_size = [1] * n_tokens
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    preorder = [0] * n_tokens
    end = [0] * n_tokens
    total = 0
    for symbol in symbols:
        preorder[symbol] = total
        end[symbol] = total = total + subtree_size[symbol]
    for left, _, merged in merges:
        end[merged] = end[left]
        preorder[merged] = end[left] = end[left] - subtree_size[merged]
    return preorder, subtree_size


def _add_forbidden_range(state: array, start: int, stop: int) -> array:
    """Return a copy of ``state`` (the sorted endpoints of its forbidden ranges) with ``[start, stop)`` merged in."""
    low = bisect_left(state, start)
    high = bisect_right(state, stop)
    return (
        state[:low]
        + array("i", [start] * (low % 2 == 0) + [stop] * (high % 2 == 0))
        + state[high:]
    )


class TokenAutomaton:
    """BPE automaton built from the base tokens ``symbols`` and ``merges`` (left, right, merged) in priority order."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]):
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, merged in merges:
            if (
                left not in token_symbols
                or right not in token_symbols
                or merged in token_symbols
            ):
                raise ValueError(
                    "Each merge must join two earlier tokens into a new one"
                )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self._width = max(token_symbols) + 2
        preorder, subtree_size = _number_tokens(symbols, merges, self._width)

        initial_state = array("i")
        targets = dict.fromkeys(symbols, initial_state)
        for left, right, merged in merges:
            if (
                left in targets
                and right in targets
                and bisect_right(targets[left], preorder[right]) % 2 == 0
            ):
                targets[merged] = targets[right]
                # Tokens that extend ``right`` in later merges are forbidden wherever ``right`` is.
                targets[left] = _add_forbidden_range(
                    targets[left],
                    preorder[right],
                    preorder[right] + subtree_size[right],
                )
            subtree_size[left] -= subtree_size[merged]

        self._number = np.array(preorder)
        self._tabulate_arcs(initial_state, targets)
        self._tabulate_spellings({token: token_symbols[token] for token in targets})

    def _tabulate_arcs(self, initial_state: array, targets: dict[int, array]) -> None:
        """Build the flattened transition table, deduplicating states. Each state is identified by its row offset."""
        rows = {initial_state.tobytes(): 0}
        self._target = np.zeros(self._width, np.int64)
        for token, state in targets.items():
            self._target[token] = rows.setdefault(
                state.tobytes(), len(rows) * self._width
            )
        self._refused = np.concatenate(
            [
                np.frombuffer(row, np.int32) + np.int64(offset)
                for row, offset in rows.items()
            ]
        )

    def _tabulate_spellings(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build a trie over the tokens' symbols. Node 0 is the root; edge ``_steps[i]`` leads to node ``i + 1``."""
        prefixes = {
            symbols[:length]
            for symbols in token_symbols.values()
            for length in range(len(symbols) + 1)
        }
        node_ids = {
            prefix: index
            for index, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = [
            node_ids[prefix[:-1]] * self._width + prefix[-1]
            for prefix in node_ids
            if prefix
        ]
        self._steps = np.array([*edges, np.iinfo(np.int64).max])
        self._label = np.full(len(node_ids), -1)
        self._length = np.zeros(self._width, np.int64)
        for token, symbols in token_symbols.items():
            self._label[node_ids[symbols]], self._length[token] = token, len(symbols)

    def _has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self._refused, states + self._number[tokens], "right") & 1
            == 0
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE encoding of the word it decodes to."""
        path = np.asarray(tokens, np.int64)
        states = np.append(0, self._target[path])[:-1]
        return bool(self._length[path].all() and self._has_arc(states, path).all())

    def _walk(self, open_labels: OpenLabels, symbols: Iterable[int]) -> Iterator[int]:
        """Yield the arc ending at each remaining symbol of a word. Memoized, as long words tend to be repetitive."""
        tables = self._steps, self._label, self._refused, self._number, self._target
        edges, labels, forbidden, preorder, targets = map(memoryview, tables)

        @lru_cache(maxsize=2**16)
        def advance(current_labels: OpenLabels, symbol: int) -> tuple[OpenLabels, int]:
            next_labels, arc = [], -1
            for node, state in current_labels:
                edge = node * self._width + symbol
                if edges[edge_idx := bisect_left(edges, edge)] == edge:
                    next_labels.append((edge_idx + 1, state))
                    token = labels[edge_idx + 1]
                    if (
                        arc < 0 <= token
                        and bisect_right(forbidden, state + preorder[token]) % 2 == 0
                    ):
                        arc = token
            return (*next_labels, (0, targets[arc])), arc

        for symbol in symbols:
            open_labels, arc = advance(open_labels, symbol)
            yield arc

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as base tokens, vectorized across words. Return the tokens and their per-word offsets.

        Every prefix of a word has exactly one path. Among the labels ending at a symbol, exactly one is therefore a
        valid arc from its start state, and that arc's target is the start state for labels beginning next.
        """
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[offsets] = True
        incoming_arcs = np.zeros(len(symbols) + 1, np.int32)
        positions = np.flatnonzero(is_boundary[:-1])
        nodes = np.zeros_like(positions)
        states = np.zeros_like(positions)
        n_words = len(positions)
        while n_words > _SMALL_BATCH_WORDS:
            edges = nodes * self._width + symbols[positions]
            edge_idx = np.searchsorted(self._steps, edges)
            matched = np.flatnonzero(self._steps[edge_idx] == edges)
            positions = positions[matched] + 1
            nodes = edge_idx[matched] + 1
            states = states[matched]
            labels = self._label[nodes]
            completed = np.flatnonzero(labels >= 0)
            accepted = completed[self._has_arc(states[completed], labels[completed])]
            incoming_arcs[positions[accepted]] = labels[accepted]
            active = np.flatnonzero(~is_boundary[positions])
            accepted = accepted[~is_boundary[positions[accepted]]]
            positions = np.concatenate([positions[active], positions[accepted]])
            nodes = np.concatenate([nodes[active], np.zeros_like(accepted)])
            states = np.concatenate([states[active], self._target[labels[accepted]]])
            n_words = len(accepted)
        for start in np.unique(positions):
            suffix = slice(start, offsets[np.searchsorted(offsets, start, "right")])
            open_labels = tuple(
                zip(
                    nodes[positions == start].tolist(),
                    states[positions == start].tolist(),
                )
            )
            incoming_arcs[1:][suffix] = np.fromiter(
                self._walk(open_labels, memoryview(symbols[suffix])), np.int32
            )

        on_path = self._trace_back(incoming_arcs, is_boundary)
        return incoming_arcs[on_path], lengths_to_offsets(on_path[1:])[offsets]

    def _trace_back(
        self, incoming_arcs: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Backtrack from the end of each word to its start and return a mask of the token end positions."""
        on_path = np.zeros_like(is_boundary)
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions) > _SMALL_BATCH_WORDS:
            on_path[positions] = True
            positions = positions - self._length[incoming_arcs[positions]]
            positions = positions[~is_boundary[positions]]
        lengths, arcs, boundaries = map(
            memoryview, (self._length, incoming_arcs, is_boundary)
        )
        for position in positions.tolist():
            on_path[position] = True
            while not boundaries[position := position - lengths[arcs[position]]]:
                on_path[position] = True
        return on_path
