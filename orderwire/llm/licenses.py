"""Detect license text in documents by word-level template matching.

Templates use the SPDX license list markup. Literal text is required; case and punctuation are ignored.

- ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text, and can be nested.
- ``<<var;name="verb";match="is (hereby )?granted|may">>`` matches any phrase that its pattern expands to. Patterns
  can use groups, ``|``, ``?`` and character classes such as ``[sc]``. Other regex syntax is rejected.
- A variable with the pattern ``.*`` or no pattern matches any number of words, and ``.+`` matches at least one. The
  ``words`` attribute sets a maximum. Without it, the wildcard is non-greedy: it ends at the first position from
  which the rest of the template matches.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderwire.llm.arrays import to_list_array, concat_ranges
from orderwire.llm.license_templates import KEY_PHRASES, LICENSES, SPDX_TAG
from orderwire.llm.words import ALPHANUMERIC, Words, split_words
from orderwire.llm.workers import select_id_and_text, map_texts

_MARKUP = re.compile(r'<<(beginOptional|endOptional|var)((?:;\w+="[^"]*")*)>>')
_CHOICE = re.compile(
    r"(?:\((?:\?:)?(?P<group>[^()]*)\)|\[(?P<letters>\w+)]|(?P<one>[\w ,-])(?=\?))(?P<optional>\??)"
)
_START_STATE = 0
# Transition symbols: an out-of-vocabulary word, a wildcard, and then the template vocabulary.
_OTHER, _ANY, _FIRST_WORD = range(3)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _expand_pattern(pattern: str) -> set[str]:
    """Return all phrases that ``pattern`` matches, expanding the innermost alternatives first."""
    pattern = re.sub(r"\\s\+?|\\\W", " ", pattern)
    if choice := _CHOICE.search(pattern):
        options = (
            [*choice["letters"]]
            if choice["letters"]
            else (choice["one"] or choice["group"]).split("|")
        )
        options += [""] * len(choice["optional"])
        return set().union(
            *(
                _expand_pattern(
                    pattern[: choice.start()] + option + pattern[choice.end() :]
                )
                for option in options
            )
        )
    if re.search(r"[][(){}.*+?^$\\]", pattern):
        raise ValueError(f"The pattern {pattern!r} cannot be matched word by word")
    return set(pattern.split("|"))


class TemplateAutomaton:
    """A word-level nondeterministic finite automaton (NFA) for all templates, with one state per template word."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.labels = sorted({label for label, _ in templates})
        self._vocabulary: dict[bytes, int] = {}
        self._arcs: list[tuple[int, int, int]] = []
        self._n_states = 1
        accepting, state_to_template = {}, [-1]
        for template_id, (label, markup) in enumerate(templates):
            accepting |= dict.fromkeys(self._compile(markup), self.labels.index(label))
            state_to_template += [template_id] * (
                self._n_states - len(state_to_template)
            )
        self._template_of = np.array(state_to_template)
        self._is_tag = np.array(
            [markup.startswith(SPDX_TAG) for _, markup in templates], bool
        )

        self._accepts = np.array(
            [accepting.get(state, -1) for state in range(self._n_states)]
        )
        self._width = _FIRST_WORD + len(self._vocabulary)
        sources, symbols, self._targets = (
            np.array(sorted(self._arcs), np.int64).reshape(-1, 3).T
        )
        self._moves = sources * self._width + symbols
        self._opens = np.isin(np.arange(self._width), symbols[sources == _START_STATE])
        # A gap is a state with a wildcard self-loop. Only a few symbols transition out of one.
        self._is_gap = np.isin(
            np.arange(self._n_states), sources[sources == self._targets]
        )
        exit_symbols = symbols[self._is_gap[sources] & (sources != self._targets)]
        self._leaves_gap = np.isin(np.arange(self._width), exit_symbols) | (
            _ANY in exit_symbols
        )

    def _compile(self, markup: str) -> set[int]:
        """Add a template and return its accepting states. ``frontier`` holds the end states of the parsed prefix."""
        frontier, optional_stack, wildcard_origins = {_START_STATE}, [], {}
        parts = _MARKUP.split(markup)
        for literal, tag, attributes in zip(parts[::3], parts[1::3], parts[2::3]):
            frontier = self._add_phrase(frontier, literal)
            options = dict(re.findall(r'(\w+)="([^"]*)"', attributes))
            if tag == "beginOptional":
                optional_stack.append(frontier)
            elif tag == "endOptional":
                if not optional_stack:
                    raise ValueError(
                        f"An optional region ends before it begins in {markup!r}"
                    )
                frontier = frontier | optional_stack.pop()
            elif (pattern := options.get("match", ".*")) not in (".*", ".+"):
                frontier = set().union(
                    *(
                        self._add_phrase(frontier, phrase)
                        for phrase in sorted(_expand_pattern(pattern))
                    )
                )
            else:
                # Leading and trailing wildcards would match anything, so exclude them from the matched span.
                previous, reached, frontier = (
                    frontier,
                    frontier - {_START_STATE},
                    frontier & {_START_STATE} if pattern == ".+" else frontier,
                )
                for _ in range(int(options.get("words", 1))):
                    reached = self._add_state(reached, _ANY)
                    frontier = frontier | reached
                    wildcard_origins |= dict.fromkeys(
                        reached,
                        {
                            end
                            for state in previous
                            for end in wildcard_origins.get(state, [state])
                        },
                    )
                if "words" not in options:
                    self._arcs += [(state, _ANY, state) for state in reached]
        frontier = self._add_phrase(frontier, parts[-1])
        if optional_stack or _START_STATE in frontier:
            raise ValueError(
                f"An optional region is left open, or no wording is mandatory, in {markup!r}"
            )
        return {
            end for state in frontier for end in wildcard_origins.get(state, [state])
        }

    def _add_phrase(self, frontier: set[int], phrase: str) -> set[int]:
        words = _tokenize(pa.array([phrase]))
        for word in words.vocabulary.take(words.ids).to_pylist():
            frontier = self._add_state(
                frontier,
                _FIRST_WORD + self._vocabulary.setdefault(word, len(self._vocabulary)),
            )
        return frontier

    def _add_state(self, sources: set[int], symbol: int) -> set[int]:
        self._arcs += [(source, symbol, self._n_states) for source in sources]
        self._n_states += 1
        return {self._n_states - 1}

    def find(self, words: Words) -> np.ndarray:
        """Return sorted (start, stop, label index) rows, with word offsets into the concatenated texts.

        NFA paths from all start positions advance in lockstep, and a path in a gap skips to the next word that could
        exit it. Among matches with the same label and the same start or stop, only the longest is kept. The longest
        identifier after an SPDX tag likewise takes precedence.
        """
        vocab_indices = pc.index_in(
            words.vocabulary, pa.array(list(self._vocabulary), pa.large_binary())
        )
        symbols = (
            pc.add(vocab_indices, _FIRST_WORD)
            .fill_null(_OTHER)
            .to_numpy()
            .take(words.ids)
        )
        gap_exits = np.append(
            np.flatnonzero(self._leaves_gap.take(symbols)), len(symbols)
        )
        pos = start = np.flatnonzero(self._opens.take(symbols))
        state = np.full(len(start), _START_STATE)
        candidates = [np.empty((0, 3), np.int64)]
        while len(start):
            transition_keys = np.concatenate(
                [state * self._width + symbols[pos], state * self._width + _ANY]
            )
            first_arc = np.searchsorted(self._moves, transition_keys)
            n_arcs = np.searchsorted(self._moves, transition_keys, "right") - first_arc
            path_ids = np.repeat(np.tile(np.arange(len(start)), 2), n_arcs)
            paths = np.column_stack(
                [
                    start[path_ids],
                    pos[path_ids] + 1,
                    self._targets[concat_ranges(first_arc, n_arcs)],
                ]
            )
            paths = paths[np.lexsort(paths.T)]
            start, pos, state = paths[np.diff(paths, axis=0, prepend=-1).any(axis=1)].T
            accepted = self._accepts[state] >= 0
            match_key = start * len(self._is_tag) + self._template_of[state]
            candidates.append(np.column_stack([start, pos, state])[accepted])
            # Once a template matches, keep only the paths that could extend it with optional text at that position.
            in_gap = self._is_gap[state]
            position_key = match_key * (len(symbols) + 1) + pos
            active = ~np.isin(match_key, match_key[accepted]) | (
                np.isin(position_key, position_key[accepted]) & ~in_gap
            )
            pos = np.where(in_gap, gap_exits[np.searchsorted(gap_exits, pos)], pos)
            active &= pos < words.bounds[np.searchsorted(words.bounds, start, "right")]
            start = start[active]
            pos = pos[active]
            state = state[active]

        start, stop, state = np.concatenate(candidates).T
        label = self._accepts[state]
        dedup_group = np.where(
            self._is_tag[self._template_of[state]], len(self.labels), label
        )
        matches = np.column_stack([start, stop, label, dedup_group])[
            np.argsort(start - stop, kind="stable")
        ]
        for endpoint in 0, 1:
            _, longest = np.unique(
                matches[:, endpoint] * (len(self.labels) + 1) + matches[:, 3],
                return_index=True,
            )
            matches = matches[longest]
        return matches[np.lexsort(matches.T[::-1]), :3]


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = KEY_PHRASES + LICENSES
) -> DataFrame:
    """Match ``templates`` (label, markup) at every word position in ``docs`` (doc_id, text), without a shuffle.

    Returns (doc_id, n_words, matches, score). ``matches`` lists (label, first_word, n_words) in text order, with
    0-based word offsets. ``score`` is the fraction of words covered by a match. A word is a sequence of ASCII
    letters, digits and non-ASCII characters; only A to Z are lowercased.

    Null or empty text has no words, no matches and score 0, and long text is not truncated. Overlapping matches are
    all listed. Every input row produces a result, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns no rows.
    """
    automaton = TemplateAutomaton(templates)

    def scan_batch(batch):
        words = _tokenize(batch["text"])
        start, stop, label = automaton.find(words).T
        doc_index = np.searchsorted(words.bounds, start, "right") - 1
        matches = pa.StructArray.from_arrays(
            [
                pa.array(automaton.labels, pa.string()).take(label),
                start - words.bounds[doc_index],
                stop - start,
            ],
            ["label", "first_word", "n_words"],
        )
        max_stop = np.maximum.accumulate(np.append(0, stop))
        n_covered = np.bincount(
            doc_index, max_stop[1:] - np.maximum(start, max_stop[:-1]), batch.num_rows
        )
        n_words = np.diff(words.bounds)
        matches_per_doc = to_list_array(matches, np.searchsorted(start, words.bounds))
        return (
            batch["doc_id"],
            n_words,
            matches_per_doc,
            n_covered / np.maximum(n_words, 1),
        )

    return map_texts(
        select_id_and_text(docs),
        scan_batch,
        "doc_id long, n_words long, matches array<struct<label string, first_word long, n_words long>>, score double",
    )
