"""Format conversations as training text: validate turn order, add turn markers and set the loss mask.

A ``ChatTemplate`` declares the markers and the state machine. All logic is implemented as DataFrame expressions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwire.llm.workers import TEXT_EXPR
from orderwire.operators.keyed import aggregate, lookup_null_safe
from orderwire.operators.running import add_running_aggregates
from orderwire.sources.scratch import materialize

START_STATE = "start"
# Maps each state to its allowed roles and the next state for each role.
ROLE_TRANSITIONS = {
    START_STATE: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}
_TURN_ORDER = ["unnumbered", "turn", "role"]
# Include a fixed overhead for markers, which bounds the number of empty turns in one output row.
_TURN_BYTES = "octet_length(role) + octet_length(text) + 64L"
_CONTENT_AGGS = (
    "min(turn_number) AS first_turn",
    "sort_array(collect_list(struct(position, text, loss))) AS segments",
)
_VALIDATION_AGGS = (
    "min(turn_number) FILTER (WHERE NOT in_order) AS first_bad_turn",
    "bool_and(in_order) AND max_by(may_end, position) AS valid",
)


def _literal_map(entries: Mapping[str, Column]) -> Column:
    return F.create_map(
        *chain.from_iterable((F.lit(key), value) for key, value in entries.items())
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as ``turn_open``, the role, ``role_close``, the text and ``turn_close``.

    To prevent marker injection, markers and ``reserved`` strings within roles and texts are replaced by ``escape``, an
    index and a semicolon. In ``transitions``, each role must always lead to the same next state. This lets the state
    machine evaluate all turns in parallel and continue after an invalid turn.
    """

    turn_open: str = "<|im_start|>"
    role_close: str = "\n"
    turn_close: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("answered",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_close: bool = False

    def __post_init__(self):
        role_state_pairs = {
            pair for allowed in self.transitions.values() for pair in allowed.items()
        }
        if not self.transitions.get(START_STATE) or len(role_state_pairs) != len(
            dict(role_state_pairs)
        ):
            raise ValueError(
                f"Transitions must leave the state {START_STATE!r} and give each role one next state"
            )
        if not re.fullmatch(r"[^0-9;]", self.escape) or any(
            not re.match(r"[^0-9;]", control) or self.escape in control
            for control in self._controls(True)[1:]
        ):
            raise ValueError(
                "A control string must not be blank, hold the escape, or start with a digit or ';'"
            )
        for marker in self.role_close, self.turn_close:
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so the end of a text could be taken for its start"
                )

    def _controls(self, in_role: bool) -> list[str]:
        markers = [self.turn_open.strip(), self.turn_close.strip()]
        return [self.escape, *markers, *self.reserved, *[self.role_close] * in_role]

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        """Escape all control strings in ``text``."""
        for index, control in enumerate(self._controls(in_role)):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{index};"))
        return text

    def unescaped(self, text: Column, in_role: bool = False) -> Column:
        """Restore the control strings replaced by ``escaped``."""
        for index, control in reversed(list(enumerate(self._controls(in_role)))):
            text = F.replace(text, F.lit(f"{self.escape}{index};"), F.lit(control))
        return text

    def state_after(self, role: Column) -> Column:
        """Return the state after a turn by ``role``, or null for an unknown role."""
        states = {
            name: F.lit(state)
            for allowed in self.transitions.values()
            for name, state in allowed.items()
        }
        return F.try_element_at(_literal_map(states), role)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``state`` has a transition for ``role``."""
        roles = {
            name: F.lit(list(allowed)) for name, allowed in self.transitions.items()
        }
        return F.coalesce(
            F.array_contains(F.try_element_at(_literal_map(roles), state), role),
            F.lit(False),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of unescaped (role, text) structs."""
        turn_pattern = f"(?s){'(.*?)'.join(map(re.escape, (self.turn_open, self.role_close, self.turn_close)))}"
        return F.zip_with(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 1),
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 2),
            lambda role, text: F.struct(
                self.unescaped(role, True).alias("role"),
                self.unescaped(text).alias("text"),
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        f"{TEXT_EXPR} AS text",
    )


def _number_turns_by_conversation(turns: DataFrame) -> DataFrame:
    """Add ``turn_number`` and ``previous_role``, processing each conversation in a single task."""
    window = f"OVER (PARTITION BY conv_id ORDER BY {', '.join(_TURN_ORDER)}, text)"
    return turns.selectExpr(
        "*",
        f"row_number() {window} - 1L AS turn_number",
        f"lag(role) {window} previous_role",
    )


def _number_turns_by_range(turns: DataFrame) -> DataFrame:
    """Add ``turn_number``, ``previous_role`` and ``bytes_before``, range-partitioning conversations across tasks.

    The range key includes a text prefix, so a conversation can be split even if its turn numbers are all equal or null.
    """
    return add_running_aggregates(
        turns.selectExpr("*", "left(text, 32) AS opening"),
        ["conv_id"],
        [*_TURN_ORDER, "opening"],
        ["text"],
        earlier=("sum", "1"),
        earlier_bytes=("sum", _TURN_BYTES),
        previous=("max", f"struct({', '.join(_TURN_ORDER)})"),
    ).selectExpr(
        *turns.columns,
        "coalesce(earlier, 0) AS turn_number",
        "previous.role AS previous_role",
        "coalesce(earlier_bytes, 0) AS bytes_before",
    )


def _emit_segments(
    numbered_turns: DataFrame, template: ChatTemplate, *passthrough_cols: str
) -> DataFrame:
    """Validate each turn's transition and emit its segments. Requires ``turn_number`` and ``previous_role``."""
    role = F.col("role")
    state = F.when(F.col("turn_number") == 0, START_STATE).otherwise(
        template.state_after(F.col("previous_role"))
    )
    is_trained_role = role.isin(*template.trained_roles)
    segments = [
        (
            F.concat(
                F.lit(template.turn_open),
                template.escaped(role, True),
                F.lit(template.role_close),
            ),
            F.lit(False),
        ),
        (template.escaped(F.col("text")), is_trained_role),
        (
            F.lit(template.turn_close),
            is_trained_role & F.lit(template.train_on_turn_close),
        ),
    ]
    position_expr = f"turn_number * {len(segments)} + pos AS position"
    return numbered_turns.select(
        "conv_id",
        "turn_number",
        *passthrough_cols,
        template.allows(state, role).alias("in_order"),
        F.coalesce(
            template.state_after(role).isin(*template.final_states), F.lit(False)
        ).alias("may_end"),
        F.posexplode(
            F.array(
                *(
                    F.struct(text.alias("text"), loss.alias("loss"))
                    for text, loss in segments
                )
            )
        ),
    ).selectExpr(
        "conv_id",
        position_expr,
        "col.*",
        "turn_number",
        "in_order",
        "may_end",
        *passthrough_cols,
    )


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Explode each row of ``turns`` (conv_id, turn, role, text) into three segments: header, text and closing marker.

    Returns (conv_id, position, text, loss, turn_number, in_order, may_end), with 0-based numbering. ``in_order`` means
    the state machine allows the turn, and ``may_end`` means it leads to a final state. Out-of-order turns are flagged,
    not dropped. Conversations are partitioned across tasks, so they can be of any length.

    Turns are sorted by number (nulls last), then by role and text. Null roles and texts are treated as empty, long
    texts are kept intact, and duplicate rows count as separate turns. Rows with a null conv_id form one conversation.
    Extra columns are ignored, and empty input produces no segments.
    """
    return _emit_segments(_number_turns_by_range(_normalize_turns(turns)), template)


def _aggregate_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    segments = _emit_segments(_number_turns_by_conversation(turns), template)
    return aggregate(
        segments, ["conv_id"], *_CONTENT_AGGS, *_VALIDATION_AGGS
    ).selectExpr("*", "true AS whole")


def _aggregate_conversation_chunks(
    turns: DataFrame, template: ChatTemplate, row_bytes: int
) -> DataFrame:
    segments = _emit_segments(_number_turns_by_range(turns), template, "bytes_before")
    chunks = aggregate(
        segments, ["conv_id", f"bytes_before DIV {row_bytes:d} AS part"], *_CONTENT_AGGS
    ).drop("part")
    validation_df = materialize(aggregate(segments, ["conv_id"], *_VALIDATION_AGGS))
    return lookup_null_safe(chunks, validation_df, ["conv_id"]).selectExpr(
        "*", "false AS whole"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    row_bytes: int = 2**20,
) -> DataFrame:
    """Aggregate chat segments into rows of (conv_id, first_turn, whole, text, segments, first_bad_turn, valid).

    ``segments`` lists (position, text, loss) in order, and ``text`` is their concatenation. A conversation of up to
    ``row_bytes`` becomes one ``whole`` row, and its texts are shuffled once. A larger one is never collected in a
    single task: it is split at turn boundaries into rows of roughly that size, sequenced by ``first_turn``.

    Every row includes the validation result for its entire conversation, which is valid if all turns are in order and
    it ends in a final state. See ``build_chat_segments`` for nulls, ties, duplicates, extra columns and empty input.
    """
    if row_bytes < 1:
        raise ValueError("row_bytes must be at least 1")
    turns = _normalize_turns(turns)
    sizes = aggregate(turns, ["conv_id"], f"sum({_TURN_BYTES}) AS n_bytes")
    oversized_df = materialize(sizes.filter(f"n_bytes > {row_bytes:d}"))
    result_df = _aggregate_conversations(
        lookup_null_safe(turns, oversized_df, ["conv_id"], "left_anti"), template
    )
    if not oversized_df.isEmpty():
        oversized_conv_turns = lookup_null_safe(
            turns, oversized_df, ["conv_id"], "left_semi"
        )
        result_df = result_df.unionByName(
            _aggregate_conversation_chunks(oversized_conv_turns, template, row_bytes)
        )
    return result_df.selectExpr(
        "conv_id",
        "first_turn",
        "whole",
        "concat_ws('', segments.text) AS text",
        "segments",
        "first_bad_turn",
        "valid",
    )
