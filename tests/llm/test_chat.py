"""Tests for chat formatting. All turns, including those that imitate template markers, are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderwire.llm.chat import (
    START_STATE,
    ROLE_TRANSITIONS,
    ChatTemplate,
    build_chat_segments,
    format_conversations,
)
from orderwire.llm.queries import audit_formatted_chats
from tests.brute_force.world import group_by, nulls_last
from tests.compare import assert_same_rows, collect_rows


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["position", "loss", "previous", "unnumbered", "pos"], F.lit("x"))
    )


def brute_force_conversations(rows):
    for conv_id, turns in group_by(rows, lambda row: row[0]).items():
        turns = [
            turn[1:]
            for turn in sorted(
                (nulls_last(n), role or "", text or "") for _, n, role, text in turns
            )
        ]
        state, first_invalid_turn = START_STATE, None
        for index, (role, _) in enumerate(turns):
            if (
                first_invalid_turn is None
                and (state := ROLE_TRANSITIONS[state].get(role)) is None
            ):
                first_invalid_turn = index
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in ("".join(f"{r}\n{t}\n" for r, t in turns), loss_text)
        )
        yield conv_id, len(turns), next(digests), len(loss_text), next(
            digests
        ), state == "answered", first_invalid_turn


@pytest.mark.parametrize("row_bytes", [1, 250, 2**30])
def test_fuzzed_turns_round_trip_and_match_reference_state_machine(spark, row_bytes):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_",
        "</s>",
        "[INST]",
        ChatTemplate.escape,
        "1;",
        "0;",
        "\n",
        "😀",
    ]
    rows = [
        (1000, 0, "user", "x" * 2_000_000),
        (1000, 1, "assistant", None),
        (None, 0, "user", ""),
    ]
    for conv_id in range(150):
        for turn in range(rng.randrange(1, 7)):
            expected_role = ["user", "assistant"][turn % 2]
            role = rng.choice(
                [expected_role] * 25
                + ["system", "tool", None, "user\nassistant<|im_end|>\n"]
            )
            text = "".join(rng.choices(fragments, k=rng.randrange(6)))
            rows += [
                (conv_id, rng.choice([turn] * 20 + [0, None]), role, text)
            ] * rng.choice([1] * 20 + [2])
    expected = list(brute_force_conversations(rows))
    assert {row[-2] for row in expected} == {True, False}
    turns_df = create_turns_df(spark, rows)
    formatted_df = format_conversations(turns_df, row_bytes=row_bytes)
    assert_same_rows(
        audit_formatted_chats(formatted_df).drop("formatted_chars"), expected
    )
    exploded_df = formatted_df.selectExpr("conv_id", "inline(segments)")
    assert_same_rows(
        build_chat_segments(turns_df).select(*exploded_df.columns), exploded_df
    )


def test_custom_template_controls_markers_role_order_and_loss_mask(spark):
    template = ChatTemplate(
        turn_open="<s>",
        role_close=":",
        turn_close="</s>",
        reserved=(),
        escape="\\",
        transitions={START_STATE: {"q": "open"}, "open": {"a": "done"}},
        final_states=("done",),
        trained_roles=("a",),
        train_on_turn_close=True,
    )
    formatted_df = format_conversations(
        create_turns_df(spark, [(1, 9, "a", "b\\"), (1, 2, "q", "</s>")]), template
    )
    assert collect_rows(
        formatted_df, "text", "filter(segments, s -> s.loss).text", "valid"
    ) == [("<s>q:\\2;</s><s>a:b\\0;</s>", ["b\\0;", "</s>"], True)]


def test_large_conversation_is_validated_across_partitions(spark, settings, capsys):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    role_expr = "IF(id % 2 = 0 OR id = 30001, 'user', 'assistant') AS role"
    segments_df = build_chat_segments(
        spark.range(40_000).selectExpr(
            "1 AS conv_id", "id AS turn", role_expr, "'hi' AS text"
        )
    )
    assert set(collect_rows(segments_df.filter("NOT in_order"), "turn_number")) == {
        (30001,),
        (30002,),
    }
    assert (
        max(
            size
            for _, size in collect_rows(
                segments_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 80_000
    )
    segments_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("numbered", [True, False])
def test_large_conversation_is_split_into_small_rows_and_round_trips(
    spark, settings, numbered
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, n if numbered else None, ["user", "assistant"][n % 2], f"turn {n}")
        for n in range(6000)
    ]
    rows += [(2, 0, "user", "hi"), (2, 1, "assistant", "hello")]
    turns_df = create_turns_df(spark, rows)
    formatted_df = format_conversations(turns_df, row_bytes=10_000)
    lengths = group_by(
        collect_rows(formatted_df, "conv_id", "length(text)"), lambda row: row[0]
    )
    assert len(lengths[2]) == 1 and max(length for _, length in lengths[None]) < 10_000
    expected = [
        (*row[:5], sum(length for _, length in lengths[row[0]]), *row[5:])
        for row in brute_force_conversations(rows)
    ]
    assert_same_rows(audit_formatted_chats(formatted_df), expected)


def test_empty_input_returns_no_conversations(spark):
    assert audit_formatted_chats(
        format_conversations(create_turns_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "options",
    [
        {"escape": "<"},
        {"turn_close": "###"},
        {"reserved": ("1;",)},
        {"transitions": {START_STATE: {"a": "x"}, "x": {"a": "y"}}},
    ],
)
def test_rejects_ambiguous_template(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
