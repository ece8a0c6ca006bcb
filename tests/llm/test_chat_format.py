"""Tests for reply trees and the chat template. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id

from calltone.llm import queries
from calltone.llm.chat_format import (
    ChatTemplate,
    audit_chats,
    format_chats,
    format_segments,
    extract_masked_spans,
)
from calltone.llm.reply_trees import select_best_paths, chain_turns
from tests.llm.samples import get_executed_plan

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_message_paths(steps_df):
    rows = steps_df.orderBy("conv_id", "branch", "turn").collect()
    return {
        key: [row.message_id for row in group]
        for key, group in groupby(rows, lambda row: row[:2])
    }


def test_path_ranking_matches_reference_tree_traversal(spark):
    rng, rows, expected = random.Random(8), [], {}
    for conv_id in range(6):
        scores, paths = [float(rng.randrange(3)) for _ in range(5 * conv_id + 1)], [[0]]
        for message_id in range(1, len(scores)):
            paths.append([*rng.choice(paths[-3:]), message_id])
        parents = [[None, *path][-2] for path in paths]
        rows += [
            (conv_id, n, parents[n], "user", "hi", score)
            for n, score in enumerate(scores)
        ]
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, branch): path for branch, path in enumerate(leaf_paths, 1)
        }
    assert (
        collect_message_paths(
            select_best_paths(
                spark.createDataFrame(rows, MESSAGES_SCHEMA), branches=None
            )
        )
        == expected
    )


def test_formats_best_branch_and_handles_malformed_messages(spark):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "Go away", float("nan")),
        (1, 3, 1, "assistant", "Hello 😀", 2.0),
        (1, 3, 1, "assistant", "a worse draft", 1.0),
        (2, 5, 99, None, None, 0.0),
        (3, 1, 2, "user", "in a cycle", 0.0),
        (3, 2, 1, "user", "in a cycle", 0.0),
        (3, 3, 2, "user", "below a cycle", 0.0),
        (None, 1, None, "user", "no conversation", 0.0),
        (4, None, None, "user", "no id", 0.0),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(
        {"turn": lit(7), "branch": lit(7)}
    )
    chats_df = format_chats(messages_df)
    assert "Python" not in get_executed_plan(chats_df)
    assert sorted(chats_df.collect()) == [
        (
            1,
            1,
            1.0,
            "<turn>user<says>Hi</turn>\n<turn>assistant<says>Hello 😀</turn>\n",
            [(47, 54)],
        ),
        (2, 1, 0.0, "<turn><says></turn>\n", []),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[|start|]", "[|is|]", "[|end|]")]
)
def test_adversarial_texts_and_loss_mask_round_trip(spark, template):
    rng = random.Random(9)
    parts = [
        template.opening,
        template.separator,
        template.closing,
        "\\",
        "<",
        "<\\/turn>",
        "\n",
        "😀",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["assistant"] * 6 + parts),
            "".join(rng.choices(parts, k=turn)),
        )
        for conv_id in range(30)
        for turn in range(4)
    ]
    rows += [
        (30, 0, "assistant", "\ufeff" + "é" * 500_000),
        (31, 1, "a", "x"),
        (31, 1, "a", "x"),
    ]
    rows += [(31, 1, "assistant", "y"), (31, None, "a", "last")]
    chats_df = format_chats(
        chain_turns(spark.createDataFrame(rows, TURNS_SCHEMA)), template=template
    )
    formatted = col("formatted")
    parsed_df = chats_df.select(
        "conv_id",
        template.parse(formatted),
        extract_masked_spans(formatted, col("loss_mask")),
    )
    expected = {
        key: [row[2:] for row in group]
        for key, group in groupby(rows, lambda row: row[0])
    }
    assert sorted(parsed_df.collect()) == [
        (key, turns, [text for role, text in turns if role == "assistant"])
        for key, turns in expected.items()
    ]


def test_long_conversation_is_split_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [
        (["user", "assistant"][turn % 2], f"😀 </turn> {turn}") for turn in range(16)
    ]
    rows = [(1, 3 * turn - 9, *message) for turn, message in enumerate(turns)] + [
        (2, 0, "assistant", "ok")
    ]
    messages_df = chain_turns(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA).withColumn("slice", lit("x"))
    )
    assert (
        messages_df.filter("conv_id = 1")
        .select(shiftright("message_id", 33))
        .distinct()
        .count()
        > 2
    )

    formatted = col("formatted")
    parsed_columns = [
        ChatTemplate().parse(formatted),
        extract_masked_spans(formatted, col("loss_mask")),
    ]

    def with_assistant_texts(chat_turns):
        return chat_turns, [text for role, text in chat_turns if role == "assistant"]

    segments_df = format_segments(messages_df, segment_turns=3).filter("conv_id = 1")
    # Expect one shuffle for each side of the join (texts and selected steps) and one for its result.
    assert (
        get_executed_plan(segments_df).count("Exchange hashpartitioning(conv_id") == 3
    )
    actual = sorted(
        segments_df.select("segment", *parsed_columns, spark_partition_id()).collect()
    )
    assert [row[1:3] for row in actual] == [
        with_assistant_texts(turns[n : n + 3]) for n in range(0, 16, 3)
    ]
    assert len({row[3] for row in actual}) > 1
    chats_df = format_chats(messages_df, segment_turns=3).select(
        "conv_id", *parsed_columns
    )
    assert sorted(chats_df.collect()) == [
        (1, *with_assistant_texts(turns)),
        (2, [("assistant", "ok")], ["ok"]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert chain_turns(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
    assert format_chats(spark.createDataFrame([], MESSAGES_SCHEMA)).collect() == []


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(opening="### ")


def test_audit_matches_digests_of_raw_turns(spark, archive):
    edge_cases = [
        (-1, 0, "assistant", "b"),
        (-1, 0, "assistant", None),
        (-2, 0, "user", "</turn> \\"),
    ]
    turns_df = queries.load(spark, archive, "conversations").union(
        spark.createDataFrame(edge_cases, TURNS_SCHEMA)
    )
    rows = sorted((*row[:3], row.text or "") for row in turns_df.collect())
    expected = []
    for conv_id, group in groupby(rows, lambda row: row[0]):
        turns = [row[2:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    assert (
        sorted(
            audit_chats(format_chats(chain_turns(turns_df)))
            .drop("formatted_chars")
            .collect()
        )
        == expected
    )
