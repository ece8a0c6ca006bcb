"""Tests for the line-level suffix array and line deduplication against brute-force references."""

import random
from os.path import commonprefix

from calltone.llm import queries
from calltone.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from calltone.llm.suffix_array import rank_suffixes, build_suffix_array
from calltone.sources.scratch import Workspace
from tests.compare import assert_same_rows
from tests.llm.samples import (
    assert_query_matches_sql,
    make_documents_df,
    get_executed_plan,
    words_of,
)


def brute_force_dedup(rows, min_lines, min_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words_of(line)]
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i] for i in nonblank_indices[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(nonblank_indices[start:end])
                seen.add(run)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


def test_suffix_array_is_sorted_with_exact_lcp(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    sequences = [
        rng.choices([0, 1, 2], [8, 2, 1], k=rng.randrange(1, 16)) for _ in range(40)
    ]
    rows = [
        (seq_id, pos, symbol)
        for seq_id, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    symbols_df = spark.createDataFrame(rows, "sequence int, position int, symbol long")
    with Workspace() as workspace:
        suffix_rows = (
            build_suffix_array(rank_suffixes(symbols_df, workspace), workspace)
            .orderBy("slot")
            .collect()
        )
    suffixes = [tuple(sequences[seq_id][pos:]) for seq_id, pos, _ in rows]
    expected = sorted(set(suffixes))
    assert len({row.slice for row in suffix_rows}) > 1
    assert [
        tuple(sequences[row.sequence][row.position :]) for row in suffix_rows
    ] == expected
    assert [row.copies for row in suffix_rows] == list(map(suffixes.count, expected))
    assert [row.lcp for row in suffix_rows] == [
        len(commonprefix(p)) for p in zip([(), *expected], expected)
    ]


def test_line_dedup_matches_brute_force(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    shared_lines = [
        "a",
        "b",
        "c",
        "d",
        "",
        " ",
        "six ch",
        "seven c",
        "a line of twenty chars",
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices([*shared_lines, f"own {doc_id}"], k=rng.randrange(1, 14))
            ),
        )
        for doc_id in range(60)
    ]
    result = remove_repeated_lines(
        make_documents_df(spark, rows), min_lines=4, min_chars=12
    )
    assert "Python" not in get_executed_plan(result)
    assert_same_rows(
        result.drop("repeated_runs").collect(), brute_force_dedup(rows, 4, 12)
    )


def test_keeps_only_first_occurrence_of_short_line_regardless_of_frequency(spark):
    footers = ["All rights reserved."] * 12 + ["Read more"] * 2
    rows = [
        (doc_id, f"own {doc_id}\n{footer}") for doc_id, footer in enumerate(footers)
    ]
    expected = [
        (doc_id, text if doc_id in (0, 12) else f"own {doc_id}")
        for doc_id, text in rows
    ]
    assert_same_rows(
        drop_repeated_lines(make_documents_df(spark, rows)).collect(), expected
    )


def test_handles_edge_case_rows_and_reports_repeated_runs(spark):
    long_line = "é" * 300_000
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "x\na\n\nb\nc\ny"),
        (None, "a\nb\nc"),
        (3, None),
    ]
    rows += [(4, ""), (5, f"{long_line}\nmiddle\n{long_line}"), (6, "a")]
    df = make_documents_df(
        spark, [(*row, 7, "old") for row in rows], ", line int, repeated_runs string"
    )
    assert_same_rows(
        remove_repeated_lines(df).collect(),
        [
            (1, "a\nb\nc", 7, [], 0),
            (1, "a\nb\nc", 7, [], 0),
            (2, "x\n\ny", 7, [(1, 3, 1)], 3),
            (None, "a\nb\nc", 7, [], 0),
            (3, None, 7, [], 0),
            (4, "", 7, [], 0),
            (5, f"{long_line}\nmiddle", 7, [(2, 1, 5)], 1),
            (6, "", 7, [(0, 1, 1)], 1),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, archive):
    assert_query_matches_sql(queries.line_dedup, spark, archive)
