"""Tests for the containment search against a brute-force comparison of all item-document pairs."""

import random

import pytest

from calltone.llm import queries
from calltone.llm.decontamination import drop_contaminated, flag_contamination
from tests.compare import assert_same_rows
from tests.llm.samples import (
    assert_query_matches_sql,
    make_documents_df,
    make_random_text,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def shingles(text, width=5):
    words = text.split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def fragment_text(text):
    """Split text into fragments that preserve its shingles but are too short for a passage match."""
    words = text.split()
    return " gap ".join(" ".join(words[i : i + 12]) for i in range(0, len(words), 8))


def test_finds_items_of_any_size_at_threshold(spark):
    rng = random.Random(7)
    items = [
        (size, f"which of these is the one {make_random_text(size, size)}")
        for size in range(3, 90)
    ]
    rows = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1))])
        rows.append(
            (
                doc_id,
                f"{make_random_text(1000 + doc_id, 30)} {excerpt} {make_random_text(2000 + doc_id, 30)}",
            )
        )
    rows += [(400 + doc_id, fragment_text(text)) for doc_id, text in rows]
    expected = []
    item_shingles = {item_id: shingles(text) for item_id, text in items}
    item_passages = {item_id: shingles(text, 13) for item_id, text in items}
    for doc_id, text in rows:
        doc_shingles, doc_passages = shingles(text), shingles(text, 13)
        containment = {
            key: len(item & doc_shingles) / len(item)
            for key, item in item_shingles.items()
        }
        matches = {
            key: score
            for key, score in containment.items()
            if score >= 0.8 or item_passages[key] & doc_passages
        }
        expected.append(
            (doc_id, bool(matches), sorted(matches), max(matches.values(), default=0.0))
        )
    flagged_df = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).drop("text")
    assert {0.0, 0.8, 1.0} <= {row[3] for row in expected[400:]}
    assert sorted(flagged_df.collect()) == expected


def test_passage_match_flags_all_items_containing_it(spark):
    template = make_random_text(50, 20)
    words = make_random_text(51, 100).split()
    items = [
        (item_id, f"{template} {make_random_text(item_id, 40)}") for item_id in range(9)
    ]
    duplicate_ids = list(range(10, 20))
    items += [(item_id, " ".join(words)) for item_id in duplicate_ids]
    cases = [
        (" ".join(words[start : start + 13]), duplicate_ids, 9 / 96)
        for start in range(88)
    ]
    cases += [
        (" ".join(words[:12]), [], 0.0),
        (template, [*range(9)], 16 / 56),
        (make_random_text(3, 13), [3], 9 / 56),
    ]
    rows = [
        (doc_id, f"{make_random_text(60, 9)} {case[0]} {make_random_text(61, 9)}")
        for doc_id, case in enumerate(cases)
    ]
    flagged_df = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).drop("text")
    assert sorted(flagged_df.collect()) == [
        (n, bool(case[1]), *case[1:]) for n, case in enumerate(cases)
    ]


@pytest.mark.parametrize("questions", [9, 900])
def test_finds_shared_passage_regardless_of_question_count(spark, questions):
    items = [
        (item_id, f"{make_random_text(-1, 200)} {make_random_text(5 + item_id, 10)}")
        for item_id in range(questions)
    ]
    rows = [
        (
            1,
            f"{make_random_text(2, 40)} {make_random_text(-1, 150)} {make_random_text(3, 40)}",
        ),
        (2, make_random_text(4, 200)),
    ]
    flagged_df = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).drop("text")
    assert sorted(flagged_df.collect()) == [
        (1, True, list(range(questions)), 146 / 206),
        (2, False, [], 0.0),
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    question = "What is the Capital of Österreich, then?"
    items = [
        (1, question),
        (1, question),
        (2, "red green blue"),
        (3, None),
        (4, "?!"),
        (None, "xy z"),
    ]
    cases = [
        (
            1,
            f"{make_random_text(1, 80_000)} “what IS the\xa0capital of ÖSTERREICH” then",
            True,
            [1],
        ),
        (None, "so red, green, blue it is", True, [2]),
        (2, "red green blue", True, [2]),
        (2, "red green blue", True, [2]),
        (2, "red green and blue", False, []),
        (3, "xy z", True, []),
        (4, None, False, []),
        (5, "", False, []),
    ]
    documents_df = make_documents_df(
        spark,
        [(*case[:2], "x", 7) for case in cases],
        ", item string, contaminated int",
    )
    flagged_df = flag_contamination(documents_df, make_benchmark_df(spark, items)).drop(
        "containment"
    )
    assert_same_rows(
        flagged_df.collect(), [(*case[:2], "x", *case[2:]) for case in cases]
    )
    clean_rows = [(*case[:2], "x", 7) for case in cases if not case[2]]
    assert_same_rows(
        drop_contaminated(documents_df, make_benchmark_df(spark, items)).collect(),
        clean_rows,
    )


def test_empty_tables(spark):
    rows = [(1, make_random_text(1, 9))]
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).collect()
        == rows
    )
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )


def test_query_matches_sql(spark, archive):
    assert_query_matches_sql(queries.decontamination, spark, archive)
