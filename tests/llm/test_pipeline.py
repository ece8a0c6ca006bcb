"""Tests for the corpus pipeline, with one synthetic document for each stage to remove."""

import pytest

import corpus_pipeline
from calltone.llm.resumable import run_stages
from calltone.llm.sentence_pieces import decode_pieces
from calltone.sources.archive import table_path
from calltone.sources.tables import InputError
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, make_random_text

EXTRA_COLUMNS = ", lang string, n_chars long, kept string"


def article(seed):
    return f"The {make_random_text(seed, 30)} and the {make_random_text(seed + 100, 30)} of it."


def write_corpus(spark, corpus_dir, rows, benchmark_text=None):
    make_documents_df(spark, rows, EXTRA_COLUMNS).write.parquet(
        table_path(corpus_dir, "documents")
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text or make_random_text(9, 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(table_path(corpus_dir, "benchmark"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    long_text = "\n".join(article(seed) for seed in range(1000, 1100))
    clean = [(1, article(1)), (2, long_text), (None, article(3))]
    removed = [
        (3, None),
        (4, ""),
        (5, "### " * 30),
        (6, article(1)),
        (7, f"{article(1)} More."),
    ]
    removed += [(8, f"{article(4)} {make_random_text(9, 20)}"), (1, article(1))]
    partial_duplicate = (9, f"{article(1)}\n{article(5)}")
    write_corpus(
        spark,
        tmp_path,
        [(*row, None, None, "x") for row in [*clean, *removed, partial_duplicate]],
    )
    result = decode_pieces(corpus_pipeline.run(spark, str(tmp_path)))
    assert_same_rows(
        result.select("doc_id", "text", "lang", "n_chars", "kept").collect(),
        [
            (doc_id, text, None, len(text), "x")
            for doc_id, text in [*clean, (9, article(5))]
        ],
    )


def test_drops_contaminated_documents_even_after_line_dedup(spark, tmp_path):
    benchmark_text = "\n".join(make_random_text(seed, 16) for seed in (20, 21, 22))
    contaminated = [
        (doc_id, f"{article(doc_id)} {benchmark_text} {article(doc_id + 10)}")
        for doc_id in (1, 2)
    ]
    write_corpus(
        spark,
        tmp_path,
        [(*row, None, None, "x") for row in [*contaminated, (3, article(3))]],
        benchmark_text,
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [3]


def test_thorough_stages_leave_no_document_fragments(spark, tmp_path):
    benchmark_text = "\n".join(make_random_text(seed, 12) for seed in (20, 21, 22))
    contaminated = [
        (doc_id, f"{article(doc_id)} {benchmark_text} {article(doc_id + 10)}")
        for doc_id in (1, 2)
    ]
    original = "\n".join(map(article, range(30, 40)))
    rows = [
        *contaminated,
        (3, original),
        (4, f"{original}\n{article(4)}"),
        (5, f"{article(30)}\nRead more"),
    ]
    write_corpus(
        spark,
        tmp_path / "corpus",
        [(*row, None, None, "x") for row in rows],
        benchmark_text,
    )
    tables = run_stages(
        spark, corpus_pipeline.THOROUGH_STAGES, f"{tmp_path}/corpus", f"{tmp_path}/out"
    )
    ids_by_stage = [
        sorted(row.doc_id for row in table.data.collect()) for table in tables
    ]
    assert ids_by_stage == [[1, 2, 3, 4, 5], [3, 4, 5], [3, 5], [3, 5], [3], [3]]


def test_downstream_stages_pass_through_null_and_empty_text(spark, tmp_path):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", 0, "x"),
        (None, None, None, None, None),
    ]
    write_corpus(spark, tmp_path, rows)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert_same_rows(
            stage(
                spark, make_documents_df(spark, rows, EXTRA_COLUMNS), str(tmp_path)
            ).collect(),
            rows,
        )
    encoded_df = corpus_pipeline.sentence_pieces(
        spark, make_documents_df(spark, rows, EXTRA_COLUMNS), str(tmp_path)
    )
    assert encoded_df.select("piece_ids", "n_pieces").collect() == [
        (None, None),
        ([], 0),
        (None, None),
    ]


def test_dedup_stages_keep_lowest_id_and_add_no_columns(spark, tmp_path):
    duplicates_df = make_documents_df(spark, [(2, article(1)), (1, article(1))])
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_duplicates):
        assert stage(spark, duplicates_df, str(tmp_path)).collect() == [(1, article(1))]


def test_resumes_from_failed_stage_unless_input_changed(spark, tmp_path):
    corpus_dir = str(tmp_path / "corpus")
    output_dir = str(tmp_path / "out")
    calls = []
    rows = [(doc_id, "text", None, None, None) for doc_id in range(6)]
    write_corpus(spark, corpus_dir, rows)

    def run_job(second_condition):
        def make_filter_stage(condition):
            return lambda spark, docs, corpus: calls.append(condition) or docs.filter(
                condition
            )

        stages = [
            ("first", make_filter_stage("doc_id > 0")),
            ("second", make_filter_stage(second_condition)),
        ]
        return [
            table.rows for table in run_stages(spark, stages, corpus_dir, output_dir)
        ]

    failing_condition = "assert_true(doc_id < 5, 'stopped for the test') IS NULL"
    with pytest.raises(Exception, match="stopped for the test"):
        run_job(failing_condition)
    assert run_job("doc_id > 2") == run_job("doc_id > 2") == [5, 3]
    assert calls == ["doc_id > 0", failing_condition, "doc_id > 2"]
    make_documents_df(spark, rows, EXTRA_COLUMNS).write.parquet(
        table_path(corpus_dir, "documents"), "append"
    )
    with pytest.raises(InputError, match="name a new folder"):
        run_job("doc_id > 2")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
