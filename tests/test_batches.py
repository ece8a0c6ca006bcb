"""Python workers hold a bounded share of what a task reads. The passages are made up for these tests."""

import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from calltone import schemas
from calltone.jobs.end_to_end import build_report_from_transcripts
from calltone.jobs.repairs import repair_metrics
from calltone.models import linear
from calltone.operators import cleaning, lexicon, payloads
from calltone.operators.classifier import classify_blocks
from calltone.sources import csv_records
from calltone.streaming.runner import Target
from calltone.streaming.stages import extract_blocks, extract_blocks_from_csv
from calltone.streaming.upserts import upsert_corrected_transcripts
from tests.builders import (
    BROKER,
    make_assets,
    append_parquet_file,
    make_df,
    make_turn,
    make_transcript,
    values,
)

MB = 2**20
# Each of four tasks gets about 7 MB of text.
CALLS, WORDS = 280, 10_000
# Only Python reads a list that ends in a comma.
PAYLOAD = f"[{make_turn('gain', words=WORDS)}, {make_turn('loss', BROKER, WORDS)},]"


@pytest.fixture
def small_workers(monkeypatch, configure):
    """Start from Spark's own batch size, and let a kernel fail if it is handed too much."""

    def bounded(kernel, limit):
        # Spark takes a function as an Arrow UDF only with these hints.
        def run(texts: pa.Array, *args: pa.Array, **options: pa.Array) -> pa.Array:
            if texts.nbytes > limit:
                raise MemoryError(f"{kernel.__name__} got {texts.nbytes} bytes")
            return kernel(texts, *args, **options)

        return run

    configure({"spark.sql.execution.arrow.maxBytesPerBatch": str(64 * MB)})
    for module, name, limit in (
        (csv_records, "open_after", MB),
        (payloads, "_rewrite_batch", 5 * MB),
        (cleaning, "_lemmatize_batch", MB),
        (lexicon, "_sum_batch", MB),
        (linear, "_logits_batch", MB),
    ):
        monkeypatch.setattr(module, name, bounded(getattr(module, name), limit))


@pytest.fixture
def workers_per_task(monkeypatch, tmp_path_factory):
    """A function that gives the numbers of Python workers that single tasks have used for text so far."""
    folder = tmp_path_factory.mktemp("workers")

    def noted(kernel):
        def run(texts: pa.Array, *args: pa.Array, **options: pa.Array) -> pa.Array:
            (folder / f"{TaskContext.get().taskAttemptId()}.{os.getpid()}").touch()
            return kernel(texts, *args, **options)

        return run

    for module, name in (
        (payloads, "_rewrite_batch"),
        (cleaning, "_lemmatize_batch"),
        (lexicon, "_sum_batch"),
        (linear, "_logits_batch"),
    ):
        monkeypatch.setattr(module, name, noted(getattr(module, name)))
    return lambda: set(Counter(note.stem for note in folder.iterdir()).values())


@pytest.fixture
def long_calls(tmp_path):
    calls = [
        make_transcript(number, PAYLOAD, company_name=f"Acme {number}")
        for number in range(CALLS)
    ]
    return append_parquet_file(tmp_path / "transcripts", schemas.TRANSCRIPTS, calls)


def test_texts_in_slices_score_like_texts_alone(spark, configure):
    long = "slightly margins loss " * 30_000
    texts = [
        None,
        long,
        "",
        None,
        long + "gain",
        *["rarely gain caf\xe9 grew " * 900] * 40,
        "12",
        None,
    ]
    turns = make_df(spark, "place int, text string", list(enumerate(texts))).coalesce(1)
    tools = make_assets(spark)

    def scored():
        cleaned = cleaning.clean_turns(turns, tools.lemmatizer).drop("text")
        return tools.lexicon.score(classify_blocks(cleaned, tools.model)).collect()

    together = scored()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert together == scored()
    assert [row.block_length for row in together] == [
        0,
        90_000,
        0,
        0,
        90_001,
        *[3_600] * 40,
        0,
        0,
    ]


def test_the_report_is_made_with_small_workers(
    spark, tmp_path, long_calls, small_workers
):
    report = build_report_from_transcripts(
        spark, long_calls, str(tmp_path / "work"), make_assets(spark)
    )
    assert values(report, "blocks", "vader_gap", "finbert_gap") == [
        (2 * CALLS, 2.0, 2.0)
    ]


def test_blocks_are_extracted_with_small_workers(
    spark, tmp_path, long_calls, small_workers
):
    run = extract_blocks(
        spark,
        long_calls,
        Target.under(str(tmp_path), "blocks"),
        make_assets(spark).lemmatizer,
    )
    expected = [(number, place, WORDS) for number in range(CALLS) for place in (0, 1)]
    assert (
        sorted(values(run.data, "transcript_id", "block_idx", "block_length"))
        == expected
    )


def test_a_csv_file_is_read_with_small_workers(spark, tmp_path, small_workers):
    file = tmp_path / "raw.csv"
    target = Target.under(str(tmp_path), "blocks")
    record = f'ACME,Acme,2024,4,2025-01-14 16:30:00,"{PAYLOAD}"'
    file.write_text(
        "\n".join([",".join(schemas.SERIALISED_CALL.names), *[record] * CALLS])
    )
    run = extract_blocks_from_csv(
        spark, str(file), target, make_assets(spark).lemmatizer
    )
    expected = [(number, place, WORDS) for number in range(CALLS) for place in (0, 1)]
    assert (
        sorted(values(run.data, "record_no", "block_idx", "block_length")) == expected
    )


def test_metrics_are_repaired_with_small_workers(
    spark, tmp_path, long_calls, small_workers
):
    calls = repair_metrics(
        spark, long_calls, str(tmp_path / "work"), make_assets(spark)
    ).table.data
    assert (
        values(calls, "total_blocks", "vader_gap", "finbert_gap")
        == [(2, 2.0, 2.0)] * CALLS
    )


def test_metrics_are_repaired_with_two_workers_per_task(
    spark, tmp_path, workers_per_task
):
    source = append_parquet_file(
        tmp_path / "transcripts", schemas.TRANSCRIPTS, [make_transcript(1, PAYLOAD)]
    )
    calls = repair_metrics(
        spark, source, str(tmp_path / "work"), make_assets(spark)
    ).table.data
    assert values(calls, "total_blocks", "vader_gap", "finbert_gap") == [(2, 2.0, 2.0)]
    assert workers_per_task() == {2}


def test_corrections_are_stored_with_small_workers(
    spark, tmp_path, long_calls, small_workers
):
    target = Target.under(str(tmp_path), "current")
    lemmatizer = make_assets(spark).lemmatizer
    upsert_corrected_transcripts(spark, long_calls, target, lemmatizer)
    correction = make_transcript(CALLS, PAYLOAD, company_name="Acme 0")
    append_parquet_file(tmp_path / "transcripts", schemas.TRANSCRIPTS, [correction])
    run = upsert_corrected_transcripts(spark, long_calls, target, lemmatizer)
    expected = [
        (number, place, WORDS) for number in range(1, CALLS + 1) for place in (0, 1)
    ]
    assert (
        sorted(values(run.data, "transcript_id", "block_idx", "block_length"))
        == expected
    )


def test_corrections_are_stored_with_one_worker_per_task(
    spark, tmp_path, workers_per_task
):
    target = Target.under(str(tmp_path), "current")
    lemmatizer = make_assets(spark).lemmatizer
    for number in (1, 2):
        source = append_parquet_file(
            tmp_path / "transcripts",
            schemas.TRANSCRIPTS,
            [make_transcript(number, PAYLOAD)],
        )
        run = upsert_corrected_transcripts(spark, source, target, lemmatizer)
    blocks = values(run.data, "transcript_id", "block_idx", "block_length")
    assert sorted(blocks) == [(2, 0, WORDS), (2, 1, WORDS)]
    assert workers_per_task() == {1}
