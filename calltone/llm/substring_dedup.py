"""Exact substring deduplication: remove long passages that occur earlier in the corpus.

Texts are split into overlapping blocks. Blocks containing the first occurrence of a repeated word
window form the *reference*. It is partitioned into shards of bounded size, and a suffix automaton
is built for each shard. Blocks are streamed through the automata to compute matching statistics,
and the maximal spans whose matches are long enough and first occur earlier are removed.

Matching every block against every shard would be quadratic in corpus size, so window fingerprints
route each block to the relevant shards; each block-to-shard assignment is a *visit*. Fingerprints
are only used for routing: the automata compare actual words, so hash collisions never remove text.
"""

import gc
import math
import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline_outer,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from calltone.functions.values import compute_once
from calltone.llm.documents import (
    run_kernel,
    to_struct_array,
    text_hash,
    join_document_results,
    split_words,
)
from calltone.llm.hashing import Words, positions_within_groups
from calltone.llm.repeats import find_repeats
from calltone.llm.suffix_automaton import SuffixAutomaton
from calltone.operators.balance import with_shuffle_join_hint, join_aggregate
from calltone.sources.scratch import Workspace, stored

MIN_WORDS = 20
# Window start positions per block, reference blocks per shard, and blocks streamed per task.
BLOCK_WINDOWS = 128
SHARD_BLOCKS = 256
LOT_BLOCKS = 4096
# Maximum reference text size for broadcasting automata, which are about ten times larger.
MAX_BROADCAST_BYTES = 4 * 2**20

_SPANS_SCHEMA = "doc_id long, text_hash long, start int, end int"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by starting word index, and are evaluated on the
    original input. Replaces ``text`` with the remaining text, preserving its whitespace, and adds
    ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word indices, end exclusive).
    Automata are broadcast if the reference is at most ``max_broadcast_bytes``. Otherwise, blocks
    are shuffled to their shards, with the same result.

    All rows are preserved, so empty input returns an empty DataFrame. Null and empty texts are
    unchanged and have no words. Rows with a null ``doc_id`` cannot be ordered, so they are neither
    deduplicated nor matched against. Duplicate rows get the same result. Long texts are
    distributed across tasks by block.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    with Workspace() as workspace:
        passages = workspace.store(
            _extract_passages(
                texts, _assign_shards(texts, min_words, workspace), min_words
            )
        )
        reference = passages.filter("is_reference")
        reference_bytes = reference.agg(F.sum("n_bytes")).first()[0] or 0
        match_fn = (
            _match_by_broadcast
            if reference_bytes <= max_broadcast_bytes
            else _match_by_shuffle
        )
        spans_by_doc = stored(
            match_fn(passages, reference, min_words)
            .groupBy("doc_id", "text_hash")
            .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
        )
    return join_document_results(
        documents,
        spans_by_doc,
        lambda result: run_kernel(_cut, _RESULT_SCHEMA, col("text"), result["spans"]),
    )


def _assign_shards(texts: DataFrame, min_words: int, workspace: Workspace) -> DataFrame:
    """Return each document's block-to-shard assignments, flagging each shard's reference blocks."""

    def fingerprint_windows(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints, sizes = Words.of(batch["text"]).shingles(min_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        return fingerprints, doc_ids, positions_within_groups(sizes) // BLOCK_WINDOWS

    with Workspace() as routing_workspace:
        repeats = find_repeats(texts, fingerprint_windows, routing_workspace)
        block_pairs = workspace.store(
            repeats.drop("fingerprint", "occurrences").distinct()
        )
    is_first = expr("doc_id = first_doc_id AND part = first_part")
    n_shards = max(1, math.ceil(block_pairs.filter(is_first).count() / SHARD_BLOCKS))
    # Co-locate adjacent blocks so that a duplicate spanning them is routed to a single shard.
    shard = pmod(xxhash64("first_doc_id", expr("first_part div 32")), lit(n_shards))
    visits = block_pairs.withColumn("shard", shard)
    salt_counts = visits.groupBy("shard").agg(
        ceil(count("*") / LOT_BLOCKS).alias("lots")
    )
    return workspace.store(
        join_aggregate(visits, salt_counts, ["shard"])
        .repartition("doc_id")
        .groupBy("doc_id", "part", "shard", "lots")
        .agg(bool_or(is_first).alias("is_reference"))
        .groupBy("doc_id")
        .agg(
            collect_list(struct("part", "shard", "lots", "is_reference")).alias(
                "visits"
            )
        )
    )


def _extract_passages(texts: DataFrame, visits: DataFrame, min_words: int) -> DataFrame:
    """Return one row per block-to-shard assignment, with the block's text."""

    def with_passage(visit: Column, words: Column) -> Column:
        start = visit["part"] * BLOCK_WINDOWS
        block = F.slice(words, start + 1, BLOCK_WINDOWS + min_words - 1)
        passage = array_join(block, " ").cast("binary")
        return visit.withField("start", start).withField("passage", passage)

    blocks = compute_once(
        split_words(col("text")),
        lambda words: transform("visits", lambda visit: with_passage(visit, words)),
    )
    candidate_docs = texts.join(with_shuffle_join_hint(visits), "doc_id")
    passages = candidate_docs.select("doc_id", text_hash(), blocks.alias("blocks"))
    return passages.select("doc_id", "text_hash", inline_outer("blocks")).withColumn(
        "n_bytes", F.length("passage")
    )


def _match_by_broadcast(
    passages: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    def build_automaton(key: tuple, shard: pa.Table) -> pa.Table:
        automaton = pickle.dumps(tuple(_automaton(shard)))
        return pa.table({"shard": [key[0].as_py()], "automaton": [automaton]})

    automata_df = reference.groupBy("shard").applyInArrow(
        build_automaton, "shard long, automaton binary"
    )
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches = (
            (shard.as_py(), batch.filter(pc.equal(batch["shard"], shard)))
            for batch in batches
            for shard in batch["shard"].unique()
        )
        for shard, group in groupby(shard_batches, key=lambda pair: pair[0]):
            automaton = SuffixAutomaton(*pickle.loads(broadcast_automata.value[shard]))
            for _, candidates in group:
                yield from _find_repeated_spans(
                    automaton, candidates, min_words
                ).to_batches()

    # Sort by shard so a task deserializes each automaton once and holds only one at a time.
    return passages.sortWithinPartitions("shard").mapInArrow(
        match_partition, _SPANS_SCHEMA
    )


def _match_by_shuffle(
    passages: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    """Match blocks by shard, salting skewed shards and replicating their reference to each salt."""

    def match_group(group: pa.Table) -> pa.Table:
        automaton = _automaton(group.filter(pc.invert(group["is_visitor"])))
        return _find_repeated_spans(
            automaton, group.filter(group["is_visitor"]), min_words
        )

    salt = pmod(xxhash64("doc_id", "text_hash", "start"), col("lots"))
    candidates = passages.withColumns({"lot": salt, "is_visitor": lit(True)})
    replicated_reference = reference.withColumn(
        "lot", explode(expr("sequence(0, lots - 1)"))
    )
    combined = candidates.unionByName(
        replicated_reference.withColumn("is_visitor", lit(False))
    )
    return combined.groupBy("shard", "lot").applyInArrow(match_group, _SPANS_SCHEMA)


def _iter_passages(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, int, list[bytes]]]:
    words = map(bytes.split, rows["passage"].to_pylist())
    return zip(rows["doc_id"].to_pylist(), rows["start"].to_pylist(), words)


def _automaton(shard: pa.Table) -> SuffixAutomaton:
    # The states have no reference cycles, and cyclic GC would double the build time.
    gc.disable()
    try:
        return SuffixAutomaton.of(_iter_passages(shard))
    finally:
        gc.enable()


def _find_repeated_spans(
    automaton: SuffixAutomaton, candidates: pa.Table | pa.RecordBatch, min_words: int
) -> pa.Table:
    rows, starts, ends = [], [], []
    for row, (doc_id, start, words) in enumerate(_iter_passages(candidates)):
        span_end = -1
        statistics = automaton.matching_statistics(words, min_words)
        for word_index, (length, first_end) in enumerate(statistics, start):
            if length == min_words and first_end < (doc_id, word_index):
                if word_index - min_words >= span_end:
                    rows.append(row)
                    starts.append(word_index + 1 - min_words)
                    ends.append(0)
                ends[-1] = span_end = word_index + 1
    row_indices = pa.array(rows, pa.int32())
    spans = {"start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())}
    return pa.table(
        {name: candidates[name].take(row_indices) for name in ("doc_id", "text_hash")}
        | spans
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans and their trailing whitespace from the texts."""
    words = Words.of(texts)
    text_bytes = texts.cast(pa.binary()).to_pylist()
    merged = [_merge(row_spans or []) for row_spans in spans.to_pylist()]
    for row, row_spans in enumerate(merged):
        if row_spans:
            starts = words.starts[words.first_word[row] : words.first_word[row + 1]]
            offsets = np.append(starts - words.first_byte[row], len(text_bytes[row]))
            bounds = [0, *offsets[np.ravel(row_spans)], None]
            text_bytes[row] = b"".join(
                text_bytes[row][start:end]
                for start, end in zip(bounds[::2], bounds[1::2])
            )
    return to_struct_array(
        text=pa.array(text_bytes, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=pa.array(
            [sum(end - start for start, end in row_spans) for row_spans in merged],
            pa.int64(),
        ),
        removed_spans=pa.array(merged, _SPAN_LIST_TYPE),
    )


def _merge(sorted_spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged
