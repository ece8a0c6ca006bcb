"""Detect short benchmark items inside long documents using MinHash containment search.

An item's *containment* in a document is the fraction of its shingles that occur in the document.
Unlike Jaccard similarity, it does not decrease as the document grows.

Items are partitioned by size. Each partition has its own bottom-k MinHash signature length, slightly
more than the number of shingles its largest item can miss while still counting as contained. A
document that contains an item is therefore guaranteed to match enough of its signature, regardless
of document length. These candidates are then verified against all shingles.

An excerpt also leaks an item, however small a fraction of it that is, so the same pass searches for
every *passage* of each item: all its overlapping word n-grams of a fixed length. Many items can share
a passage, such as questions about the same reading text. Each passage is indexed once, with a hash
identifying the set of items that contain it (the ``circle`` column).

In both steps, a Bloom filter discards non-benchmark shingles as soon as they are hashed. The joins
therefore scale with the matches, not the corpus size, even for a benchmark too large to broadcast.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from calltone.llm.bloom import build_filter, might_contain
from calltone.llm.documents import (
    run_kernel,
    to_struct_array,
    text_hash,
    join_document_results,
    exclude_documents,
)
from calltone.llm.hashing import Words, to_list_array
from calltone.operators.balance import as_lookup, join_aggregate
from calltone.sources.scratch import Workspace, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# This many consecutive words are unlikely to match an item by chance.
PASSAGE_WORDS = 13
# Signature length beyond the allowed misses, so a single common phrase does not produce a candidate.
MIN_HITS = 2
# Shingles shared by more items than this are template text. Signatures avoid them where possible.
MAX_ITEMS_PER_SHINGLE = 8

_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Add ``contaminated``, the matching ``item_ids``, and their maximum ``containment``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is tokenized into lowercase alphanumeric
    words, so matching ignores case and punctuation. An item matches if its containment is at least
    the threshold; an item shorter than ``shingle_words`` words must occur in full.
    Regardless of containment, an item also matches if the document contains ``passage_words``
    consecutive words from it, no matter how many other items share that passage.

    Every row is returned and evaluated on its full text regardless of id, so duplicate rows get the
    same result. Null texts and texts without words never match, on either side. With an empty
    benchmark, all documents are clean with containment 0. Texts with a duplicate or null item id
    are matched independently.
    """

    def build_result(match: Column) -> Column:
        return struct(
            match.isNotNull().alias("contaminated"),
            coalesce(match["item_ids"], array()).alias("item_ids"),
            coalesce(match["containment"], lit(0.0)).alias("containment"),
        )

    matches = _find_contamination(
        documents, benchmark, threshold, shingle_words, passage_words
    )
    return join_document_results(documents, matches, build_result)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return the rows that ``flag_contamination`` considers clean, unchanged."""
    return exclude_documents(
        documents,
        _find_contamination(
            documents, benchmark, threshold, shingle_words, passage_words
        ),
    )


def _find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    width: int,
    passage_words: int,
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    if passage_words < width:
        raise ValueError("passage_words must be at least shingle_words")
    texts = documents.select(struct("doc_id", text_hash()).alias("document"), "text")
    with Workspace() as workspace:
        items = workspace.store(
            _with_signatures(
                workspace.store(_build_item_shingles(benchmark, width)), threshold
            )
        )
        passages, item_groups = _build_passage_index(
            benchmark, passage_words, workspace
        )
        target_shingles = items.filter("in_signature").unionByName(
            passages, allowMissingColumns=True
        )
        # Collects at most ``width`` rows, one per shingle width, plus one for the passages.
        cutoffs = dict(
            target_shingles.groupBy("width").agg(F.max("shingle")).collect()
        ) or {width: 0}
        hits = workspace.store(
            _sketch_texts(texts, cutoffs, target_shingles)
            .join(
                as_lookup(
                    target_shingles.select("shingle", "item", "min_hits", "circle")
                ),
                "shingle",
            )
            .groupBy("document", "item", "min_hits", "circle")
            .count()
            .filter("circle IS NOT NULL OR count >= min_hits")
        )
        passage_matches = hits.select("document", "circle").join(item_groups, "circle")
        candidates = workspace.store(
            hits.filter("circle IS NULL")
            .unionByName(passage_matches, allowMissingColumns=True)
            .groupBy("document", "item")
            .agg((count("circle") > 0).alias("quoted"))
        )
        candidate_texts = texts.join(
            as_lookup(candidates.select("document")), "document", "left_semi"
        )
        unbounded_cutoffs = {
            shingle_width: np.iinfo(np.int64).max
            for shingle_width in cutoffs
            if shingle_width <= width
        }
        document_shingles = _sketch_texts(candidate_texts, unbounded_cutoffs, items)
        return stored(
            candidates.join(
                as_lookup(items.select("item", "shingle", "size", "needed")), "item"
            )
            .join(document_shingles, ["document", "shingle"], "left_semi")
            .groupBy("document", "item", "size", "needed", "quoted")
            .count()
            .filter("quoted OR count >= needed")
            .groupBy("document.doc_id", "document.text_hash")
            .agg(
                sort_array(collect_set("item.item_id")).alias("item_ids"),
                F.max(col("count") / col("size")).alias("containment"),
            )
        )


def _build_item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        words = _tokenize_normalized(texts)
        fingerprints, sizes = words.shingle_sets(width, keep_short=True)
        shingles = to_list_array(fingerprints.view(np.int64), sizes)
        return to_struct_array(
            width=np.minimum(words.counts, width), size=sizes, shingles=shingles
        )

    shingle_sets = run_kernel(
        compute_shingles, "width long, size long, shingles array<long>", col("text")
    )
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(struct("item_id", text_hash()).alias("item"), shingle_sets.alias("set"))
        .select(
            "item", "set.width", "set.size", explode("set.shingles").alias("shingle")
        )
    )


def _build_passage_index(
    benchmark: DataFrame, passage_words: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return distinct passages with their item group id (``circle``), and the items in each group."""
    ngrams = workspace.store(
        _build_item_shingles(benchmark, passage_words).filter(
            col("width") == passage_words
        )
    )
    item_group_id = bit_xor(xxhash64("item")).alias("circle")
    passages = workspace.store(ngrams.groupBy("width", "shingle").agg(item_group_id))
    return (
        passages,
        ngrams.join(passages, "shingle").select("circle", "item").distinct(),
    )


def _with_signatures(shingles: DataFrame, threshold: float) -> DataFrame:
    """Add the ``in_signature`` flag and the ``min_hits`` implied by the containment threshold."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )

    def max_misses(size: Column) -> Column:
        return floor(size * (denominator - numerator) / denominator)

    # The sizes in a partition differ by a factor of at most the square root of two.
    partition = ceil(2 * log2("size"))
    largest_size = greatest(ceil(F.pow(lit(2), partition / 2)), "size")
    signature_length = least(max_misses(largest_size) + MIN_HITS, "size")
    is_template = col("count") > MAX_ITEMS_PER_SHINGLE
    rank = row_number().over(Window.partitionBy("item").orderBy(is_template, "shingle"))
    return join_aggregate(
        shingles, shingles.groupBy("shingle").count(), ["shingle"]
    ).select(
        *shingles.columns,
        (rank <= signature_length).alias("in_signature"),
        (signature_length - max_misses(col("size"))).alias("min_hits"),
        (col("size") - max_misses(col("size"))).alias("needed"),
    )


def _sketch_texts(
    texts: DataFrame, cutoffs: dict[int, int], target_shingles: DataFrame
) -> DataFrame:
    """Return each text's shingle hashes that are within their width's cutoff and pass the Bloom filter."""
    bloom = texts.sparkSession.sparkContext.broadcast(
        build_filter(target_shingles, "shingle")
    )

    def compute_sketch(width: int, batch: pa.Array) -> pa.Array:
        fingerprints, sizes = _tokenize_normalized(batch).shingles(width)
        hashes = fingerprints.view(np.int64)
        selected = np.flatnonzero(hashes <= cutoffs[width])
        selected = selected[might_contain(bloom.value, hashes[selected])]
        return to_list_array(
            hashes[selected],
            np.diff(np.searchsorted(selected, np.cumsum(sizes)), prepend=0),
        )

    sketch_cols = [
        run_kernel(partial(compute_sketch, width), "array<long>", col("text"))
        for width in cutoffs
    ]
    sketches = texts.select("document", concat(*sketch_cols).alias("sketch"))
    return sketches.select("document", explode("sketch").alias("shingle"))


def _tokenize_normalized(texts: pa.Array) -> Words:
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _OTHER_PUNCTUATION, " "
    )
    _, offsets, data = lowercased.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return Words.of(
        pa.Array.from_buffers(
            lowercased.type, len(lowercased), [None, offsets, normalized]
        )
    )
