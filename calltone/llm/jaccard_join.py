"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Shingles are counted over the corpus, and each set is sorted rarest first. A similar pair must
   share a prefix shingle, so sets whose prefix no other document shares are pruned.
3. A shingle's bucket (the ``home`` column) is the first document that contains it. Each set is
   assigned to the buckets of its prefix, which are few, since adjacent shingles usually share one.
4. Buckets are packed or split into *tiles* of bounded size, which ``adaptive_prefix`` joins.
5. An oversized bucket may hold unrelated documents that quote different parts of one long page.
   Before being cross-joined, they are rebucketed by the first set of similar size that shares a
   prefix shingle.

Shingles are compared by 64-bit fingerprints, and no text is shuffled after step 1.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from calltone.llm.adaptive_prefix import ShingleSet, find_similar_sets
from calltone.llm.documents import (
    run_kernel,
    to_struct_array,
    text_hash,
    join_document_results,
    exclude_documents,
)
from calltone.llm.hashing import Words, mix
from calltone.llm.repeats import find_repeats
from calltone.operators.balance import as_lookup, with_shuffle_join_hint, join_aggregate
from calltone.operators.graph import connected_components
from calltone.sources.scratch import Workspace, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A chunk holds about this many sets or shingles, whichever comes first. A tile is one or two chunks.
LOT_SETS = 256
SHINGLES_PER_CHUNK = 250_000

_LINK_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("other_id", pa.int64()), ("similarity", pa.float64())]
)


class SimilarPairs(NamedTuple):
    """Similar pairs of representatives (``links``) and each document's representative (``members``)."""

    links: DataFrame
    members: DataFrame


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    A document's shingles are its distinct n-grams of ``shingle_words`` words after ASCII
    lowercasing; a shorter text is one shingle. Two documents are linked if their similarity is at
    least the threshold. Pairs that are already connected are not verified, so the cost of a large
    group of near-duplicates is linear in its size rather than quadratic.

    Every row is returned; empty input gives empty output. A null or wordless text has no shingles
    and matches nothing. A row with a null id matches nothing and has a null component. Rows that
    share an id, including duplicates, are in the same component. Texts are never truncated.
    """
    results = _SimilarityJoin(documents, threshold, shingle_words).components()
    return join_document_results(
        documents, results, lambda result: result.dropFields("doc_id", "text_hash")
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``group_near_duplicates``.

    If several rows have that id, the one with the smallest hash is kept. Rows with a null id are kept.
    """
    join = _SimilarityJoin(documents, threshold, shingle_words)
    retained = exclude_documents(
        documents, join.components().filter("doc_id != component_id")
    )
    if not join.ids_repeat:
        return retained
    row = struct("*")
    canonical_row = min_by(row, xxhash64(to_json(row))).alias("row")
    deduplicated = (
        retained.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("row.*")
    )
    return deduplicated.union(retained.filter("doc_id IS NULL"))


def similar_pairs(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Return every link of ``group_near_duplicates``, without expanding identical sets into pairs.

    ``links`` has ``doc_id``, the larger ``other_id`` and their ``similarity``. ``members`` has the
    ``representative_id`` of each ``doc_id`` that has shingles. The number of links is quadratic in
    the size of a group of distinct near-duplicates, so prefer components if they are sufficient.
    """
    return _SimilarityJoin(documents, threshold, shingle_words).pairs()


class _SimilarityJoin:
    """Shared pipeline for computing similar pairs and connected components."""

    def __init__(self, documents: DataFrame, threshold: float, shingle_words: int):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )
        self._texts = documents.select(col("doc_id").cast("long"), "text")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._width = shingle_words
        self.ids_repeat = (
            not documents.groupBy("doc_id").count().filter("count > 1").isEmpty()
        )

    def pairs(self) -> SimilarPairs:
        with Workspace() as workspace:
            summaries = self._census(workspace)
            sets = self._sets(summaries, workspace)
            small, oversized = _assign_buckets(sets, workspace)
            tiles = _pack_small_buckets(small).union(
                self._rehomed_tiles(oversized, sets, workspace)
            )
            links = self._links(tiles, sets, spanning=False).filter(
                "doc_id != other_id"
            )
            members = summaries.select(
                "doc_id", col("first.doc_id").alias("representative_id")
            )
            return SimilarPairs(stored(links.distinct()), stored(members.dropna()))

    def components(self) -> DataFrame:
        with Workspace() as workspace:
            summaries = self._census(workspace)
            sets = self._sets(summaries, workspace)
            small, oversized = _assign_buckets(sets, workspace)

            def find_spanning_links(tiles: DataFrame) -> DataFrame:
                return workspace.store(
                    self._links(tiles, sets, spanning=True).drop("similarity")
                )

            duplicate_links = (
                summaries.select("doc_id", "first.doc_id")
                .toDF("doc_id", "other_id")
                .dropna()
            )
            links = find_spanning_links(
                _pack_small_buckets(small).union(_build_precluster_tiles(oversized))
            )
            components = connected_components(links.union(duplicate_links)).toDF(
                "doc_id", "component_id"
            )
            if not oversized.isEmpty():
                cluster = coalesce("component_id", "doc_id")
                clustered = oversized.join(components, "doc_id", "left").withColumn(
                    "cluster", cluster
                )
                links = find_spanning_links(
                    self._rehomed_tiles(clustered, sets, workspace)
                )
                if not links.isEmpty():
                    components = connected_components(links.union(components)).toDF(
                        *components.columns
                    )
            component_id = coalesce("component_id", "doc_id").alias("component_id")
            joined = summaries.join(components, "doc_id", "left")
            return stored(
                joined.select("doc_id", "text_hash", "n_shingles", component_id)
            )

    def _census(self, workspace: Workspace) -> DataFrame:
        """Return each distinct row's ``n_shingles`` and the ``first`` row with the same shingle set."""
        width = self._width

        def summarise(texts: pa.Array) -> pa.Array:
            fingerprints, sizes = _shingle_sets(texts, width)
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            sums = np.zeros((2, len(sizes)), np.uint64)
            for hash_half in sums:
                fingerprints = mix(fingerprints)
                hash_half[sizes > 0] = np.add.reduceat(fingerprints, starts)
            return to_struct_array(
                n_shingles=sizes, low=sums[0].view("i8"), high=sums[1].view("i8")
            )

        summary = run_kernel(
            summarise, "n_shingles long, low long, high long", col("text")
        )
        rows = self._texts.select("doc_id", text_hash(), summary.alias("set"))
        rows = workspace.store(rows.select("doc_id", "text_hash", "set.*"))
        rows = rows.distinct() if self.ids_repeat else rows
        representatives = (
            rows.filter("doc_id IS NOT NULL AND n_shingles > 0")
            .groupBy("low", "high")
            .agg(F.min(struct("doc_id", "text_hash")).alias("first"))
        )
        return workspace.store(
            join_aggregate(rows, representatives, ["low", "high"], "left").drop(
                "low", "high"
            )
        )

    def _sets(self, summaries: DataFrame, workspace: Workspace) -> DataFrame:
        """Return candidate representatives with their ``shared`` shingles and buckets (``homes``)."""
        width, (numerator, denominator) = (
            self._width,
            self._threshold.as_integer_ratio(),
        )

        def fingerprint(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            fingerprints, sizes = _shingle_sets(batch["text"], width)
            doc_ids = batch["doc_id"].to_numpy()
            parts = batch["part"].to_numpy()
            return fingerprints, np.repeat(doc_ids, sizes), np.repeat(parts, sizes)

        # `part` distinguishes texts that share an id. A constant value takes no space in the shuffle.
        part = F.hash("text_hash") if self.ids_repeat else lit(0)
        duplicates = summaries.filter("struct(doc_id, text_hash) != first")
        texts = exclude_documents(self._texts.dropna(), duplicates).select(
            "*", text_hash()
        )
        texts = (texts.distinct() if self.ids_repeat else texts).withColumn(
            "part", part
        )
        sizes = summaries.select("doc_id", part.alias("part"), "n_shingles")
        min_overlap = expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        rarest_first = sort_array("shingles")
        with Workspace() as count_workspace:
            shingle = struct("occurrences", "fingerprint", "first_doc_id")
            return workspace.store(
                find_repeats(texts.drop("text_hash"), fingerprint, count_workspace)
                .repartition("doc_id", "part")
                .groupBy("doc_id", "part")
                .agg(collect_list(shingle).alias("shingles"))
                .join(with_shuffle_join_hint(sizes), ["doc_id", "part"])
                .withColumn(
                    "prefix", (F.size("shingles") - min_overlap + 1).cast("int")
                )
                .filter("prefix > 0")
                .withColumn("shingles", rarest_first)
                .selectExpr(
                    "doc_id",
                    "part",
                    "n_shingles AS size",
                    "shingles.fingerprint AS shared",
                    "size(shingles) AS n_shared",
                    "prefix",
                    "array_distinct(slice(shingles.first_doc_id, 1, prefix)) AS homes",
                )
            )

    def _rehomed_tiles(
        self, oversized: DataFrame, sets: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Rebucket and tile sets of similar size that share a prefix shingle but not a cluster."""
        members = oversized.select("doc_id", "part", "load", "cluster").distinct()
        # A set belongs to its own size band and to those of any smaller sets it could match.
        min_size = greatest(floor(col("size") * float(self._threshold)), lit(1))
        bands = sequence(*[floor(log2(size) / 2) for size in (min_size, "size")])
        keys = (
            sets.join(as_lookup(workspace.store(members)), ["doc_id", "part"])
            .withColumn("band", explode(bands))
            .select(
                *members.columns,
                "band",
                explode(F.slice("shared", 1, "prefix")).alias("shingle"),
            )
        )
        spans_clusters = F.min("cluster") != F.max("cluster")
        bucket = when(spans_clusters, xxhash64(F.min("doc_id"), "band")).alias("home")
        buckets = workspace.store(keys.groupBy("shingle", "band").agg(bucket).dropna())
        assignments = (
            keys.join(buckets, ["shingle", "band"])
            .select(*members.columns, "home")
            .distinct()
        )
        small, still_oversized = _split_by_bucket_load(
            workspace.store(assignments), workspace
        )
        return _pack_small_buckets(small).union(
            _build_cross_cluster_tiles(still_oversized, workspace)
        )

    def _links(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold

        def join_tile(tile: pa.Table) -> pa.Table:
            shared = (
                shingles.values.to_numpy().tolist() for shingles in tile["shared"]
            )
            metadata = (
                tile[name].to_pylist() for name in ("size", "doc_id", "cluster")
            )
            links = list(
                find_similar_sets(
                    map(ShingleSet, *metadata, shared), threshold, spanning
                )
            )
            return pa.Table.from_struct_array(pa.array(links, _LINK_TYPE))

        assignments = tiles.distinct().hint("shuffle_hash")
        sets_by_tile = (
            sets.drop("homes").join(assignments, ["doc_id", "part"]).groupBy("tile")
        )
        return sets_by_tile.applyInArrow(
            join_tile, "doc_id long, other_id long, similarity double"
        )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return Words.of(pc.ascii_lower(texts)).shingle_sets(width, keep_short=True)


def _assign_buckets(
    sets: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return one row per set and bucket, split into buckets that fit in one chunk and oversized ones."""
    load = greatest(col("n_shared") / SHINGLES_PER_CHUNK, lit(1 / LOT_SETS)).alias(
        "load"
    )
    cluster = col("doc_id").alias("cluster")
    return _split_by_bucket_load(
        sets.select("doc_id", "part", load, cluster, explode("homes").alias("home")),
        workspace,
    )


def _split_by_bucket_load(
    assignments: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    buckets = assignments.groupBy("home").agg(
        F.sum("load").alias("home_load"), count("*").alias("n")
    )
    assignments = workspace.store(
        join_aggregate(assignments, buckets.filter("n > 1").drop("n"), ["home"])
    )
    return assignments.filter("home_load <= 1"), assignments.filter("home_load > 1")


def _assign_tiles(assignments: DataFrame, tile: Column) -> DataFrame:
    return assignments.select("doc_id", "part", "cluster", tile.alias("tile"))


def _pack_small_buckets(small: DataFrame) -> DataFrame:
    """Pack multiple small buckets into each tile without splitting any bucket."""
    n_tiles = math.ceil(small.agg(F.sum("load")).first()[0] or 1)
    return _assign_tiles(small, pmod(xxhash64("home"), lit(n_tiles)))


def _build_precluster_tiles(oversized: DataFrame) -> DataFrame:
    """Chunk each oversized bucket with two different salts. The overlaps connect most near-duplicates."""
    chunks = [
        pmod(xxhash64("doc_id", lit(salt)), ceil("home_load")) for salt in range(2)
    ]
    tiles = [xxhash64("home", lit(salt), chunk) for salt, chunk in enumerate(chunks)]
    return _assign_tiles(oversized, explode(array(*tiles)))


def _build_cross_cluster_tiles(oversized: DataFrame, workspace: Workspace) -> DataFrame:
    """Build tiles that cover every cross-cluster pair of sets in an oversized bucket.

    A large cluster gets its own section, whose chunks need not be compared with each other. All
    small clusters share the null section.
    """
    clusters = oversized.groupBy("home", "cluster").agg(
        F.sum("load").alias("cluster_load")
    )
    section = when(col("cluster_load") > 0.5, col("cluster"))
    assignments = join_aggregate(oversized, clusters, ["home", "cluster"]).withColumn(
        "section", section
    )
    assignments = workspace.store(
        assignments.withColumn("side", xxhash64("home", "section"))
    )
    sections = workspace.store(
        assignments.groupBy("home", "side").agg(ceil(F.sum("load")).alias("lots"))
    )
    chunk_pairs = (
        assignments.join(as_lookup(sections), ["home", "side"])
        .join(sections.toDF("home", "other_side", "other_lots"), "home")
        .filter("side != other_side OR section IS NULL")
        .withColumn("other_lot", explode(expr("sequence(0, other_lots - 1)")))
    )
    chunk = xxhash64("side", pmod(xxhash64("doc_id", "part"), col("lots")))
    other_chunk = xxhash64("other_side", "other_lot")
    return _assign_tiles(
        chunk_pairs, xxhash64(least(chunk, other_chunk), greatest(chunk, other_chunk))
    )
