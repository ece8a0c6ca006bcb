"""Tests for the multi-index and vector grouping against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from calltone.llm import embedding_dedup, queries
from calltone.llm.embedding_dedup import (
    IndexSettings,
    group_similar_vectors,
    measure_recall,
)
from calltone.llm.multi_index import MultiIndex, normalize_rows
from calltone.sources.scratch import Workspace
from tests.compare import assert_same_rows


def make_embeddings_df(spark, vectors, labels):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": vectors.tolist(),
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns))


def make_clustered_vectors(centroids, cluster_size, noise, rng):
    members = np.repeat(normalize_rows(centroids), cluster_size, axis=0)
    return members + noise * normalize_rows(rng.standard_normal(members.shape))


def brute_force_components(vectors, labels, threshold=0.93):
    """Return each vector's link count and the smallest row index in its connected component."""
    unit_vectors = normalize_rows(np.asarray(vectors, float))
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    components = np.arange(len(unit_vectors))
    while (
        (propagated := np.where(adjacency, components, len(unit_vectors)).min(axis=1))
        != components
    ).any():
        components = propagated
    return adjacency.sum(axis=1) - 1, components


def collect_components(grouped_df):
    table = grouped_df.orderBy("vec_id").toArrow()
    return table["n_links"].to_numpy(), table["component_id"].to_numpy()


def test_traversal_probes_exactly_the_cells_within_reach_nearest_first():
    rng = np.random.default_rng(1)
    index = MultiIndex(
        rng.standard_normal((7, 3)), rng.standard_normal((5, 2)), reach=4.0
    )
    vectors = rng.standard_normal((200, 5))
    cells, sizes = index.traverse(vectors)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    for vector, probed_cells in zip(vectors, np.split(cells, np.cumsum(sizes))):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        nearest_first = np.argsort(distances)
        assert probed_cells.tolist() == [
            c for c in nearest_first if distances[c] <= distances.min() + 4
        ]
    assert len(set(sizes)) > 10, "the case should have short and long traversals"


@pytest.mark.parametrize("recall", [0.8, 0.995])
def test_finds_pairs_at_threshold_with_target_recall(spark, recall):
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(rng.standard_normal((1500, 64)), 3, 0.268, rng)
    labels = np.arange(len(vectors)) // 3 % 2
    settings = IndexSettings(recall=recall, cell_rows=8, band_rows=512)
    grouped_df = group_similar_vectors(
        make_embeddings_df(spark, vectors, labels), within="label", settings=settings
    )
    (links, components), (true_links, true_components) = collect_components(
        grouped_df
    ), brute_force_components(vectors, labels)
    assert (links <= true_links).all() and (
        true_components[components] == true_components
    ).all()
    assert recall - 0.04 <= links.sum() / true_links.sum() <= recall + 0.12
    measured_recall = measure_recall(
        grouped_df, col("vec_id") % 10 == 0, within="label", settings=settings
    )
    assert measured_recall == pytest.approx(links[::10].sum() / true_links[::10].sum())


def test_results_are_independent_of_bands_hubs_and_partitioning(spark):
    rng = np.random.default_rng(3)
    tight, loose = (
        make_clustered_vectors(rng.standard_normal((1, 16)), 300, noise, rng)
        for noise in (0.1, 0.2)
    )
    vectors = np.vstack(
        [
            tight,
            loose,
            np.repeat(tight[:1], 300, axis=0),
            rng.standard_normal((200, 16)),
        ]
    )
    vectors = rng.permutation(vectors)
    labels = np.zeros(len(vectors), int)
    embeddings_df = make_embeddings_df(spark, vectors, labels)
    links, components = collect_components(
        group_similar_vectors(embeddings_df, settings=IndexSettings(recall=1))
    )
    true_links, true_components = brute_force_components(vectors, labels)
    assert (components == true_components).all() and (links <= true_links).all()
    assert links.sum() >= 0.999 * true_links.sum()
    banded_df = group_similar_vectors(
        embeddings_df.repartition(7), settings=IndexSettings(recall=1, band_rows=64)
    )
    assert np.array_equal(collect_components(banded_df), (links, components))


def get_candidate_rows(spark, vectors, settings):
    """Return the rows shuffled for verification, treating all vectors as one group."""
    distinct_df = embedding_dedup._distinct_vectors(
        make_embeddings_df(spark, vectors, [0] * len(vectors)), None
    )
    with Workspace() as workspace:
        assigned_df = workspace.store(
            embedding_dedup._assign_hubs_and_probes(distinct_df, 0.93, settings)
        )
        return (
            embedding_dedup._replicate_to_band_pairs(
                assigned_df, lit(True), settings, workspace
            )
            .drop("embedding")
            .toArrow()
        )


def test_high_dimensional_vectors_use_smaller_bands(spark):
    vectors = np.random.default_rng(6).standard_normal((600, 256))
    candidates = get_candidate_rows(
        spark, vectors, IndexSettings(band_values=50 * 256)
    ).to_pandas()
    assert (
        candidates.groupby(["tile", "bands"])[["resides", "visits"]]
        .sum()
        .max(axis=None)
        < 80
    )


def test_skewed_group_is_split_even_if_it_fits_one_band(spark):
    candidates = get_candidate_rows(
        spark, np.random.default_rng(7).standard_normal((4000, 16)), IndexSettings()
    )
    assert len(candidates["tile"].unique()) >= spark.sparkContext.defaultParallelism


def test_cross_tile_probes_include_only_cells_needed_by_target_tile(spark):
    settings = IndexSettings(cell_rows=8, band_rows=128)
    candidates = get_candidate_rows(
        spark, np.random.default_rng(8).standard_normal((1000, 32)), settings
    ).to_pylist()
    # These settings give four cells per tile.
    cross_tile_rows = [row for row in candidates if row["cells"][0] // 4 != row["tile"]]
    assert cross_tile_rows and all(
        {cell // 4 for cell in row["cells"][1:]} == {row["tile"]}
        for row in cross_tile_rows
    )


def test_groups_probes_by_tile_with_primary_tile_first():
    probe_groups = embedding_dedup._group_probes_by_tile(
        np.array([25, 3, 21, 47, 0, 7]), np.array([5, 1]), 10
    ).to_pylist()
    expected = [[(2, [25, 3, 21, 47, 0]), (0, [25, 3, 0]), (4, [25, 47])], [(0, [7])]]
    assert [
        [(group["tile"], group["cells"]) for group in groups] for groups in probe_groups
    ] == expected


def test_loose_cluster_gets_no_hub():
    rng = np.random.default_rng(11)
    clusters = (
        make_clustered_vectors(rng.standard_normal((1, 256)), 200, noise, rng)
        for noise in (0.1, 0.24)
    )
    assert [
        len(embedding_dedup._find_hubs(normalize_rows(cluster), 0.93))
        for cluster in clusters
    ] == [1, 0]


def test_near_duplicate_cluster_avoids_quadratic_shuffle(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((30, 16))
    vectors = np.vstack(
        [base_vectors, make_clustered_vectors(base_vectors[:1], 4000, 0.1, rng)]
    )
    # Comparing all pairs of bands would shuffle 2 x 4000 x 4000 / 32 = 1,000,000 vectors.
    assert (
        len(get_candidate_rows(spark, vectors, IndexSettings(band_rows=32))) < 100_000
    )


def test_cluster_missed_by_sampling_gets_hub_from_dense_cell(spark):
    rng = np.random.default_rng(9)
    settings = IndexSettings(sample_values=7 * 16, crowd_rows=256)
    clusters = make_clustered_vectors(rng.standard_normal((2, 16)), 500, 0.1, rng)
    vectors = np.vstack(
        [
            clusters,
            make_clustered_vectors(clusters[:1], 100, 0.3, rng),
            rng.standard_normal((400, 16)),
        ]
    )
    embeddings_df = make_embeddings_df(spark, vectors, [0] * len(vectors))
    with Workspace() as workspace:
        distinct_df = embedding_dedup._distinct_vectors(embeddings_df, None)
        assigned_df = workspace.store(
            embedding_dedup._assign_hubs_and_probes(distinct_df, 0.93, settings)
        )
        assert assigned_df.where("hub >= 0").isEmpty()
        hubs_df = embedding_dedup._assign_dense_cell_hubs(
            assigned_df, 0.93, settings, workspace
        ).where("node.vec_id < 1000")
        assert [
            size
            for _, size in hubs_df.where("hub >= 0").groupBy("hub").count().collect()
        ] == [500, 500]
    grouped_df = group_similar_vectors(embeddings_df, settings=settings)
    assert np.array_equal(
        collect_components(grouped_df),
        brute_force_components(vectors, np.zeros(len(vectors))),
    )


@pytest.mark.parametrize("density", [0.0, 0.02, 0.05, 1.0])
def test_block_union_matches_edge_list_union(density):
    is_linked = np.random.default_rng(10).random((40, 30)) < density
    query_ids = np.arange(30, 70)
    indexed_ids = np.arange(30)
    block_parents = np.arange(70)
    edge_parents = np.arange(70)
    embedding_dedup._union_block(block_parents, query_ids, indexed_ids, is_linked)
    row_indices, col_indices = np.nonzero(is_linked)
    embedding_dedup._union_edges(
        edge_parents, query_ids[row_indices], indexed_ids[col_indices]
    )
    assert block_parents.tolist() == edge_parents.tolist()


def test_handles_edge_case_rows(spark):
    unit = [1.0, 0.0]
    near = [0.99, 0.1]
    huge = [1e300, 1e299]
    cases = [
        (5, unit, "a", 3, 2),
        (5, unit, "a", 3, 2),
        (2, near, "a", 3, 2),
        (9, huge, "a", 3, 2),
        (None, unit, "a", 0, None),
        (1, unit, "b", 0, 1),
        (3, unit, None, 0, 3),
        (4, unit, None, 0, 4),
        (6, [1.0, 0.0, 0.0], "a", 1, 6),
        (7, [2.0, 0.0, 0.1], "a", 1, 6),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [-math.inf, 0.0],
    ]
    cases += [
        (20 + n, vector, "a", 0, 20 + n) for n, vector in enumerate(invalid_vectors * 2)
    ]
    schema = "vec_id long, embedding array<double>, label string, node string, kept int"
    embeddings_df = spark.createDataFrame(
        [(*case[:3], "x", 7) for case in cases], schema
    )
    grouped_df = group_similar_vectors(embeddings_df, within="label")
    result_df = grouped_df.select("vec_id", "node", "n_links", "component_id", "kept")
    assert_same_rows(
        result_df.collect(),
        [(case[0], "x", *case[3:], case[0] == case[4]) for case in cases],
    )
    assert group_similar_vectors(embeddings_df.limit(0)).collect() == []


def test_cosine_similarity_threshold_is_inclusive(spark):
    embeddings_df = make_embeddings_df(
        spark, np.array([[1.0, 0, 0, 0], [1.0, 1, 1, 1], [-1.0, 0, 0, 0]]), [0, 0, 0]
    )
    links, components = collect_components(
        group_similar_vectors(embeddings_df, 0.5, settings=IndexSettings(recall=1))
    )
    assert (links.tolist(), components.tolist()) == ([1, 1, 0], [0, 0, 2])


def test_query_finds_near_duplicates_injected_into_sample(spark, archive, tmp_path):
    sample = queries.load(spark, archive, "embeddings").toArrow()
    rng = np.random.default_rng(5)
    originals = np.array(sample["embedding"].to_pylist())
    vectors = np.vstack(
        [make_clustered_vectors(originals, 1, noise, rng) for noise in (0, 0.2, 0.38)]
    ).astype(np.float32)
    labels = np.tile(sample["label"], 3)
    embeddings_df = make_embeddings_df(spark, vectors, labels).withColumn(
        "embedding", expr("embedding::array<float>")
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    links, components = collect_components(
        queries.embedding_dedup(spark, str(tmp_path))
    )
    true_links, true_components = brute_force_components(vectors, labels)
    assert (links <= true_links).all() and links.sum() >= 0.98 * true_links.sum() > 1000
    assert (components == true_components).mean() >= 0.98
