"""Grouping vectors by cosine similarity, through an inverted multi-index.

1. Of equal vectors, one stands for all.
2. A ``MultiIndex`` is fitted to a bounded sample. Every vector then *resides* in its nearest cell,
   and *visits* the cells within the reach that the wanted recall takes.
3. Neighbouring cells make a *tile*, in which each visitor is verified against the residents of
   the cells that it visits. A crowded tile is cut into bands on both sides, so nothing is capped.

Vectors within half the threshold's angle of one point all link with each other. The sample shows
such points, the *hubs*, inside large groups of near copies. A group that is too small a share of the
table for that still crowds a cell, whose own sample then shows it. The links around a hub are counted
and never verified, so the work for such a group grows with its size, not with its square.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from calltone.llm.documents import (
    run_kernel,
    unused_column_name,
    to_struct_array,
    with_struct_fields,
)
from calltone.llm.hashing import to_list_array, positions_within_groups
from calltone.llm.multi_index import MultiIndex, normalize_rows
from calltone.operators.balance import join_aggregate
from calltone.operators.graph import connected_components
from calltone.sources.scratch import Workspace, stored

THRESHOLD = 0.93

_NO_HUB = -1
# A hub needs this many near copies among the first ``_HUB_SAMPLE`` sampled vectors.
_MIN_HUB_MEMBERS = 8
_HUB_SAMPLE_SIZE = 4096
# About so many vectors of a crowded cell are searched for hubs.
_DENSE_CELL_SAMPLE_SIZE = 128
_MIN_WORDS, _MAX_WORDS = 4, 2048
# A tile is so small that its usual visitors fit one band; its residents are then sent only once.
_PROBES_PER_INDEXED_VECTOR = 4
_BLOCK_COSINES = 2**22
_PROBES_SCHEMA = "array<struct<tile:long,cells:array<long>>>"
_CENTROID_TYPE = pa.list_(pa.float64())
_BAND_KEYS = ("group", "tile", "host_hub", "bands")


@dataclass(frozen=True)
class IndexSettings:
    """How the index is sized.

    ``recall`` is the share of pairs at exactly the threshold that are to be found; closer pairs
    are found more often. The codebooks are fitted to at most ``sample_values`` components and
    get as many words as leave about ``cell_rows`` vectors of one group in a cell. A task holds
    one band of visitors and one of residents at a time. A band has about ``band_rows`` vectors, or
    fewer if these would have more than ``band_values`` components. A cell in which ``crowd_rows``
    vectors have no hub is searched for one.
    """

    recall: float = 0.995
    sample_values: int = 2**21
    cell_rows: int = 64
    band_rows: int = 65_536
    band_values: int = 2**22
    crowd_rows: int = 4_096


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    within: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    Two rows link if the index brings them together and their cosine, in double precision, reaches
    the threshold, ties included. With ``within``, they must also agree in that column. The
    component is the smallest id that links lead to, and the rows with that id are kept.

    Every row is returned, so an empty table gives an empty one. A row links with nothing if its id
    or its ``within`` is null, or its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different lengths never link. Equal vectors always do, so repeated rows
    count each other as links. Input columns with the three names are replaced.
    """
    if not (0 < threshold < 1 and 0 < settings.recall <= 1):
        raise ValueError("The threshold must lie in (0, 1), and the recall in (0, 1]")
    with Workspace() as work:
        with Workspace() as fitting:
            vectors = fitting.store(_distinct_vectors(embeddings, within))
            placed = work.store(_assign_hubs_and_probes(vectors, threshold, settings))
        placed = _assign_dense_cell_hubs(placed, threshold, settings, work)
        verified = _verify_candidates(
            _replicate_to_band_pairs(placed, lit(True), settings, work), threshold
        )
        links = work.store(verified.union(_link_within_hubs(placed)))
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(links.select("node", "root"))
        findings = stored(
            placed.select("node", "copies")
            .join(degrees, "node", "left")
            .join(components, "node", "left")
            .select(
                "node.key",
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
                coalesce("component.vec_id", "node.vec_id").alias("component_id"),
            )
        )
    name = unused_column_name(embeddings)
    found = col(name)
    own_id = col("vec_id").cast("long")
    is_own = (_vector_key(within) == found["key"]) & own_id.isNotNull()
    component = coalesce(found["component_id"], own_id)
    verdict = struct(
        zeroifnull(found["n_links"]).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(own_id).alias("kept"),
    )
    joined = embeddings.join(findings.select(struct("*").alias(name)), is_own, "left")
    return with_struct_fields(joined, verdict).drop(name)


def measure_recall(
    grouped: DataFrame,
    queries: Column,
    threshold: float = THRESHOLD,
    within: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> float:
    """The share of their true links that ``group_similar_vectors`` has found for some rows.

    The rows that meet ``queries`` are compared with all rows of their group, band by band. The
    recall is 1 if they have no true link.
    """
    is_query = coalesce(queries, lit(False))
    asked = (
        grouped.filter(is_query & _is_comparable(within))
        .groupBy(_vector_key(within).alias("key"))
        .count()
    )
    with Workspace() as work:
        vectors = _distinct_vectors(grouped, within).join(
            asked, col("node.key") == col("key"), "left"
        )
        # In a grid of one cell, a visitor meets everyone.
        everywhere = {
            "hub": lit(_NO_HUB),
            "stops": array(struct(lit(0), lit([0]))).cast(_PROBES_SCHEMA),
        }
        placed = work.store(vectors.withColumns(everywhere))

        def count_links(band: pa.Table) -> pa.Table:
            residents, visitors = _split_indexed_and_probes(band)
            links = 0
            askers = visitors["count"].to_numpy()
            copies = residents["copies"].to_numpy()
            for guests, hosts, is_close in _iter_similarity_blocks(
                visitors, residents, threshold
            ):
                links += askers[guests] @ is_close @ copies[hosts]
            return pa.table({"links": [int(links)]})

        bands = _replicate_to_band_pairs(
            placed, isnotnull("count"), settings, work
        ).groupBy(*_BAND_KEYS)
        met = (
            bands.applyInArrow(count_links, "links long").agg(F.sum("links")).first()[0]
            or 0
        )
        true_links = met - (placed.agg(F.sum("count")).first()[0] or 0)
    return (
        grouped.filter(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def _group_key(within: str | None) -> Column:
    return struct(
        lit(0) if within is None else col(within),
        array_size("embedding").alias("width"),
    )


def _vector_key(within: str | None) -> Column:
    """128 bits that tell apart the vectors of all groups."""
    parts = [_group_key(within), col("embedding")]
    return struct(xxhash64(*parts).alias("low"), xxhash64(lit(1), *parts).alias("high"))


def _is_comparable(within: str | None) -> Column:
    # NaN counts as the largest of all numbers.
    low = array_min("embedding")
    high = array_max("embedding")
    is_whole = array_size(array_compact("embedding")) == array_size("embedding")
    is_finite = (low > -math.inf) & (high < math.inf)
    has_group = lit(True) if within is None else isnotnull(within)
    return (
        isnotnull("vec_id")
        & has_group
        & is_finite
        & ((low < 0) | (high > 0))
        & is_whole
    )


def _distinct_vectors(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Each comparable vector with its ``copies``, as a ``node`` that sorts by its smallest id."""
    node = struct(F.min("vec_id").cast("long").alias("vec_id"), "key")
    return (
        embeddings.filter(_is_comparable(within))
        .select(
            "vec_id",
            "embedding",
            _vector_key(within).alias("key"),
            _group_key(within).alias("group"),
        )
        .groupBy("key", "group", "embedding")
        .agg(node.alias("node"), count("*").alias("copies"))
        .drop("key")
    )


def _assign_hubs_and_probes(
    vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Add each vector's ``hub``, and the ``stops`` at which it finds the cells that it visits."""
    size = col("count").cast("double")
    total, usual_group, width = (
        vectors.groupBy("group")
        .count()
        .agg(
            F.sum(size),
            F.sum(size * size) / F.sum(size),
            F.max(struct(size, "group.width"))["width"],
        )
        .first()
    )
    sample = (
        _sample_vectors(vectors, total, width, settings.sample_values)
        if total
        else np.ones((1, 1))
    )
    words = math.ceil(math.sqrt((usual_group or 1) / settings.cell_rows))
    index = MultiIndex.fit(
        sample, min(max(words, _MIN_WORDS), _MAX_WORDS), threshold, settings.recall
    )
    # Neither is larger than the sample.
    shared = vectors.sparkSession.sparkContext.broadcast(
        (vars(index), _find_hubs(sample, threshold))
    )
    band_rows = min(settings.band_rows, settings.band_values / (width or 1))
    # Nor does a tile house more than one core's share, so a dominant group is divided at any size.
    share = (total or 0) / vectors.sparkSession.sparkContext.defaultParallelism
    span = max(
        1, int(min(band_rows / _PROBES_PER_INDEXED_VECTOR, share) / settings.cell_rows)
    )

    def place(batch: pa.Array) -> pa.Array:
        grid = MultiIndex(**shared.value[0])
        hubs = shared.value[1]
        widths = pc.list_value_length(batch).to_numpy()
        rows = [np.flatnonzero(widths == own) for own in np.unique(widths)] or [
            np.arange(0)
        ]
        parts = []
        for units in (_unit_vectors(batch.take(same_width)) for same_width in rows):
            hub = _find_first_hub(units, hubs, threshold)
            parts.append(
                to_struct_array(
                    hub=hub, stops=_group_probes_by_tile(*grid.traverse(units), span)
                )
            )
        return pa.concat_arrays(parts).take(np.argsort(np.concatenate(rows)))

    return with_struct_fields(
        vectors,
        run_kernel(place, f"hub long, stops {_PROBES_SCHEMA}", col("embedding")),
    )


def _group_probes_by_tile(cells: np.ndarray, sizes: np.ndarray, span: int) -> pa.Array:
    """Group the ``cells`` of each traversal by ``tile``, which is ``span`` cells wide.

    The first stop is at home and has all cells. Any other has the vector's own cell and those of the tile.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own_cell = cells[positions_within_groups(sizes) == 0]
    tile = cells // span
    stride = tile.max(initial=0) + 2
    is_away = tile != own_cell[owner] // span
    # A stop's number is that of its vector, followed by 0 at home and else by the tile plus one.
    away = (owner * stride + tile + 1)[is_away]
    arrivals = np.unique(away)
    numbers = np.concatenate([owner * stride, arrivals, away])
    entries = np.concatenate([cells, own_cell[arrivals // stride], cells[is_away]])
    stops, lengths = np.unique(numbers, return_counts=True)
    vector, place = np.divmod(stops, stride)
    tiles = np.where(place == 0, own_cell[vector] // span, place - 1)
    listed = to_struct_array(
        tile=tiles,
        cells=to_list_array(entries[np.argsort(numbers, kind="stable")], lengths),
    )
    return to_list_array(listed, np.bincount(vector, minlength=len(sizes)))


def _sample_vectors(
    vectors: DataFrame, total: float, width: int, max_values: int
) -> np.ndarray:
    """The vectors of the usual width that have the lowest hashes, in the order of these."""
    rows = max(1, max_values // width)
    draw = _deterministic_uniform()
    same_width = vectors.filter(array_size("embedding") == width)
    for share in (2 * (rows + 64) / total, 1.0):
        sample = (
            same_width.filter(draw <= share)
            .orderBy("node.key")
            .limit(rows)
            .select("embedding")
            .toArrow()
        )
        if len(sample):
            break
    return _unit_vectors(sample["embedding"])


def _find_hubs(sample: np.ndarray, threshold: float) -> np.ndarray:
    """The centres of the sample's groups of near copies, the largest first."""
    points = sample[:_HUB_SAMPLE_SIZE]
    coarse = points.astype(np.float32)
    is_linked = coarse @ coarse.T >= threshold
    is_free = np.ones(len(points), bool)
    centres = []
    sizes = is_linked.sum(axis=1)
    for seed in np.argsort(-sizes, kind="stable")[
        : np.count_nonzero(sizes >= _MIN_HUB_MEMBERS)
    ]:
        members = is_linked[seed] & is_free
        if members.sum() >= _MIN_HUB_MEMBERS:
            centres.append(points[members].mean(axis=0))
            is_free &= ~members
    hubs = normalize_rows(np.reshape(centres, (-1, sample.shape[1])))
    # A hub has all visitors of its tile sent once more, which does not pay in a loose group.
    numbers, gathered = np.unique(
        _find_first_hub(points, hubs, threshold), return_counts=True
    )
    return hubs[numbers[(numbers != _NO_HUB) & (gathered >= _MIN_HUB_MEMBERS)]]


def _find_first_hub(
    units: np.ndarray, hubs: np.ndarray, threshold: float
) -> np.ndarray:
    """For each vector, the number of the first hub within half the threshold's angle, if there is one."""
    if not (len(hubs) and hubs.shape[1] == units.shape[1]):
        return np.full(len(units), _NO_HUB)
    near_hub = math.cos(math.acos(threshold) / 2) + 1e-9
    numbers = []
    for block in np.array_split(units, len(units) * len(hubs) // _BLOCK_COSINES + 1):
        is_near = block @ hubs.T >= near_hub
        numbers.append(np.where(is_near.any(axis=1), is_near.argmax(axis=1), _NO_HUB))
    return np.concatenate(numbers)


def _assign_dense_cell_hubs(
    placed: DataFrame, threshold: float, settings: IndexSettings, work: Workspace
) -> DataFrame:
    """Give the vectors that are still without a hub those that show in crowded cells."""
    loose = placed.filter(col("hub") == _NO_HUB).withColumn(
        "cell", col("stops")[0].cells[0]
    )
    crowds = (
        loose.groupBy("group", "cell")
        .count()
        .filter(col("count") >= settings.crowd_rows)
    )
    (width,) = crowds.agg(F.max(struct("count", "group.width"))["width"]).first()
    if width is None:
        return placed
    members = join_aggregate(
        loose.filter(col("group.width") == width), crowds, ["group", "cell"]
    )
    hubs = _find_dense_cell_hubs(
        members, threshold, min(_HUB_SAMPLE_SIZE, settings.sample_values // width)
    )
    if not len(hubs):
        return placed
    shared = placed.sparkSession.sparkContext.broadcast(hubs)

    def find(batch: pa.Array) -> pa.Array:
        fits = pc.list_value_length(batch).to_numpy() == width
        numbers = np.full(len(batch), _NO_HUB)
        numbers[fits] = _find_first_hub(
            _unit_vectors(batch.filter(fits)), shared.value, threshold
        )
        # The sample's own hubs have the numbers below its size.
        return pa.array(
            np.where(numbers == _NO_HUB, _NO_HUB, numbers + _HUB_SAMPLE_SIZE)
        )

    found = placed.withColumn("found", run_kernel(find, "long", col("embedding")))
    return work.store(
        found.withColumn("hub", expr(f"if(hub = {_NO_HUB}, found, hub)")).drop("found")
    )


def _find_dense_cell_hubs(
    members: DataFrame, threshold: float, max_hubs: int
) -> np.ndarray:
    """The hubs of the largest crowds. Any others merely have their links verified."""

    def centres(drawn: pa.Table) -> pa.Table:
        hubs = _find_hubs(_unit_vectors(drawn.sort_by("draw")["embedding"]), threshold)
        return pa.table(
            {
                "count": drawn["count"][: len(hubs)],
                "centre": pa.array(list(hubs), _CENTROID_TYPE),
            }
        )

    drawn = members.withColumn("draw", _deterministic_uniform()).filter(
        col("draw") * col("count") <= _DENSE_CELL_SAMPLE_SIZE
    )
    found = drawn.groupBy("group", "cell").applyInArrow(
        centres, "count long, centre array<double>"
    )
    hubs = _unit_vectors(
        found.orderBy(desc("count"), "centre").limit(max_hubs).toArrow()["centre"]
    )
    # A group that lies across several cells has shown in each of them.
    return hubs[_find_first_hub(hubs, hubs, threshold) == np.arange(len(hubs))]


def _deterministic_uniform() -> Column:
    """A number between 0 and 1 that only the vector decides."""
    return col("node.key.low") / 2.0**64 + 0.5


def _replicate_to_band_pairs(
    placed: DataFrame, travels: Column, settings: IndexSettings, work: Workspace
) -> DataFrame:
    """Each vector once for every pair of bands in which it ``resides`` or ``visits``, or does both.

    Only a vector that ``travels`` visits. The residents of a tile are divided by hub, and no vector
    visits those of its own hub.
    """
    tile = ["group", "tile"]
    band_rows = least(
        lit(settings.band_rows), ceil(settings.band_values / col("group.width"))
    )
    is_home = col("nearness") == 0
    stops = placed.select("*", posexplode("stops").alias("nearness", "stop"))
    present = stops.select("*", "stop.*").drop("stops", "stop")
    from_own_hub = expr(f"if(hub = {_NO_HUB}, 0, visitors)")
    strangers = F.sum("visitors").over(Window.partitionBy(*tile)) - from_own_hub
    hosts = work.store(
        present.groupBy(*tile, "hub")
        .agg(count_if(is_home).alias("residents"), count_if(travels).alias("visitors"))
        .select(
            *tile,
            col("hub").alias("host_hub"),
            ceil(col("residents") / band_rows).alias("resident_bands"),
            ceil(strangers / band_rows).alias("visitor_bands"),
        )
        .filter("resident_bands > 0 AND visitor_bands > 0")
    )
    # The pairs of bands form a grid. A resident is sent along its row, and a visitor down its column.
    rows = col("resident_bands")
    columns = col("visitor_bands")
    row_start = pmod("node.key.high", rows) * columns
    column = pmod("node.key.high", columns)
    shares_hub = col("hub") == col("host_hub")
    along = when(is_home & shares_hub, sequence(row_start, row_start + columns - 1))
    is_stranger = travels & (~shares_hub | (col("hub") == _NO_HUB))
    down = when(is_stranger, sequence(column, rows * columns - 1, columns))
    pairs = array_union(along.otherwise(array()), down.otherwise(array()))
    resides = (
        is_home & shares_hub & col("bands").between(row_start, row_start + columns - 1)
    )
    return (
        present.join(hosts, tile)
        .withColumn("bands", explode(pairs))
        .withColumns(
            {
                "resides": resides,
                "visits": is_stranger & (col("bands") % columns == column),
            }
        )
        .drop("nearness", "hub", "resident_bands", "visitor_bands")
    )


def _verify_candidates(meetings: DataFrame, threshold: float) -> DataFrame:
    """Per pair of bands and ``node``: its ``links`` there, and a ``root`` that they connect it to."""

    def verify(band: pa.Table) -> pa.Table:
        residents, visitors = _split_indexed_and_probes(band)
        members = pa.concat_tables([residents, visitors])
        copies, (owner, cell, own_cell) = members["copies"].to_numpy(), _flatten_probes(
            members
        )
        key = pc.struct_field(members["node"], ["key", "low"]).to_numpy()
        stride = cell.max() + 1
        visited = np.sort(owner * stride + cell)
        links = np.zeros(len(members), np.int64)
        roots = np.arange(len(members))
        for guests, hosts, is_close in _iter_similarity_blocks(
            visitors, residents, threshold
        ):
            guests = guests + len(residents)
            # If each visits the other's cell, the pair meets twice. The smaller key's visit counts.
            homes, home_of = np.unique(own_cell[guests], return_inverse=True)
            return_visit = hosts * stride + homes[:, None]
            is_one_way = (
                visited.take(np.searchsorted(visited, return_visit), mode="clip")
                != return_visit
            )
            counts = is_close & (is_one_way[home_of] | (key[guests, None] < key[hosts]))
            links[guests] += np.einsum("gh,h->g", counts, copies[hosts])
            links[hosts] += np.einsum("gh,g->h", counts, copies[guests])
            _union_block(roots, guests, hosts, counts)
        result = {
            "node": members["node"],
            "links": links,
            "root": members["node"].take(roots),
        }
        return pa.table(result).filter(links > 0)

    node = meetings.schema["node"].dataType.simpleString()
    return meetings.groupBy(*_BAND_KEYS).applyInArrow(
        verify, f"node {node}, links long, root {node}"
    )


def _link_within_hubs(placed: DataFrame) -> DataFrame:
    """The links among the vectors that share a hub, in the form of ``_verified``."""
    members = placed.filter(col("hub") != _NO_HUB).select(
        "group", "hub", "node", "copies"
    )
    hubs = members.groupBy("group", "hub").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return join_aggregate(members, hubs, ["group", "hub"]).selectExpr(
        "node", "size - copies", "root"
    )


def _split_indexed_and_probes(band: pa.Table) -> tuple[pa.Table, pa.Table]:
    return band.filter(band["resides"]), band.filter(band["visits"])


def _iter_similarity_blocks(
    visitors: pa.Table, residents: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cell by cell: rows of visitors, rows of residents, and a matrix of which are close enough."""
    if not (len(visitors) and len(residents)):
        return
    calling = _unit_vectors(visitors["embedding"])
    staying = _unit_vectors(residents["embedding"])
    (owner, visited, _), (_, _, homes) = _flatten_probes(visitors), _flatten_probes(
        residents
    )
    cells = np.intersect1d(homes, visited)
    for visits, hosts in zip(
        _find_positions(cells, visited), _find_positions(cells, homes)
    ):
        callers = owner[visits]
        for guests in np.array_split(
            callers, len(callers) * len(hosts) // _BLOCK_COSINES + 1
        ):
            is_close = calling[guests] @ staying[hosts].T >= threshold
            has_link = is_close.any(axis=1)
            if has_link.any():
                yield guests[has_link], hosts, is_close[has_link]


def _find_positions(wanted: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """For each wanted value, the places at which it stands."""
    order = np.argsort(values, kind="stable")
    starts, ends = (
        np.searchsorted(values, wanted, side, order) for side in ("left", "right")
    )
    return [order[start:end] for start, end in zip(starts, ends)]


def _flatten_probes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and the cell of every visit, and the cell in which each row resides."""
    sizes = pc.list_value_length(rows["cells"]).to_numpy()
    cells = pc.list_flatten(rows["cells"]).to_numpy()
    return (
        np.repeat(np.arange(len(rows)), sizes),
        cells,
        cells[positions_within_groups(sizes) == 0],
    )


def _union_block(
    roots: np.ndarray, guests: np.ndarray, hosts: np.ndarray, is_linked: np.ndarray
) -> None:
    """Unite all linked trees without listing the links. One link per member at least halves them."""
    while (is_open := is_linked & (roots[guests, None] != roots[hosts])).any():
        guest, host = (np.flatnonzero(is_open.any(axis=axis)) for axis in (1, 0))
        left = np.append(guest, is_open[:, host].argmax(axis=0))
        right = np.append(is_open[guest].argmax(axis=1), host)
        _union_edges(roots, guests[left], hosts[right])


def _union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Unite the trees at both ends of the edges, leaving each member pointing at its root."""
    while (is_open := roots[left] != roots[right]).any():
        left = roots[left[is_open]]
        right = roots[right[is_open]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix of doubles."""
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return normalize_rows(values.reshape(len(embeddings), -1 if len(embeddings) else 0))
