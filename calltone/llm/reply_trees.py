"""Select root-to-leaf paths in reply trees using only DataFrame operations.

Ancestors are found by pointer jumping (binary lifting): each self-join doubles the distance
covered, so a depth of n takes log2(n) passes. The joins carry no text or arrays. A path is
represented by its leaf, length and score, and only the selected paths are expanded, by traversing
the same ancestor tables in reverse order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    nanvl,
    spark_partition_id,
)

from calltone.operators.balance import with_shuffle_join_hint
from calltone.operators.ranking import top_per_group
from calltone.sources.scratch import Workspace, stored

# Columns shared by all messages on a selected path.
PATH = ("conv_id", "branch", "path_score", "path_length")

_MESSAGE_KEYS = ["conv_id", "message_id"]


def chain_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply trees.

    Every row is kept, with the previous row as its parent. Null turns sort last, and ties are
    broken by role and text, treating null text as empty. Rows are range-partitioned, so a long
    conversation is spread across many tasks.
    """
    input_cols = ["conv_id", "turn", "role", "text"]
    sort_keys = [*map(asc_nulls_last, input_cols[:-1]), coalesce("text", lit(""))]
    sorted_turns = (
        turns.select(input_cols)
        .repartitionByRange(*sort_keys[:-1])
        .sortWithinPartitions(*sort_keys)
    )
    id_cols = {
        "message_id": monotonically_increasing_id(),
        "slice": spark_partition_id(),
    }
    messages = stored(sorted_turns.withColumns(id_cols).drop("turn"))
    # Ids have gaps only at partition boundaries, so this needs at most one row per shuffle partition.
    boundaries = (
        messages.groupBy("slice")
        .agg(F.min("message_id").alias("message_id"), F.max("message_id").alias("last"))
        .select("message_id", lag("last").over(Window.orderBy("slice")).alias("across"))
    )
    # A first turn points into another conversation, but parent lookups are scoped to conv_id.
    parent_id = coalesce("across", col("message_id") - 1).alias("parent_id")
    joined = messages.join(broadcast(boundaries), "message_id", "left")
    return joined.select(
        *_MESSAGE_KEYS, parent_id, "role", "text", lit(0.0).alias("score")
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` paths, or on all paths if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by mean message score, then by length (longest first), then by leaf id.
    The result has ``conv_id``, ``branch`` (the rank, from 1), ``path_score``, ``path_length``,
    ``turn`` (from 0), ``message_id``, ``role`` and ``text``; other input columns are ignored.

    A null or NaN score counts as 0. A message whose parent is null or missing is a root. Rows with
    the same message id are deduplicated, keeping the highest score. Messages with a null
    conversation or message id, and those in or below a cycle, are excluded. Empty input gives
    empty output.
    """
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0))
    cleaned = messages.select(
        *_MESSAGE_KEYS, "parent_id", "role", "text", score.alias("score")
    )
    cleaned = cleaned.dropna(subset=_MESSAGE_KEYS)
    dedup_order = [desc("score"), "parent_id"]
    with Workspace() as workspace:
        nodes = workspace.store(
            top_per_group(cleaned.drop("role", "text"), _MESSAGE_KEYS, dedup_order, 1)
        )
        ancestor_tables = _build_ancestor_tables(nodes, workspace)
        parents = nodes.select(
            "conv_id", col("parent_id").alias("message_id")
        ).distinct()
        paths = (
            ancestor_tables[-1]
            .filter("ancestor IS NULL")
            .join(parents, _MESSAGE_KEYS, "left_anti")
        )
        paths = paths.selectExpr(
            *_MESSAGE_KEYS,
            "total / length AS path_score",
            "length AS path_length",
            "length - 1 AS turn",
        )
        rank_order = [desc(F.round("path_score", 9)), desc("turn"), "message_id"]
        top_paths = top_per_group(
            paths, ["conv_id"], rank_order, 2**31 - 1 if branches is None else branches
        )
        path_nodes = stored(
            _expand_paths(
                top_paths.withColumnRenamed("position", "branch"), ancestor_tables[:-1]
            )
        )
    # Deduplication and the join use the same keys, so the text is shuffled only once.
    texts = top_per_group(cleaned, _MESSAGE_KEYS, [*dedup_order, "role", "text"], 1)
    path_messages = texts.join(with_shuffle_join_hint(path_nodes), _MESSAGE_KEYS)
    return path_messages.select(*PATH, "turn", "message_id", "role", "text")


def _build_ancestor_tables(nodes: DataFrame, workspace: Workspace) -> list[DataFrame]:
    """Build tables where table k has each message's ``ancestor`` 2**k levels up, or null if none.

    ``length`` and ``total`` are the count and summed score of the messages up to, but excluding,
    that ancestor.
    """
    parent_lookup = nodes.selectExpr(
        "conv_id", "message_id AS parent_id", "message_id AS ancestor"
    )
    with_parent = nodes.join(parent_lookup, ["conv_id", "parent_id"], "left")
    tables = [
        workspace.store(
            with_parent.selectExpr(
                *_MESSAGE_KEYS, "ancestor", "1L AS length", "score AS total"
            )
        )
    ]
    prev_unresolved = None
    # If a pass resolves no more messages to a root, the remaining ones are in or below a cycle.
    while (n_unresolved := tables[-1].filter("ancestor IS NOT NULL").count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved = n_unresolved
        ancestors = tables[-1].toDF(
            "conv_id", "ancestor", "next", "more_length", "more_total"
        )
        doubled = tables[-1].join(ancestors, ["conv_id", "ancestor"])
        doubled = doubled.selectExpr(
            *_MESSAGE_KEYS, "next", "length + more_length", "total + more_total"
        )
        tables.append(
            workspace.store(tables[-1].filter("ancestor IS NULL").union(doubled))
        )
    return tables


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path. Each pass adds the midpoints between known messages."""
    path_nodes = leaves
    for level, table in reversed(list(enumerate(ancestor_tables))):
        stack_expr = f"stack(2, message_id, turn, ancestor, turn - {2**level}) AS (message_id, turn)"
        ancestors = table.filter("ancestor IS NOT NULL").select(
            *_MESSAGE_KEYS, "ancestor"
        )
        path_nodes = path_nodes.join(ancestors, _MESSAGE_KEYS, "left")
        path_nodes = path_nodes.selectExpr(*PATH, stack_expr).filter("turn >= 0")
    return path_nodes
