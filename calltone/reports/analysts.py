"""Reports on the analyst-company coverage graph. Both take ``tally_blocks`` rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull, lit, when

from calltone.operators.balance import fits_broadcast, join_aggregate
from calltone.operators.graph import connected_components
from calltone.operators.roles import ROLE
from calltone.sources.scratch import materialize
from calltone.vocabulary import ANALYST, PLACEHOLDER_SPEAKERS


def coverage_peer_groups(
    block_tallies: DataFrame,
    max_covered: int = 20,
    placeholders: Sequence[str] = PLACEHOLDER_SPEAKERS,
) -> DataFrame:
    """Group companies into connected components by shared analysts, and compare their tone.

    A speaker that appears at more than ``max_covered`` companies is treated as a placeholder
    rather than a person. Each group is identified by its smallest symbol.
    """
    coverage = materialize(_tone_by_analyst(block_tallies))
    analyst_coverage = coverage.filter(
        isnotnull("speaker") & ~col("speaker").isin(*placeholders)
    )
    # Link each company to the analyst's smallest symbol to avoid generating all pairwise edges.
    analysts = (
        analyst_coverage.groupBy("speaker")
        .agg(F.min("symbol").alias("anchor"), count("*").alias("covered"))
        .filter(col("covered").between(2, max_covered))
    )
    edges = join_aggregate(analyst_coverage, analysts, ["speaker"]).select(
        "symbol", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "symbol")
    companies = (
        _sum_tone(coverage, "symbol")
        .join(components, "symbol", "left")
        .withColumn("peer_group", coalesce("component", "symbol"))
    )
    group_stats = companies.groupBy("peer_group").agg(
        count("*").alias("group_size"),
        (F.sum("finbert_sum") / F.sum("blocks")).alias("group_mean"),
    )
    return join_aggregate(companies, group_stats, ["peer_group"]).selectExpr(
        "symbol",
        "peer_group",
        "group_size",
        "finbert_sum / blocks AS finbert_mean",
        "group_mean",
    )


def analyst_adjusted_tone(
    block_tallies: DataFrame, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Decompose analysts' FinBERT scores into an ``effect`` per speaker and per company.

    Uses alternating least squares: each set of effects is fitted to the residuals of the other.
    ``shrinkage`` is a pseudo-count of average blocks that shrinks low-sample effects toward zero.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    pairs = materialize(_tone_by_analyst(block_tallies)).filter(isnotnull("speaker"))
    global_mean = pairs.agg(F.sum("finbert_sum") / F.sum("blocks")).first()[0] or 0.0
    residual = col("finbert_sum") - col("blocks") * (col("effect") + global_mean)
    agg_exprs = [
        F.sum("blocks").alias("blocks"),
        (F.sum("finbert_sum") / F.sum("blocks")).alias("finbert_mean"),
        (F.sum(residual) / (F.sum("blocks") + shrinkage)).alias("effect"),
    ]

    # Key cardinality is constant across iterations, so check the broadcast size only once.
    join_keys = ("speaker", "symbol")
    can_broadcast = {
        key: fits_broadcast(pairs.select(key).distinct()) for key in join_keys
    }

    def join_effects(effects: DataFrame, key: str) -> DataFrame:
        effect_lookup = effects.select(key, "effect")
        if can_broadcast[key]:
            return pairs.join(broadcast(effect_lookup), key)
        return join_aggregate(pairs, effect_lookup, [key])

    pairs_with_effects = pairs.withColumn("effect", lit(0.0))
    for _ in range(iterations):
        speakers = materialize(pairs_with_effects.groupBy("speaker").agg(*agg_exprs))
        companies = join_effects(speakers, "speaker").groupBy("symbol").agg(*agg_exprs)
        pairs_with_effects = join_effects(companies, "symbol")

    def label_effects(effects: DataFrame, key: str, kind: str) -> DataFrame:
        return effects.select(lit(kind).alias("kind"), "*").withColumnRenamed(
            key, "name"
        )

    return label_effects(speakers, "speaker", "speaker").union(
        label_effects(companies, "symbol", "company")
    )


def _tone_by_analyst(block_tallies: DataFrame) -> DataFrame:
    """Sum blocks and FinBERT scores per company and analyst; other roles share a null speaker."""
    analyst = when(col(ROLE) == ANALYST, col("speaker"))
    return _sum_tone(block_tallies.withColumn("speaker", analyst), "symbol", "speaker")


def _sum_tone(tallies: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("blocks", "finbert_sum")]
    return tallies.groupBy(*keys).agg(*sums)
