"""Column expressions for scores and labels."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    nanvl,
    when,
)

from calltone.vocabulary import NEGATIVE, POSITIVE

# Floating-point sums depend on summation order, so computed values are rounded to this many
# decimal places before comparison.
COMPARISON_DECIMALS = 9


class BadgeTier(NamedTuple):
    """A confidence badge with its minimum block count and confidence thresholds."""

    badge: str
    min_blocks: int
    min_confidence: float


BADGE_TIERS = (BadgeTier("High", 200, 0.75), BadgeTier("Medium", 50, 0.60))
LOWEST_BADGE = "Low"


def settled(value: Column | str, decimals: int = COMPARISON_DECIMALS) -> Column:
    """Round the value to remove floating-point noise before ranking or sign checks."""
    return F.round(value, decimals)


def score_or_zero(score: Column | str) -> Column:
    """Return the score, replacing null and NaN with 0."""
    zero = lit(0.0)
    return coalesce(nanvl(score, zero), zero)


def label_score(label: Column) -> Column:
    """Map 'positive' to 1, 'negative' to -1 and anything else to 0, using exact matches."""
    return when(label == POSITIVE, 1).when(label == NEGATIVE, -1).otherwise(0)


def have_opposite_signs(
    first: Column | str, second: Column | str, margin: float = 0.0
) -> Column:
    """Return whether one value is above ``margin`` and the other is below ``-margin``."""
    first, second = settled(first), settled(second)
    return (greatest(first, second) > margin) & (least(first, second) < -margin)


def top_label(logits: Column, labels: Sequence[str]) -> Column:
    """Return the label with the highest logit; ties go to the earlier label."""
    max_logit = array_max(logits)
    return coalesce(
        *[when(logits[i] == max_logit, label) for i, label in enumerate(labels)]
    )


def top_probability(logits: Column, num_classes: int) -> Column:
    """Compute the softmax probability of the highest logit without risk of overflow."""
    max_logit = array_max(logits)
    return 1.0 / sum(exp(logits[i] - max_logit) for i in range(num_classes))


def confidence_badge(
    block_count: Column, confidence: Column, tiers: Sequence[BadgeTier] = BADGE_TIERS
) -> Column:
    """Return the badge of the first tier whose block count and mean confidence thresholds are met."""
    candidate_badges = [
        when(
            (block_count >= min_blocks) & (settled(confidence) >= min_confidence), badge
        )
        for badge, min_blocks, min_confidence in tiers
    ]
    return coalesce(*candidate_badges, lit(LOWEST_BADGE))
