"""General helpers for building expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def compute_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def array_literal(values: list, data_type: str) -> Column:
    """Build a single literal from a long or nested list; ``F.lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)
