"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from calltone.plans import (
    dashboard,
    diagnostics,
    learning,
    metrics,
    risk,
    score_steps,
    scoring,
    speakers,
    text_steps,
    transcripts,
)

_JOB_MODULES = (transcripts, speakers, scoring, metrics)
_ANALYSIS_MODULES = (dashboard, risk, diagnostics, learning)
_STEP_MODULES = (text_steps, score_steps)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (*_JOB_MODULES, *_ANALYSIS_MODULES, *_STEP_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
