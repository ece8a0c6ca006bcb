"""Jobs that repair what keyword rules and word lists miss, and report the improvement."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from calltone import schemas
from calltone.jobs.end_to_end import Assets
from calltone.jobs.exports import export_path
from calltone.models import suffix_rules
from calltone.operators import identities, sections
from calltone.operators.balance import repartition_if_small
from calltone.operators.classifier import classify_blocks
from calltone.operators.cleaning import MIN_BLOCK_WORDS, clean_turns, drop_short_turns
from calltone.operators.roles import ROLE, SECTION, keyword_role, relabel
from calltone.operators.turns import extract_turns
from calltone.reports.tallies import count_blocks_where, mean_where, tally_blocks
from calltone.schemas import CALL_FIELDS
from calltone.sources.scratch import Workspace
from calltone.sources.tables import (
    WrittenTable,
    read_table,
    require_disjoint_paths,
    write_csv,
    write_table,
)
from calltone.streaming.runner import Target
from calltone.streaming.stages import run_stage
from calltone.vocabulary import ANALYST, MANAGEMENT, OTHER, QA

log = logging.getLogger(__name__)

_TURN_KEYS = ["transcript_id", "block_idx"]


@dataclass(frozen=True)
class RepairResult:
    """A repair job's output table and the metrics comparing it with the baseline rules."""

    table: WrittenTable
    figures: Mapping[str, float]


def link_speakers(
    spark: SparkSession, source_path: str, output_path: str
) -> RepairResult:
    """Write the speaker directory that ``identities.link_speakers`` builds from a table of blocks."""
    require_disjoint_paths(spark, output_path, source_path)
    blocks = read_table(spark, source_path, schemas.BLOCK)
    speakers = write_table(identities.link_speakers(blocks), output_path)
    return _report_repair(speakers, identities.linking_gain(blocks, speakers.data))


def find_qa_boundaries(
    spark: SparkSession, source_path: str, output_path: str, nested: bool = False
) -> RepairResult:
    """Write the start position of each transcript's Q&A section."""
    require_disjoint_paths(spark, output_path, source_path)
    boundaries = write_table(
        sections.qa_boundaries(_read_transcripts(spark, source_path, nested)),
        output_path,
    )
    return _report_repair(boundaries, sections.boundary_gain(boundaries.data))


def extend_word_forms(
    spark: SparkSession,
    source_path: str,
    word_forms_path: str,
    folder: str,
    nested: bool = False,
) -> RepairResult:
    """Lemmatize every word in the transcripts and write the result to ``<folder>/vocabulary``.

    ``<folder>/word_forms`` holds the input forms plus the new ones, and can replace the input in any job.
    """
    require_disjoint_paths(spark, folder, source_path, word_forms_path)
    forms = read_table(spark, word_forms_path, schemas.WORD_FORMS)
    transcripts = _read_transcripts(spark, source_path, nested)
    vocabulary = write_table(
        suffix_rules.build_vocabulary(extract_turns(transcripts), forms),
        f"{folder}/vocabulary",
    )
    write_table(
        suffix_rules.extended_forms(forms, vocabulary.data), f"{folder}/word_forms"
    )
    return _report_repair(vocabulary, suffix_rules.held_out_accuracy(vocabulary.data))


def repair_metrics(
    spark: SparkSession,
    source_path: str,
    folder: str,
    assets: Assets,
    nested: bool = False,
) -> RepairResult:
    """Compute per-call gaps and shifts from raw transcripts, using linked speakers and full Q&A sections.

        <folder>/turns                          all turns, with both scores for those that are blocks
        <folder>/speakers                       the directory of linked speakers
        <folder>/repaired_blocks                the scored blocks, with ``role`` and ``call_section``
        <folder>/exports/repaired_metrics.csv   the per-call metrics

    Cleaning and scoring are incremental: later runs process only new transcripts. The other tables are
    fully rewritten, since a new title can assign a role to a speaker in any earlier call.
    """
    require_disjoint_paths(spark, folder, source_path)
    schema = schemas.NESTED_TRANSCRIPTS if nested else schemas.TRANSCRIPTS
    with Workspace() as workspace:
        score_fn = partial(_score_turns, assets=assets, workspace=workspace)
        turns = run_stage(
            spark, source_path, schema, Target.under(folder, "turns"), score_fn
        ).data
    speakers = write_table(identities.link_speakers(turns), f"{folder}/speakers")
    role = when(col("linked_role") != OTHER, col("linked_role")).otherwise(
        col("role_by_text")
    )
    labelled = identities.with_linked_role(turns, speakers.data).withColumn(
        "role", role
    )
    labels = drop_short_turns(
        sections.with_qa_start(labelled, col("role") == ANALYST)
    ).select(*_TURN_KEYS, "role", sections.section_by_position().alias("call_section"))
    repaired = (
        drop_short_turns(turns).drop("role_by_text").join(labels.distinct(), _TURN_KEYS)
    )
    grouped_by_call = tally_blocks(
        write_table(repaired, f"{folder}/repaired_blocks").data
    ).groupBy(*CALL_FIELDS)
    export = write_csv(
        grouped_by_call.agg(*_metric_aggregations()).orderBy(*CALL_FIELDS),
        export_path(folder, "repaired_metrics"),
    )
    flags = {
        **_coverage_flags("role", "call_section", ""),
        **_coverage_flags(ROLE, SECTION, "_before"),
    }
    call_coverage = grouped_by_call.agg(
        *[flag.alias(name) for name, flag in flags.items()]
    )
    counts = [count_if(name).alias(name) for name in flags]
    return _report_repair(export, call_coverage.agg(count("*").alias("calls"), *counts))


def _score_turns(
    transcripts: DataFrame, assets: Assets, workspace: Workspace
) -> DataFrame:
    """Clean and score turns. Short turns stay for roles and sections, with null text so scorers skip them."""
    turns = clean_turns(
        relabel(extract_turns(transcripts), "text"), assets.lemmatizer
    ).withColumns(
        {
            "speaker_role": keyword_role("speaker"),
            "clean_text": when(
                col("block_length") >= MIN_BLOCK_WORDS, col("clean_text")
            ),
        }
    )
    turns = turns.select(
        *_TURN_KEYS, *schemas.BLOCK_FIELDS, col(ROLE).alias("role_by_text")
    )
    # Materialize so scoring runs in separate tasks and reuses the Python workers from decoding and cleaning.
    cleaned = repartition_if_small(workspace.store(turns))
    return assets.lexicon.score(classify_blocks(cleaned, assets.model))


def _metric_aggregations() -> list[Column]:
    is_management = col("role") == MANAGEMENT
    is_analyst = col("role") == ANALYST
    in_qa = col("call_section") == QA
    count_conditions = {
        "total": lit(True),
        "management": is_management,
        "analyst": is_analyst,
        "qa": in_qa,
    }
    comparisons = {
        "gap": (is_management, is_analyst),
        "shift": (is_management & in_qa, is_management & ~in_qa),
    }
    return [
        count_blocks_where(condition).alias(f"{name}_blocks")
        for name, condition in count_conditions.items()
    ] + [
        (mean_where(scorer, left) - mean_where(scorer, right)).alias(f"{scorer}_{name}")
        for name, (left, right) in comparisons.items()
        for scorer in ("vader", "finbert")
    ]


def _coverage_flags(role_col: str, section_col: str, suffix: str) -> dict[str, Column]:
    has_gap = bool_or(col(role_col) == MANAGEMENT) & bool_or(col(role_col) == ANALYST)
    return {
        f"with_gap{suffix}": has_gap,
        f"with_qa{suffix}": bool_or(col(section_col) == QA),
    }


def _read_transcripts(spark: SparkSession, source_path: str, nested: bool) -> DataFrame:
    return repartition_if_small(
        read_table(
            spark,
            source_path,
            schemas.NESTED_TRANSCRIPTS if nested else schemas.TRANSCRIPTS,
        )
    )


def _report_repair(table: WrittenTable, metrics: DataFrame) -> RepairResult:
    result = RepairResult(table, metrics.first().asDict())
    log.info(
        "%s", ", ".join(f"{name}: {value}" for name, value in result.figures.items())
    )
    return result
