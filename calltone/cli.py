"""Command-line interface with one subcommand per job. ``calltone COMMAND --help`` lists its options."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from calltone import schemas
from calltone.jobs import end_to_end, exports, landing, merging, repairs, training
from calltone.jobs.serving import PublishedTables
from calltone.models import pretrained
from calltone.models.linear import MAX_INPUT_WORDS, LinearModel
from calltone.operators import histograms
from calltone.operators.classifier import TextModel
from calltone.operators.cleaning import MIN_BLOCK_WORDS, Lemmatizer, TableLemmatizer
from calltone.operators.lexicon import Lexicon
from calltone.operators.metrics import ROLE_SECTION_KEYS
from calltone.plans.catalog import QUERIES
from calltone.reports.selections import Selection
from calltone.session import build_session
from calltone.sources.archive import TABLES
from calltone.sources.audit import audit_files
from calltone.sources.null_counts import count_nulls, find_null_anomalies
from calltone.sources.tables import (
    InputError,
    read_table,
    require_disjoint_paths,
    write_table,
)
from calltone.streaming import live, stages, upserts
from calltone.streaming.call_tables import CALLS_PER_RANGE
from calltone.streaming.runner import BYTES_PER_COMMIT, Target, UntrackedOutputError
from calltone.vocabulary import ROLES, SECTIONS

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], object]

_OPTIONS = {
    "--source": dict(required=True, help="input table: Parquet, *.csv or *.jsonl"),
    "--output": dict(required=True, help="output folder"),
    "--folder": dict(
        required=True, help="working folder for all stage tables and exports"
    ),
    "--archive": dict(required=True, help="folder with the standard tables"),
    "--save": dict(
        help="write the result to this folder instead of printing its first rows"
    ),
    "--progress": dict(required=True, help="folder for the saved progress"),
    "--files-per-commit": dict(
        type=int, help="limit a commit by input files instead of bytes"
    ),
    "--bytes-per-commit": dict(
        type=int, default=BYTES_PER_COMMIT, help="input bytes per commit"
    ),
    "--rows-per-commit": dict(
        type=int, help="cut one finished input into commits of this size"
    ),
    "--max-commits": dict(
        type=int, help="stop after this many commits; the next run goes on"
    ),
    "--range-calls": dict(
        type=int, default=CALLS_PER_RANGE, help="calls that are rewritten together"
    ),
    "--partitions": dict(
        type=int, help="shuffle and state partitions, fixed at the first run"
    ),
    "--records-per-file": dict(
        type=int, help="land CSV input in files of at most so many records"
    ),
    "--set-aside": dict(
        dest="quarantine", help="folder for broken CSV records, which are else refused"
    ),
    "--schema": dict(
        required=True,
        choices=TABLES,
        help="the standard table that the files should match",
    ),
    "--symbols": dict(
        nargs="+", help="the companies to keep; all by default, as for each slicer"
    ),
    "--years": dict(nargs="+", type=int, help="the fiscal years to keep"),
    "--quarters": dict(nargs="+", type=int, help="the fiscal quarters to keep"),
    "--sections": dict(nargs="+", choices=SECTIONS),
    "--roles": dict(nargs="+", choices=ROLES),
    "--by": dict(
        required=True,
        nargs="+",
        choices=ROLE_SECTION_KEYS,
        help="the columns to group by",
    ),
    "--per": dict(
        nargs="+",
        default=[],
        choices=ROLE_SECTION_KEYS,
        help="one row for each of these",
    ),
    "--split": dict(default="train", help="the split of the data set to land"),
    "--nested": dict(action="store_true", help="the turns are nested, not serialised"),
    "--min-words": dict(
        type=int, default=MIN_BLOCK_WORDS, help="shortest block to keep"
    ),
    "--word-forms": dict(help="table of token, lemma and is_stop"),
    "--spacy": dict(help="name of a spaCy pipeline installed on the executors"),
    "--lexicon": dict(required=True, help="table of token, kind and valence"),
    "--weights": dict(help="linear model: table of token and w_<label>"),
    "--onnx": dict(
        nargs=2, metavar=("MODEL", "TOKENIZER"), help="ONNX file and tokenizer.json"
    ),
    "--labels": dict(
        required=True, nargs="+", help="the model's labels, in its own order"
    ),
    "--max-length": dict(
        type=int, default=MAX_INPUT_WORDS, help="words or tokens the model sees"
    ),
    "--lexicon-scored": dict(required=True, help="blocks with their lexicon score"),
    "--classifier-scored": dict(
        required=True, help="blocks with their label and confidence"
    ),
    "--once": dict(action="store_true", help="give a repeated block only one row"),
    "--quarantine": dict(required=True, help="folder for rejected files and records"),
    "--strict": dict(
        action="store_true", help="fail on the first file that lacks a column"
    ),
    "--table": dict(required=True, choices=exports.METRIC_TABLES),
    "--lesson": dict(required=True, choices=training.TRAINING_TASKS),
    "--model": dict(required=True, help="folder for the trained weights"),
    "--holdout-year": dict(
        type=int, default=training.HOLDOUT_YEAR, help="first year not to learn"
    ),
    "name": dict(
        choices=sorted(QUERIES), metavar="NAME", help="a query from the list below"
    ),
}
# A tuple is a mutually exclusive group: exactly one of its options is required.
_COMMIT_OPTIONS = ["--files-per-commit", "--bytes-per-commit", "--max-commits"]
_OUTPUT_OPTIONS = ["--output", "--progress", "--partitions", *_COMMIT_OPTIONS]
_LEMMATIZER_OPTIONS = [("--word-forms", "--spacy")]
_MODEL_OPTIONS = [("--weights", "--onnx"), "--labels", "--max-length"]
_FILTER_OPTIONS = ["--symbols", "--years", "--quarters", "--sections", "--roles"]
_SCORED_INPUT_OPTIONS = ["--lexicon-scored", "--classifier-scored"]

_COMMANDS: dict[Handler, Sequence[str | tuple[str, ...]]] = {}


def command(*options: str | tuple[str, ...]) -> Callable[[Handler], Handler]:
    """Register the decorated function as a subcommand of the same name."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = options
        return handler

    return register


@command("--source", "--output", "--split")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest one split of a source dataset into the raw table."""
    landing.ingest_transcripts(spark, args.source, args.output, args.split)


@command("--source", "--output")
def export_transcripts(spark: SparkSession, args: Namespace) -> None:
    """Write serialised transcripts as CSV."""
    landing.export_transcripts_csv(spark, args.source, args.output)


@command("--source", *_OUTPUT_OPTIONS, *_LEMMATIZER_OPTIONS, "--nested", "--min-words")
def blocks(spark: SparkSession, args: Namespace) -> None:
    """Extract cleaned speaker blocks from new transcripts."""
    target = _target(args)
    lemmatizer = _load_lemmatizer(spark, args)
    stages.extract_blocks(
        spark, args.source, target, lemmatizer, args.nested, args.min_words
    )


@command(
    "--source",
    *_OUTPUT_OPTIONS,
    *_LEMMATIZER_OPTIONS,
    "--min-words",
    "--records-per-file",
    "--set-aside",
)
def csv_blocks(spark: SparkSession, args: Namespace) -> None:
    """Extract blocks from one large raw CSV file without IDs, keeping lineage to each source record."""
    target = _target(args)
    lemmatizer = _load_lemmatizer(spark, args)
    stages.extract_blocks_from_csv(
        spark, args.source, target, lemmatizer, args.min_words
    )


@command("--source", *_OUTPUT_OPTIONS, "--range-calls", *_LEMMATIZER_OPTIONS)
def latest_blocks(spark: SparkSession, args: Namespace) -> None:
    """Upsert blocks, keeping only the latest delivery of each call."""
    lemmatizer = _load_lemmatizer(spark, args)
    upserts.upsert_corrected_transcripts(spark, args.source, _target(args), lemmatizer)


@command("--source", *_OUTPUT_OPTIONS, "--lexicon")
def score_lexicon(spark: SparkSession, args: Namespace) -> None:
    """Score new blocks with the lexicon."""
    stages.score_with_lexicon(
        spark, args.source, _target(args), _load_lexicon(spark, args)
    )


@command("--source", *_OUTPUT_OPTIONS, *_MODEL_OPTIONS, "--rows-per-commit")
def score_classifier(spark: SparkSession, args: Namespace) -> None:
    """Classify new blocks, adding a label and a confidence score."""
    target = _target(args)
    model = _load_model(spark, args)
    if args.rows_per_commit:
        stages.classify_in_parts(
            spark, args.source, target, model, args.rows_per_commit
        )
    else:
        stages.score_with_classifier(spark, args.source, target, model)


@command(*_SCORED_INPUT_OPTIONS, *_MODEL_OPTIONS)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill the blocks that are missing from a classifier table."""
    model = _load_model(spark, args)
    merging.backfill_classifier_scores(
        spark, args.lexicon_scored, args.classifier_scored, model
    )


@command(*_SCORED_INPUT_OPTIONS, "--output", "--once")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the lexicon and classifier scores."""
    merging.merge_scores(
        spark, args.lexicon_scored, args.classifier_scored, args.output, args.once
    )


@command("--source", "--output", "--quarantine")
def import_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a table of scored CSV files into typed blocks."""
    landing.import_scored_csv(spark, args.source, args.output, args.quarantine)


@command("--source", "--strict", "--save")
def validate_csv(spark: SparkSession, args: Namespace) -> None:
    """Validate a table of scored CSV files."""
    _show_or_write(
        landing.validate_scored_files(spark, args.source, args.strict),
        args.save,
        args.source,
    )


@command("--source", "--schema", "--save")
def audit(spark: SparkSession, args: Namespace) -> None:
    """List the schemas of a table's files and how each differs from the expected schema."""
    _show_or_write(
        audit_files(spark, args.source, TABLES[args.schema]), args.save, args.source
    )


@command("--source", "--output", "--table")
def metrics(spark: SparkSession, args: Namespace) -> None:
    """Aggregate scored blocks into a metric table and export it as CSV."""
    exports.export_metrics(spark, args.source, args.output, args.table)


@command("--source", "--output")
def slicer_totals(spark: SparkSession, args: Namespace) -> None:
    """Write the KPIs for every combination of the dashboard's filters."""
    exports.export_slicer_totals(spark, args.source, args.output)


@command(
    "--source",
    "--folder",
    *_LEMMATIZER_OPTIONS,
    "--lexicon",
    *_MODEL_OPTIONS,
    "--nested",
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Bring all stages and exports up to date with the raw transcripts."""
    assets = _load_assets(spark, args)
    end_to_end.process_transcripts(spark, args.source, args.folder, assets, args.nested)


@command("--source", "--folder", *_LEMMATIZER_OPTIONS, "--lexicon", *_MODEL_OPTIONS)
def run_feed(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the role-and-section table from a nested source dataset."""
    end_to_end.process_feed(spark, args.source, args.folder, _load_assets(spark, args))


@command(
    "--source",
    "--folder",
    *_LEMMATIZER_OPTIONS,
    "--lexicon",
    *_MODEL_OPTIONS,
    "--nested",
)
def run_repaired(spark: SparkSession, args: Namespace) -> None:
    """Export each call's tone gaps and shifts, with speakers linked and answers counted as Q&A."""
    repairs.repair_metrics(
        spark, args.source, args.folder, _load_assets(spark, args), args.nested
    )


@command("--source", "--output")
def link_speakers(spark: SparkSession, args: Namespace) -> None:
    """Resolve speaker identities in a block table; names without a title inherit the titled name's role."""
    repairs.link_speakers(spark, args.source, args.output)


@command("--source", "--output", "--nested")
def qa_boundaries(spark: SparkSession, args: Namespace) -> None:
    """Find where the Q&A of each transcript begins."""
    repairs.find_qa_boundaries(spark, args.source, args.output, args.nested)


@command("--source", ("--word-forms",), "--folder", "--nested")
def learn_lemmas(spark: SparkSession, args: Namespace) -> None:
    """Extend the word forms table to every word in the transcripts, using learned suffix rules."""
    repairs.extend_word_forms(
        spark, args.source, args.word_forms, args.folder, args.nested
    )


@command("--source", "--schema", "--save")
def audit_nulls(spark: SparkSession, args: Namespace) -> None:
    """List the Parquet files where a column is all null or has a much higher null rate than in other files."""
    null_counts = count_nulls(spark, args.source, TABLES[args.schema].names)
    _show_or_write(find_null_anomalies(null_counts), args.save, args.source)


@command("--source", "--folder", "--range-calls")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish or refresh the two report tables by fiscal period."""
    tables = PublishedTables(spark, args.source, args.folder, args.range_calls)
    log.info("The tables are in %s", tables.refresh())


@command("--source", "--folder", *_FILTER_OPTIONS, "--save")
def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare companies for the given filters, refreshing the published tables first if they are stale."""
    tables = PublishedTables(spark, args.source, args.folder)
    _show_or_write(
        tables.compare_companies(_build_selection(args)),
        args.save,
        args.source,
        args.folder,
    )


@command("--source", "--folder", *_FILTER_OPTIONS, "--per", "--save")
def quartiles(spark: SparkSession, args: Namespace) -> None:
    """Compute exact lexicon score quartiles for the given filters from the published histograms."""
    filtered_histograms = PublishedTables(spark, args.source, args.folder).histograms(
        _build_selection(args)
    )
    _show_or_write(
        histograms.quantiles(filtered_histograms, args.per),
        args.save,
        args.source,
        args.folder,
    )


@command(*_SCORED_INPUT_OPTIONS, *_OUTPUT_OPTIONS, "--range-calls")
def live_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the lexicon and classifier score streams as records arrive."""
    live.merge_arriving_scores(
        spark, args.lexicon_scored, args.classifier_scored, _target(args)
    )


@command("--source", *_OUTPUT_OPTIONS, "--range-calls")
def live_metrics(spark: SparkSession, args: Namespace) -> None:
    """Upsert the role-and-section metrics of calls that have new blocks."""
    upserts.upsert_role_section_metrics(spark, args.source, _target(args))


@command("--source", *_OUTPUT_OPTIONS, "--range-calls")
def live_trend(spark: SparkSession, args: Namespace) -> None:
    """Update the tone per company and fiscal quarter with new blocks."""
    live.track_sentiment_trend(spark, args.source, _target(args))


@command("--source", *_OUTPUT_OPTIONS, "--range-calls")
def live_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert for each call that becomes mostly negative as new blocks arrive."""
    live.alert_on_negative_calls(spark, args.source, _target(args))


@command(
    "--source",
    *_OUTPUT_OPTIONS,
    "--range-calls",
    *_LEMMATIZER_OPTIONS,
    "--lexicon",
    *_MODEL_OPTIONS,
)
def live_report(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the two report tables from incoming raw transcripts."""
    resources = (
        _load_lemmatizer(spark, args),
        _load_lexicon(spark, args),
        _load_model(spark, args),
    )
    upserts.maintain_report_tables(spark, args.source, _target(args), *resources)


@command("--source", "--output")
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot of a live trend as a plain table."""
    _show_or_write(
        live.get_trend_table(spark, args.source).read(), args.output, args.source
    )


@command("--source", "--by", "--save")
def medians(spark: SparkSession, args: Namespace) -> None:
    """Compute exact median scores per group from the histograms written by live-metrics."""
    _show_or_write(
        histograms.medians(upserts.read_histograms(spark, args.source), args.by),
        args.save,
        args.source,
    )


@command("--folder", "--save")
def report(spark: SparkSession, args: Namespace) -> None:
    """Build the report per company and quarter from a working folder's exports."""
    _show_or_write(
        exports.build_report_from_exports(spark, args.folder), args.save, args.folder
    )


@command(*_SCORED_INPUT_OPTIONS, "--folder")
def take_over(spark: SparkSession, args: Namespace) -> None:
    """Merge the lexicon and classifier stage files and export the call table."""
    merging.import_stage_files(
        spark, args.lexicon_scored, args.classifier_scored, args.folder
    )


@command("--lesson", "--source", "--model", "--output", "--holdout-year")
def learn(spark: SparkSession, args: Namespace) -> None:
    """Train a linear text model on the stored labels or roles."""
    task = training.TRAINING_TASKS[args.lesson]
    training.learn(spark, args.source, args.model, args.output, task, args.holdout_year)


@command("name", "--archive", "--save")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over an archive."""
    _show_or_write(QUERIES[args.name](spark, args.archive), args.save, args.archive)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="calltone", description="Tone analytics for call transcripts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name, help_text = handler.__name__.replace("_", "-"), handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, allow_abbrev=False
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **_OPTIONS[option])
            else:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option:
                    exclusive_group.add_argument(alternative, **_OPTIONS[alternative])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in sorted(QUERIES.items())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 for invalid input or untracked output, else 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("calltone").setLevel(logging.INFO)
    try:
        args.handler(build_session(f"calltone {args.command}"), args)
    except (InputError, UntrackedOutputError) as error:
        log.error("%s", error)
        return 1
    return 0


def _target(args: Namespace) -> Target:
    return Target(
        **{f.name: getattr(args, f.name) for f in fields(Target) if f.name in args}
    )


def _build_selection(args: Namespace) -> Selection:
    return Selection(**{f.name: getattr(args, f.name) for f in fields(Selection)})


def _load_lemmatizer(spark: SparkSession, args: Namespace) -> Lemmatizer:
    if args.spacy:
        return pretrained.spacy_lemmatizer(args.spacy)
    return TableLemmatizer(read_table(spark, args.word_forms, schemas.WORD_FORMS))


def _load_lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    return Lexicon(read_table(spark, args.lexicon, schemas.TONE_LEXICON))


def _load_model(spark: SparkSession, args: Namespace) -> TextModel:
    if args.onnx:
        return pretrained.onnx_model(spark, *args.onnx, args.labels, args.max_length)
    weights = read_table(spark, args.weights, schemas.CLASSIFIER_WEIGHTS)
    return LinearModel(weights, args.labels, args.max_length)


def _load_assets(spark: SparkSession, args: Namespace) -> end_to_end.Assets:
    return end_to_end.Assets(
        _load_lemmatizer(spark, args),
        _load_lexicon(spark, args),
        _load_model(spark, args),
    )


def _show_or_write(df: DataFrame, path: str | None, *sources: str) -> None:
    if path is None:
        # Don't truncate paths, since the file name comes last.
        df.show(truncate=0 if {"file", "first_file"} & set(df.columns) else 40)
    else:
        require_disjoint_paths(df.sparkSession, path, *sources)
        write_table(df, path)
