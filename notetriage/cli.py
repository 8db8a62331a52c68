"""Command-line interface: ``python -m notetriage <command>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from notetriage import queries
from notetriage.errors import TriageError
from notetriage.learning.chain import load_pipeline
from notetriage.learning.optimizer import CLASS_WEIGHTS, Setting
from notetriage.operators.cleaning import Cleaner
from notetriage.operators.phrases import PhraseExpander
from notetriage.operators.sampling import N_FOLDS, TEST_FRACTION
from notetriage.operators.scoring import Classifier, Scorer
from notetriage.operators.selection import select_note_columns
from notetriage.operators.terminology import Terminology
from notetriage.plans import maintenance, stages, training, untrusted
from notetriage.plans.reporting import log, report_count
from notetriage.plans.stages import DailyRun, backfill
from notetriage.session import SESSION_DEFAULTS, repartition_to_cores
from notetriage.settings import EXTRACT_KEYWORDS
from notetriage.sources.archive import partition_by_day, prune_partitions
from notetriage.sources.batches import BatchSource, BatchStore
from notetriage.sources.deliveries import DropFolder
from notetriage.sources.examples import read_examples
from notetriage.sources.files import Folder
from notetriage.sources.models import load_model
from notetriage.sources.registry import Registry
from notetriage.sources.scratch import scratch_scope
from notetriage.sources.warehouse import Warehouse
from notetriage.streaming import intake
from notetriage.streaming.runtime import read_csv_line_stream

Arguments = argparse.Namespace


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``notetriage.queries`` that take ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                queries_by_name[name] = function
    return queries_by_name


def daily(tables: Warehouse, args: Arguments) -> None:
    """Run the daily pipeline: extract, filter, clean and classify."""
    store = BatchStore(tables.spark, args.output)
    classifier = _build_classifier(tables, args)
    DailyRun(
        args.run_date,
        source=_get_source_path(tables, args),
        registry=_get_registry_path(tables, args),
        staging=_get_staging_path(args),
        store=store,
        classifier=classifier,
        column_names=dict(args.column),
        pause=args.pause,
        keywords=classifier.cleaner.terminology or EXTRACT_KEYWORDS,
        partitioned_by=args.partitioned_by,
        feed=args.feed,
    ).run(args.resume)


def extract(tables: Warehouse, args: Arguments) -> None:
    """Overwrite the staging table with the previous day's notes that match a keyword."""
    options = (
        dict(args.column),
        _load_terminology(tables, args) or EXTRACT_KEYWORDS,
        args.partitioned_by,
        args.feed,
    )
    stages.extract(
        tables.spark,
        _get_source_path(tables, args),
        _get_staging_path(args),
        args.run_date,
        *options,
    )


def filter_new(tables: Warehouse, args: Arguments) -> None:
    """Write recent staged notes that are not in the registry as the run date's new batch."""
    store = BatchStore(tables.spark, args.output)
    stages.filter_new(
        _get_staging_path(args),
        _get_registry_path(tables, args),
        store,
        args.run_date,
        args.with_late,
    )


def clean(tables: Warehouse, args: Arguments) -> None:
    """Clean the latest batch of new notes."""
    store = BatchStore(tables.spark, args.output)
    stages.clean_batch(
        _get_batch_source(store, args),
        store,
        _build_cleaner(tables, args),
        strict=args.strict,
    )


def classify(tables: Warehouse, args: Arguments) -> None:
    """Classify the latest processed batch for human review."""
    store = BatchStore(tables.spark, args.output)
    stages.classify_batch(
        _get_batch_source(store, args),
        store,
        _load_scorer(tables, args),
        strict=args.strict,
    )


def register(tables: Warehouse, args: Arguments) -> None:
    """Add the documents in the run date's new batch to the registry."""
    batch = BatchStore(tables.spark, args.output).read("new", args.run_date)
    maintenance.register_documents(
        batch, _get_registry_path(tables, args), args.run_date
    )


def backfill_runs(tables: Warehouse, args: Arguments) -> None:
    """Backfill the review batches for a range of past run dates."""
    source_df = prune_partitions(
        _table(tables, _get_source_path(tables, args)),
        args.first,
        args.last,
        args.partitioned_by,
    )
    notes = select_note_columns(repartition_to_cores(source_df), dict(args.column))
    registry = Registry(tables.spark, _get_registry_path(tables, args))
    store = BatchStore(tables.spark, args.output)
    classifier = _build_classifier(tables, args)
    backfill(
        notes,
        registry,
        classifier,
        store,
        args.first,
        args.last,
        classifier.cleaner.terminology or EXTRACT_KEYWORDS,
    )


def partition(tables: Warehouse, args: Arguments) -> None:
    """Copy notes to a new directory partitioned by creation date, so that an extract reads a single partition."""
    partition_by_day(
        _table(tables, args.notes),
        args.output,
        dict(args.column).get("doc_date", "doc_date"),
    )


def bucket_registry(tables: Warehouse, args: Arguments) -> None:
    """Write a bucketed copy of the registry to a new directory, so that later runs avoid shuffling it."""
    Registry.in_buckets(
        _table(tables, _get_registry_path(tables, args)), args.output, args.buckets
    )


def clean_damaged(tables: Warehouse, args: Arguments) -> None:
    """Clean staged notes that may contain arbitrary bytes, passing through and reporting those that fail."""
    notes = repartition_to_cores(_table(tables, args.notes))
    store = BatchStore(tables.spark, args.output)
    untrusted.clean_delivery(notes, _build_cleaner(tables, args), store, args.run_date)


def search(tables: Warehouse, args: Arguments) -> None:
    """Write the notes that match any keyword in a table, with match counts and matching sentences."""
    Terminology(_table(tables, args.keywords)).search(
        repartition_to_cores(_table(tables, args.notes))
    ).write.parquet(args.output)


def expand(tables: Warehouse, args: Arguments) -> None:
    """Expand abbreviations in notes using a dictionary, longest match first, and write the result."""
    expander = PhraseExpander(_table(tables, args.dictionary))
    expander.expand(repartition_to_cores(_table(tables, args.notes))).write.parquet(
        args.output
    )


def train(tables: Warehouse, args: Arguments) -> None:
    """Tune, evaluate and save a classifier."""
    training.train_and_evaluate(
        tables.spark,
        args.examples or tables.path("labeled_notes"),
        replace(tables.text_settings, max_tokens=args.max_tokens),
        args.output,
        hide_test_text=args.hide_test_text,
        min_df=args.min_df,
        max_terms=args.max_terms,
        test_share=args.test_share,
        n_folds=args.folds,
        n_top_terms=args.top_terms,
    )


def refresh(tables: Warehouse, args: Arguments) -> None:
    """Retrain a saved model on all labelled notes with a warm start, in fewer passes than training from scratch."""
    previous_model = load_model(tables.spark, args.model_folder)
    examples = read_examples(
        tables.spark, args.examples or tables.path("labeled_notes")
    )
    training.report_examples(examples)
    training.refresh(
        previous_model,
        examples,
        Setting(args.c, args.class_weight),
        args.output,
        args.min_df,
        args.max_terms,
    )


def train_chain(tables: Warehouse, args: Arguments) -> None:
    """Fit a pipeline of serving-time cleaning, TF-IDF and the classifier, and save it as a PipelineModel."""
    examples = read_examples(
        tables.spark, args.examples or tables.path("labeled_notes")
    )
    hyperparameters = None if args.tune else Setting(args.c, args.class_weight)
    training.train_chain(
        examples,
        _build_cleaner(tables, args),
        tables.text_settings,
        hyperparameters,
        args.output,
    )


def apply_chain(tables: Warehouse, args: Arguments) -> None:
    """Score any table of raw notes with a saved PipelineModel."""
    pipeline_model = load_pipeline(args.model_folder)
    training.apply_chain(
        pipeline_model, repartition_to_cores(_table(tables, args.notes))
    ).write.parquet(args.output)


def assess(tables: Warehouse, args: Arguments) -> None:
    """Evaluate a saved model on labelled files and write its predictions to a new table."""
    predictions, _ = training.assess(tables.spark, args.model_folder, args.files)
    predictions.write.parquet(args.output)


def import_labels(tables: Warehouse, args: Arguments) -> None:
    """Import labelled CSV files into a training table, quarantining records with invalid labels."""
    training.import_examples(
        tables.spark, args.files, f"{args.output}/usable", f"{args.output}/set_aside"
    )


def import_edited(tables: Warehouse, args: Arguments) -> None:
    """Import hand-edited CSV files into a training table, quarantining records that match no header."""
    untrusted.import_edited(
        tables.spark,
        args.files,
        f"{args.output}/usable",
        f"{args.output}/set_aside",
        args.strict,
    )


def import_typed(tables: Warehouse, args: Arguments) -> None:
    """Import arbitrary CSV files with an inferred schema, reporting values and records that do not conform."""
    untrusted.import_typed(tables.spark, args.files, args.output, args.widen)


def profile(tables: Warehouse, args: Arguments) -> None:
    """Infer the column types of arbitrary CSV files and report the skipped records."""
    csv_profile = untrusted.profile_files(tables.spark, args.files)
    csv_profile.columns.write.parquet(f"{args.output}/columns")
    csv_profile.ignored.write.parquet(f"{args.output}/ignored")


def watch(tables: Warehouse, args: Arguments) -> None:
    """Watch a directory and clean each incoming raw CSV file exactly once."""
    lines = read_csv_line_stream(tables.spark, args.folder)
    intake.build_clean_batches_job(lines, tables.serving_cleaner(), args.output).start(
        args.every
    ).awaitTermination()


def query(tables: Warehouse, args: Arguments) -> None:
    """Run a named query and write its result to a new table.

    A stateful query, such as a stream, persists its files in the output directory and resumes from
    them on the next run. In that case, each run's result is written to a numbered table under ``results``.
    """
    query_fn = discover_queries()[args.name]
    destination = args.output
    options = {}
    if "output" in inspect.signature(query_fn).parameters:
        results_dir = Folder(tables.spark, f"{args.output}/results")
        previous_run_ids = [int(name) for name in results_dir.names() if name.isdigit()]
        destination = results_dir / str(max(previous_run_ids, default=0) + 1)
        options = {"output": args.output}
    result_df = query_fn(tables.spark, tables.folder, **options)
    observation = Observation()
    result_df.observe(observation, F.count("*").alias("n_rows")).write.parquet(
        destination
    )
    report_count(f"Rows of {args.name} in {destination}", observation.get["n_rows"])


def _table(tables: Warehouse, location: str) -> DataFrame:
    return (
        tables.spark.read.parquet(location)
        if "/" in location
        else tables.spark.read.table(location)
    )


def _load_terminology(tables: Warehouse, args: Arguments) -> Terminology | None:
    return Terminology(_table(tables, args.terminology)) if args.terminology else None


def _build_cleaner(tables: Warehouse, args: Arguments) -> Cleaner:
    return tables.serving_cleaner(
        _load_terminology(tables, args),
        _table(tables, args.phrases) if args.phrases else None,
    )


def _get_source_path(tables: Warehouse, args: Arguments) -> str:
    return args.source or tables.path("clinical_notes")


def _get_registry_path(tables: Warehouse, args: Arguments) -> str:
    return args.registry or tables.path("known_documents")


def _get_staging_path(args: Arguments) -> str:
    return args.staging or f"{args.output}/staging"


def _get_batch_source(store: BatchStore, args: Arguments) -> BatchSource:
    return DropFolder(store.spark, args.delivered) if args.delivered else store


def _load_scorer(tables: Warehouse, args: Arguments) -> Scorer:
    return (
        Scorer(load_model(tables.spark, args.model)) if args.model else tables.scorer()
    )


def _build_classifier(tables: Warehouse, args: Arguments) -> Classifier:
    return Classifier(_build_cleaner(tables, args), _load_scorer(tables, args))


def _column_pair(text: str) -> tuple[str, str]:
    staged_column, source_column = text.split("=")
    return staged_column, source_column


def _get_option_specs() -> dict[str, dict]:
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    flag_spec = {"action": "store_true"}
    return {
        "--data": {"required": True, "help": "folder that holds the tables"},
        "--output": {"required": True, "help": "folder to write to"},
        "--run-date": {
            **date_spec,
            "default": datetime.now(UTC).date(),
            "help": "default: today in UTC",
        },
        "--first": {**date_spec, "default": date.min, "help": "earliest run date"},
        "--last": {**date_spec, "default": date.max, "help": "latest run date"},
        "--source": {
            "help": "path or catalog name of the notes, if not among the tables"
        },
        "--column": {
            "type": _column_pair,
            "action": "append",
            "default": [],
            "metavar": "STAGED=SOURCE",
            "help": "the source's own name for a staged column",
        },
        "--partitioned-by": {
            "type": lambda names: names.split(","),
            "default": (),
            "metavar": "COLUMNS",
            "help": "the source's partition columns that spell the day of creation, such as year,month,day",
        },
        "--feed": {
            "help": "table whose arrivals of yesterday go into the archive --source; late ones are staged too"
        },
        "--with-late": {
            **flag_spec,
            "help": "judge each note's revision as of its own run date, as --feed needs",
        },
        "--widen": {
            **flag_spec,
            "help": "give a column the type that fits all its values, not the usual one",
        },
        "--terminology": {
            "help": "table of keywords that alone choose the notes, and that keep further sentences"
        },
        "--phrases": {
            "help": "table with abbreviation and expansion, whose entries may hold punctuation or spaces"
        },
        "--tune": {
            **flag_spec,
            "help": "choose --c and --class-weight by cross-validation",
        },
        "--buckets": {"type": int, "help": "default: one for each shuffle partition"},
        "--registry": {"help": "path or catalog name of the known documents"},
        "--staging": {"help": "path or catalog name of the staging table"},
        "--model": {
            "help": "folder of a trained model, instead of the tables' current one"
        },
        "--delivered": {
            "help": "read CSV files from this folder instead of the output folder"
        },
        "--strict": {**flag_spec, "help": "stop on a malformed record"},
        "--resume": {**flag_spec, "help": "keep the batches that are already complete"},
        "--pause": {
            "type": float,
            "default": 120,
            "help": "seconds before a stage is tried again",
        },
        "--examples": {
            "help": "labelled CSV file, folder, pattern or table, with the columns text and label"
        },
        "--test-share": {
            "type": float,
            "default": TEST_FRACTION,
            "help": "share of the examples held out",
        },
        "--folds": {
            "type": int,
            "default": N_FOLDS,
            "help": "folds of the cross-validation",
        },
        "--top-terms": {
            "type": int,
            "default": training.N_TOP_TERMS,
            "help": "terms to report",
        },
        "--hide-test-text": {
            **flag_spec,
            "help": "learn the vocabulary from the training split only",
        },
        "--max-tokens": {"type": int, "default": 5, "help": "longest term"},
        "--min-df": {
            "type": int,
            "default": 1,
            "help": "fewest documents that must hold a term",
        },
        "--max-terms": {"type": int, "help": "largest vocabulary"},
        "--c": {
            "type": float,
            "default": 10.0,
            "help": "inverse strength of the penalty",
        },
        "--class-weight": {
            "choices": CLASS_WEIGHTS,
            "default": "none",
            "help": "weighting of the two labels",
        },
        "--every": {"help": "keep polling at an interval such as '5 minutes'"},
        "model_folder": {"help": "folder of a trained model"},
        "files": {"help": "CSV file, folder or pattern"},
        "notes": {"help": "path or catalog name of a table of notes"},
        "keywords": {
            "help": "path or catalog name of a table whose first column holds keywords"
        },
        "dictionary": {
            "help": "path or catalog name of a table with abbreviation and expansion"
        },
        "folder": {"help": "folder to watch"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    }


_SOURCE_OPTIONS = "--source --column --partitioned-by"
_CLEANING_OPTIONS = "--terminology --phrases"
_COMMANDS = {
    "daily": (
        daily,
        f"--data --run-date {_SOURCE_OPTIONS} --feed {_CLEANING_OPTIONS} --registry --staging --model --resume --pause",
    ),
    "extract": (
        extract,
        f"--data --run-date {_SOURCE_OPTIONS} --feed --terminology --staging",
    ),
    "filter": (filter_new, "--data --run-date --registry --staging --with-late"),
    "clean": (clean, f"--data --delivered --strict {_CLEANING_OPTIONS}"),
    "classify": (classify, "--data --delivered --strict --model"),
    "register": (register, "--data --run-date --registry"),
    "backfill": (
        backfill_runs,
        f"--data --first --last {_SOURCE_OPTIONS} {_CLEANING_OPTIONS} --registry --model",
    ),
    "partition": (partition, "notes --column"),
    "bucket-registry": (bucket_registry, "--data --registry --buckets"),
    "clean-damaged": (clean_damaged, f"--data notes --run-date {_CLEANING_OPTIONS}"),
    "search": (search, "notes keywords"),
    "expand": (expand, "notes dictionary"),
    "train": (
        train,
        "--data --examples --test-share --folds --top-terms --hide-test-text --max-tokens --min-df --max-terms",
    ),
    "refresh": (
        refresh,
        "--data model_folder --examples --c --class-weight --min-df --max-terms",
    ),
    "train-chain": (
        train_chain,
        f"--data --examples {_CLEANING_OPTIONS} --c --class-weight --tune",
    ),
    "apply-chain": (apply_chain, "model_folder notes"),
    "assess": (assess, "model_folder files"),
    "import": (import_labels, "files"),
    "import-edited": (import_edited, "files --strict"),
    "import-typed": (import_typed, "files --widen"),
    "profile": (profile, "files"),
    "watch": (watch, "--data folder --every"),
    "query": (query, "--data name"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if an input is missing or invalid."""
    parser = argparse.ArgumentParser(
        "notetriage", description="Triage of clinical notes on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    option_specs = _get_option_specs()
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__.partition("\n")[0], description=handler.__doc__
        )
        subparser.set_defaults(run=handler, data="")
        for option in ["--output", *option_names.split()]:
            subparser.add_argument(option, **option_specs[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("notetriage")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    try:
        with scratch_scope():
            args.run(Warehouse(spark, args.data), args)
    except TriageError as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in (
            "PATH_NOT_FOUND",
            "PATH_ALREADY_EXISTS",
            "TABLE_OR_VIEW_NOT_FOUND",
        ):
            raise
        log.error("%s", error.getMessage())
        return 1
    return 0
