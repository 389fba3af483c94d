"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from clickloom.defaults import (
    COHORTS,
    DOMAINS,
    MODEL_DOMAINS,
    MODEL_TYPES,
    SEQUENCE_LENGTH,
    TARGETS,
    ModelId,
)
from clickloom.models.classifiers import BoostedTrees
from clickloom.models.neighbours import NeighbourSearch, similar_items
from clickloom.models.skipgram import SkipGram
from clickloom.models.training import Training
from clickloom.models.tuning import parse_candidates
from clickloom.operators.cleaning import Caps
from clickloom.operators.cohorts import filter_clicks_by_overlap
from clickloom.operators.vectors import filter_valid_vectors
from clickloom.plans import (
    classic,
    cleaning,
    datasets,
    embeddings,
    neural,
    sequences,
    submission,
    tuning,
    widths,
)
from clickloom.plans.audiences import write_audience_features
from clickloom.plans.calibration import calibrate_model
from clickloom.plans.deliveries import ClickIngestionStore, UserSequenceTable
from clickloom.plans.end_to_end import EndToEnd
from clickloom.plans.exploration import explore_cohort
from clickloom.plans.layouts import BucketedLog, BucketedDomainTables
from clickloom.plans.model_inputs import DENSE_MODEL_TYPE
from clickloom.plans.reach import REACH_COLUMNS, ReachStore
from clickloom.queries import (
    ensembles,
    evaluation,
    exchange,
    exploration,
    prediction,
    preparation,
    representations,
    streams,
)
from clickloom.session import build_session
from clickloom.sources import files
from clickloom.sources.click_files import read_click_lines
from clickloom.sources.feature_files import FIRST_VERSION
from clickloom.sources.tables import read_ads, read_clicks
from clickloom.sources.workspace import store, tidy_workspace
from clickloom.streaming.catalogue import STREAMED_TABLES, open_job

Settings = TypeVar("Settings")
Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

QUERY_MODULES = (
    exploration,
    preparation,
    exchange,
    representations,
    prediction,
    evaluation,
    ensembles,
    streams,
)

OPTIONS = {
    "input": {"required": True, "help": "folder to read from"},
    "output": {"required": True, "help": "folder to write to"},
    "cohort": {"required": True, "choices": COHORTS},
    "target": {"required": True, "choices": TARGETS},
    "domain": {"default": DOMAINS[0], "choices": DOMAINS},
    "domains": {"nargs": "+", "choices": DOMAINS},
    "compression": {
        "choices": ["gzip", "bzip2"],
        "help": "compress the text that is written",
    },
    "length": {"type": int, "default": SEQUENCE_LENGTH},
    "model-type": {"required": True, "choices": [DENSE_MODEL_TYPE, *MODEL_TYPES]},
    "model-version": {"required": True},
    "data-version": {"default": FIRST_VERSION},
    "model": {"required": True, "help": "folder of a saved model"},
    "labels": {"help": "folder with the user labels, if not the input folder"},
    "vectors": {"help": "folder with the item vectors, if not the input folder"},
    "width": {
        "type": int,
        "help": "width of the item vectors; for stored ones, needed only if there are several",
    },
    "widths": {"required": True, "type": int, "nargs": "+"},
    "word-maps": {
        "required": True,
        "help": "folder with a word map per domain, or with learned vectors",
    },
    "cohorts": {
        "nargs": "+",
        "choices": COHORTS,
        "default": COHORTS,
        "help": "the cohorts to read",
    },
    "folds": {"type": int, "default": 5},
    "candidates": {
        "help": "JSON file that gives each candidate's learner, settings and grid"
    },
    "out-of-fold": {
        "action": "store_true",
        "help": "the gender export also gives the train users' gender",
    },
    "gender-export": {
        "help": "model, relative to the input folder, whose export gives the test users' gender"
    },
    "copies": {
        "type": int,
        "default": 0,
        "help": "further lines per long training sequence, each less one click",
    },
    "shards": {
        "type": int,
        "help": "copies of the network that learn side by side; else spark.clickloom.shards",
    },
    "calibrated": {"action": "store_true", "help": "apply the model's calibration"},
    "unshared": {
        "action": "store_true",
        "help": "keep the clicks whose value only their own cohort lists instead",
    },
    "buckets": {
        "type": int,
        "help": "number of buckets, if not that of the shuffle partitions",
    },
    "ads-only": {
        "action": "store_true",
        "help": "replace the ads of an existing layout and keep its clicks",
    },
    "deliveries": {
        "help": "folder with delivered click files, to add in place of the input folder's click log"
    },
    "days": {"required": True, "type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "columns": {"nargs": "+", "choices": REACH_COLUMNS, "default": REACH_COLUMNS},
    "from-samples": {
        "action": "store_true",
        "help": "the input folder holds written sample files",
    },
    "hidden": {"type": int, "nargs": "+", "help": "widths of the hidden layers"},
    "class-factors": {
        "type": float,
        "nargs": "+",
        "help": "how often each class is drawn, from class 1",
    },
    "members": {
        "required": True,
        "nargs": "+",
        "help": "model names, in the order that breaks ties",
    },
    "age-model": {"required": True},
    "gender-model": {"required": True},
    "tag": {"required": True, "help": "name of the submission"},
    "history": {"help": "folder with the click log that a new table starts from"},
    "job": {"required": True, "choices": STREAMED_TABLES},
    "inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "name": {"required": True, "help": "a function of clickloom.queries"},
    "save": {
        "help": "folder to write the result to as Parquet, instead of showing its first rows"
    },
}

_commands: list[tuple[Command, list[str], tuple[type, ...]]] = []


def command(options: str, *config_classes: type) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the named ``OPTIONS``, plus one option per config class field."""

    def register(function: Command) -> Command:
        _commands.append((function, options.split(), config_classes))
        return function

    return register


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``clickloom.queries`` that take only ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _apply_overrides(defaults: Settings, args: Arguments) -> Settings:
    overrides = {field.name: getattr(args, field.name) for field in fields(defaults)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


@command("input output cohort")
def explore(spark: SparkSession, args: Arguments) -> None:
    """Profile a cohort's raw tables and write the statistics as one long-format table."""
    explore_cohort(spark, args.input, args.output, args.cohort)


@command("input output domain unshared")
def shared_clicks(spark: SparkSession, args: Arguments) -> None:
    """Filter clicks to those whose domain value appears in the ads of both cohorts."""
    clicks = read_clicks(spark, args.input)
    ads = read_ads(spark, args.input)
    store(
        filter_clicks_by_overlap(clicks, ads, args.domain, shared=not args.unshared),
        args.output,
        ["cohort"],
    )


@command("input output deliveries")
def summarise_days(spark: SparkSession, args: Arguments) -> None:
    """Add a click log, or delivered click files, to a store of daily summaries."""
    reach_store = ReachStore(spark, args.output)
    ads = read_ads(spark, args.input)
    if args.deliveries:
        reach_store.add_delivery(read_click_lines(spark, args.deliveries), ads)
    else:
        reach_store.add(read_clicks(spark, args.input), ads)


@command("input days columns")
def reach(spark: SparkSession, args: Arguments) -> None:
    """Count distinct users and ad values over a range of days, using the stored daily summaries."""
    ReachStore(spark, args.input).between(*args.days, args.columns).show()


@command("input output buckets ads-only")
def bucket_log(spark: SparkSession, args: Arguments) -> None:
    """Write clicks and ads as co-bucketed tables, so that they join without a shuffle."""
    click_log = BucketedLog(spark, args.output)
    ads = read_ads(spark, args.input)
    if args.ads_only:
        click_log.replace_ads(ads)
    else:
        click_log.write(read_clicks(spark, args.input), ads, args.buckets)


@command("input output domains length")
def bucket_domains(spark: SparkSession, args: Arguments) -> None:
    """Read a bucketed click log and write each domain's encoded sequences, co-bucketed by user."""
    BucketedDomainTables(spark, args.output).write(
        BucketedLog(spark, args.input), args.domains or MODEL_DOMAINS, args.length
    )


@command("input output cohort compression", Caps)
def clean(spark: SparkSession, args: Arguments) -> None:
    """Build the cleaned click log from a cohort's raw clicks and ads."""
    caps = _apply_overrides(Caps(), args)
    cleaning.clean_cohort(
        spark, args.input, args.output, args.cohort, caps, compression=args.compression
    )


@command("input cohort domains compression")
def build_sequences(spark: SparkSession, args: Arguments) -> None:
    """Write sequence and corpus files alongside a cohort's cleaned click log."""
    sequences.write_sequence_files(
        spark, args.input, args.cohort, args.domains or DOMAINS, args.compression
    )


@command("input output domain", SkipGram)
def learn_vectors(spark: SparkSession, args: Arguments) -> None:
    """Train a domain's item embeddings on a corpus directory."""
    embeddings.train_item_vectors(
        spark, args.input, args.output, args.domain, _apply_overrides(SkipGram(), args)
    )


@command("input output")
def import_vectors(spark: SparkSession, args: Arguments) -> None:
    """Validate a directory of embedding text files and import the valid ones."""
    entries = embeddings.import_vector_files(spark, args.input, args.output)
    entries.groupBy("accepted", "file_name").count().orderBy(
        "accepted", "file_name"
    ).show(truncate=False)


@command("input output domains width", NeighbourSearch)
def nearest_items(spark: SparkSession, args: Arguments) -> None:
    """Find each item's nearest neighbours by embedding similarity."""
    vectors = embeddings.read_item_vectors(
        spark, args.input, args.domains or DOMAINS[:1], args.width
    )
    store(
        similar_items(
            filter_valid_vectors(*vectors), _apply_overrides(NeighbourSearch(), args)
        ),
        args.output,
        ["domain"],
    )


@command("input output domains folds data-version labels")
def audience_features(spark: SparkSession, args: Arguments) -> None:
    """Write the age and gender distribution of other users who clicked the same ads as a dense feature dataset."""
    domains = args.domains or MODEL_DOMAINS
    write_audience_features(
        spark,
        args.input,
        args.output,
        domains,
        args.folds,
        args.data_version,
        args.labels,
    )


@command("input output domain data-version vectors width")
def pool_users(spark: SparkSession, args: Arguments) -> None:
    """Mean-pool each user's item embeddings and write them as the dense feature dataset."""
    embeddings.write_user_vectors(
        spark,
        args.input,
        args.output,
        args.domain,
        args.data_version,
        args.vectors,
        args.width,
    )


@command("input output widths domain target labels")
def compare_widths(spark: SparkSession, args: Arguments) -> None:
    """Train embeddings, pool them and train the dense network for several embedding dimensions."""
    widths.compare_widths(
        spark,
        args.input,
        args.output,
        args.widths,
        args.domain,
        TARGETS[args.target],
        args.labels,
    )


@command(
    "input output target model-type data-version domains length labels vectors width gender-export copies"
)
def sequence_dataset(spark: SparkSession, args: Arguments) -> None:
    """Write encoded, padded and labelled sequence samples."""
    datasets.write_sequence_dataset(
        spark,
        args.input,
        args.output,
        TARGETS[args.target],
        args.model_type,
        args.data_version,
        domains=args.domains,
        length=args.length,
        gender_model=args.gender_export,
        labels_dir=args.labels,
        vectors_dir=args.vectors,
        width=args.width,
        copies=args.copies,
    )


@command(
    "input word-maps output cohort target model-type data-version domains length labels width"
)
def samples_from_files(spark: SparkSession, args: Arguments) -> None:
    """Write one cohort's sequence samples from its sequence files and stored word maps."""
    dirs = (args.input, args.word_maps, args.output)
    layout_args = (args.model_type, args.data_version, args.domains, args.length)
    datasets.write_samples_from_files(
        spark,
        *dirs,
        args.cohort,
        TARGETS[args.target],
        *layout_args,
        labels_dir=args.labels,
        width=args.width,
    )


@command("input output target cohort data-version labels")
def dense_dataset(spark: SparkSession, args: Arguments) -> None:
    """Write a cohort's dense features as labelled samples."""
    datasets.write_dense_dataset(
        spark,
        args.input,
        args.output,
        TARGETS[args.target],
        args.cohort,
        args.data_version,
        labels_dir=args.labels,
    )


@command(
    "input output target model-version data-version labels class-factors", BoostedTrees
)
def train_trees(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and export boosted trees on dense features."""
    model_id = ModelId("trees", TARGETS[args.target], args.model_version)
    learner = _apply_overrides(BoostedTrees(), args)
    class_factors = dict(enumerate(args.class_factors or [], 1))
    classic.train_classifier(
        spark,
        args.input,
        args.output,
        model_id,
        learner,
        class_factors,
        args.data_version,
        args.labels,
    )


@command("input output target model-version candidates folds data-version labels")
def tune(spark: SparkSession, args: Arguments) -> None:
    """Select the best classifier on dense features by cross-validation, then refit, evaluate and export it."""
    model_id = ModelId("tuned", TARGETS[args.target], args.model_version)
    candidates = tuning.DEFAULT_CANDIDATES
    if args.candidates:
        candidates = parse_candidates(files.read_json(spark, args.candidates))
    job_args = (spark, args.input, args.output, model_id, candidates)
    tuning.tune_classifier(*job_args, args.folds, args.data_version, args.labels)


@command("input output target model-version folds data-version labels")
def cross_validate(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate a linear model and export an out-of-fold prediction for every user."""
    model_id = ModelId("folds", TARGETS[args.target], args.model_version)
    classic.predict_out_of_fold(
        spark,
        args.input,
        args.output,
        model_id,
        args.folds,
        data_version=args.data_version,
        labels_dir=args.labels,
    )


@command(
    "input output target model-type model-version data-version from-samples cohorts domains labels vectors width "
    "gender-export out-of-fold",
    Training,
    neural.Shape,
)
def train_network(spark: SparkSession, args: Arguments) -> None:
    """Train or resume a dense, recurrent or attention network."""
    model_id = ModelId(args.model_type, TARGETS[args.target], args.model_version)
    training_config = _apply_overrides(neural.usual_training(model_id.kind), args)
    shape = _apply_overrides(neural.Shape(), args)
    job_args = (spark, args.input, args.output, model_id, training_config, shape)
    if args.from_samples:
        dataset_dir = datasets.dataset_folder(
            args.input, model_id.kind, args.data_version, model_id.target
        )
        dataset = datasets.read_dataset(
            spark, dataset_dir, model_id.target, args.vectors or args.input, args.width
        )
        if args.domains and tuple(args.domains) != dataset.layout.domains:
            raise SystemExit(
                f"the samples hold the domains {' '.join(dataset.layout.domains)}"
            )
        neural.train_on_samples(dataset, args.output, model_id, training_config, shape)
    elif model_id.kind in MODEL_TYPES:
        source_kwargs = {
            "cohorts": args.cohorts,
            "labels_dir": args.labels,
            "vectors_dir": args.vectors,
            "width": args.width,
        }
        gender_kwargs = {
            "gender_model": args.gender_export,
            "out_of_fold": args.out_of_fold,
        }
        neural.train_sequence_network(
            *job_args, domains=args.domains, **source_kwargs, **gender_kwargs
        )
    else:
        neural.train_dense_network(
            *job_args, data_version=args.data_version, labels_dir=args.labels
        )


@command("model target folds")
def calibrate(spark: SparkSession, args: Arguments) -> None:
    """Calibrate a trained model's probabilities on its held-out users, and show the cross-entropy per fold."""
    bins = calibrate_model(spark, args.model, TARGETS[args.target], args.folds)
    bins.select("fold", "loss_before", "loss_after").distinct().orderBy("fold").show(
        args.folds
    )


@command("input model data-version labels calibrated")
def score(spark: SparkSession, args: Arguments) -> None:
    """Score dense features with a saved tree or linear model."""
    classic.score_with_saved_model(
        spark, args.input, args.model, args.data_version, args.labels, args.calibrated
    )


@command("input output model cohort data-version gender-export")
def score_network(spark: SparkSession, args: Arguments) -> None:
    """Score one cohort with a saved network. Labels are not required."""
    neural.score_with_saved_network(
        spark,
        args.model,
        args.input,
        args.output,
        args.cohort,
        args.data_version,
        args.gender_export,
    )


@command("input output target model-version members")
def fuse(spark: SparkSession, args: Arguments) -> None:
    """Ensemble exported predictions by majority vote."""
    submission.fuse_exports(
        spark,
        [args.input],
        args.output,
        TARGETS[args.target],
        args.model_version,
        args.members,
    )


@command("input output age-model gender-model tag")
def submit(spark: SparkSession, args: Arguments) -> None:
    """Validate the exported age and gender predictions and write the submission."""
    result = submission.submit(
        spark, [args.input], args.output, args.age_model, args.gender_model, args.tag
    )
    if not result.published:
        raise SystemExit("not published: an export has labels outside its classes")


@command("input output tag")
def end_to_end(spark: SparkSession, args: Arguments) -> None:
    """Run or resume the full pipeline, from raw logs to the submission."""
    EndToEnd(spark, args.input, args.output, args.tag).run()


@command("input output")
def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest newly delivered click files and quarantine invalid lines."""
    print(
        ClickIngestionStore(spark, args.output).load(
            read_click_lines(spark, args.input)
        ),
        "new files loaded",
    )


@command("input output history")
def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert newly delivered click files into the per-user table."""
    table = UserSequenceTable(spark, args.output)
    if args.history:
        table.initialise(read_clicks(spark, args.history))
    print(table.merge(read_click_lines(spark, args.input)), "new files merged")


@command("job inbox input output every")
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the new files in its inbox. The input directory holds the static tables."""
    job = open_job(spark, args.job, args.inbox, args.input, args.output)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


@command("name input save")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the predefined queries."""
    queries_by_name = discover_queries()
    if args.name not in queries_by_name:
        raise SystemExit(
            f"unknown query {args.name}; choose from {', '.join(sorted(queries_by_name))}"
        )
    result = queries_by_name[args.name](spark, args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clickloom", description="Click-sequence analytics and audience prediction."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function, options, config_classes in _commands:
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=function.__doc__
        )
        subparser.set_defaults(command=function)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        for field in [
            field for config_class in config_classes for field in fields(config_class)
        ]:
            option = field.name.replace("_", "-")
            subparser.add_argument(
                f"--{option}", **OPTIONS.get(option, {"type": type(field.default)})
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    spark = build_session()
    with tidy_workspace(spark):
        args.command(spark, args)
