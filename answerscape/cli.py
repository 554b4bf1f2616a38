"""Cluster question-and-answer posts by language and best answer score, on Spark."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from answerscape import schemas
from answerscape.errors import DataQualityError
from answerscape.model import Model
from answerscape.operators.minibatch import BATCH_FRACTION
from answerscape.plans.analysis import AnalysisPipeline
from answerscape.plans.export import export_dump
from answerscape.plans.ingest import ingest_dump, prepare_points, validate_dump
from answerscape.plans.models import label_dump
from answerscape.queries.catalog import get_all_queries
from answerscape.queries.variants import minibatch_kmeans
from answerscape.session import build_session
from answerscape.settings import ELBOW_RULES, AnalysisSettings, FitSettings
from answerscape.sources.dump import stream_lines
from answerscape.sources.model_store import ModelStore
from answerscape.sources.outputs import write_table
from answerscape.sources.tables import Tables, stream_table
from answerscape.streaming.activity import LanguageActivity, QuestionAnswers
from answerscape.streaming.clusters import ClusterReport, MonthlyKMeans
from answerscape.streaming.job import StreamJob
from answerscape.streaming.posts import HighScores, IngestPostings, MergePostings

_DEFAULTS = AnalysisSettings()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for a data quality failure and 2 for bad arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "spread" in args:
        try:
            args.settings = _settings(args)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(build_session(args.master, dict(args.conf)), args)
    except DataQualityError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Write the default clustering, the sweep over k and the report at the best k."""
    _build_analysis(spark, args).full().drop("start_ys").orderBy("section", "k").show(
        len(args.ks) + 2
    )


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Run one clustering and write its report."""
    _build_analysis(spark, args).cluster()


def _sweep(spark: SparkSession, args: Namespace) -> None:
    """Write the report and the squared error for each k."""
    _build_analysis(spark, args).sweep()


def _best_k(spark: SparkSession, args: Namespace) -> None:
    """Choose k by the elbow rule and write the report for that k."""
    _build_analysis(spark, args).best_k()


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Run one clustering from stored initial centres and write its report."""
    initial_model = Tables(spark, args.tables).start_model(
        args.start, args.settings.fit
    )
    _build_analysis(spark, args).replay(initial_model)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a clustering model."""
    _build_analysis(spark, args).train(ModelStore(spark, args.model))


def _label(spark: SparkSession, args: Namespace) -> None:
    """Label the questions of a dump with a saved model."""
    label_dump(
        spark, args.dump, args.output, ModelStore(spark, args.model), args.strict
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate each file of a dump and report the location and cause of invalid lines."""
    files_df = validate_dump(spark, args.dump, args.output)
    rejected_df = files_df.filter("NOT accepted")
    rejected_df.orderBy("file_name").show(truncate=False)
    if args.strict and (rejected_count := rejected_df.count()):
        raise DataQualityError(
            f"{rejected_count} of {files_df.count()} files have bad lines"
        )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Store a dump as typed posts, with malformed lines in quarantine."""
    ingest_dump(spark, args.dump, args.output, args.strict)


def _points(spark: SparkSession, args: Namespace) -> None:
    """Write one point per answered question in a configured language."""
    prepare_points(spark, args.dump, args.output, args.settings)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export typed posts as a dump that passes strict validation, quarantining invalid rows."""
    export_dump(
        spark.read.schema(schemas.POSTINGS_SCHEMA).parquet(args.postings), args.output
    )


def _minibatch(spark: SparkSession, args: Namespace) -> None:
    """Run mini-batch k-means on a random sample of threads, from the stored default centres."""
    write_table(
        minibatch_kmeans(spark, args.tables, args.share), args.output, "centres"
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    result_df = get_all_queries()[args.name](spark, args.tables)
    (
        write_table(result_df, args.output, args.name) if args.output else result_df
    ).show()


def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest text files as they arrive."""
    _run(IngestPostings(spark, args.folder), stream_lines(spark, args.source), args)


def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Update each question's best answer score as Parquet files of posts arrive."""
    _run(
        HighScores(spark, args.folder),
        stream_table(spark, args.source, schemas.POSTINGS_SCHEMA),
        args,
    )


def _stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a change feed into the current state of each post."""
    _run_on_feed(MergePostings(spark, args.folder), args)


def _stream_matches(spark: SparkSession, args: Namespace) -> None:
    """Join new questions in a change feed to the answers posted in their first week."""
    _run_on_feed(QuestionAnswers(spark, args.folder), args)


def _stream_activity(spark: SparkSession, args: Namespace) -> None:
    """Count the asked, edited and deleted questions in a change feed per language and day."""
    _run_on_feed(LanguageActivity(spark, args.folder, args.languages), args)


def _stream_report(spark: SparkSession, args: Namespace) -> None:
    """Update a saved model's cluster report as a change feed modifies stored posts."""
    postings_df = spark.read.schema(schemas.POSTINGS_SCHEMA).parquet(args.postings)
    _run_on_feed(
        ClusterReport(spark, args.folder, postings_df, *_load_saved_model(spark, args)),
        args,
    )


def _stream_kmeans(spark: SparkSession, args: Namespace) -> None:
    """Update a saved model's centres with one k-means step per month of a change feed."""
    _run_on_feed(
        MonthlyKMeans(spark, args.folder, *_load_saved_model(spark, args)), args
    )


def _build_analysis(spark: SparkSession, args: Namespace) -> AnalysisPipeline:
    return AnalysisPipeline(spark, args.dump, args.output, args.settings)


def _load_saved_model(
    spark: SparkSession, args: Namespace
) -> tuple[Sequence[str], Model]:
    saved = ModelStore(spark, args.model).load()
    return saved.languages, saved.only_model()


def _run_on_feed(job: StreamJob, args: Namespace) -> None:
    _run(
        job, stream_table(job.spark, args.source, schemas.POSTING_CHANGES_SCHEMA), args
    )


def _run(job: StreamJob, source_df: DataFrame, args: Namespace) -> None:
    if args.every:
        job.start(source_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(source_df)


def _settings(args: Namespace) -> AnalysisSettings:
    return AnalysisSettings(
        languages=tuple(args.languages),
        per_language=args.k,
        ks=tuple(args.ks),
        fit=FitSettings(args.spread, args.eta, args.max_iter, args.medians),
        seed=args.seed,
        elbow_rule=args.elbow_rule,
        strict=args.strict,
        expected_points=args.expected_points,
        skip_empty_languages=args.skip_empty_languages,
    )


def _build_parser() -> ArgumentParser:
    analysis_args = (_add_dump_args, _add_language_args, _add_settings_args)
    commands: dict[str, tuple[Callable, ...]] = {
        "analyse": (_analyse, *analysis_args),
        "cluster": (_cluster, *analysis_args),
        "sweep": (_sweep, *analysis_args),
        "best-k": (_best_k, *analysis_args),
        "replay": (_replay, *analysis_args, _add_initial_centres_args),
        "train": (_train, *analysis_args, _add_model_args),
        "label": (_label, _add_dump_args, _add_model_args),
        "validate": (_validate, _add_dump_args),
        "ingest": (_ingest, _add_dump_args),
        "points": (_points, *analysis_args),
        "export": (_export, _add_export_args),
        "minibatch": (_minibatch, _add_minibatch_args),
        "query": (_query, _add_query_args),
        "stream-ingest": (_stream_ingest, _add_stream_args),
        "stream-scores": (_stream_scores, _add_stream_args),
        "stream-merge": (_stream_merge, _add_stream_args),
        "stream-matches": (_stream_matches, _add_stream_args),
        "stream-activity": (_stream_activity, _add_stream_args, _add_language_args),
        "stream-report": (
            _stream_report,
            _add_stream_args,
            _add_model_args,
            _add_postings_args,
        ),
        "stream-kmeans": (_stream_kmeans, _add_stream_args, _add_model_args),
    }
    parser = ArgumentParser(prog="answerscape", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, *argument_groups) in commands.items():
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_arguments in (*argument_groups, _add_session_args):
            add_arguments(subparser.add_argument)
    return parser


def _add_dump_args(add: Callable) -> None:
    add("dump", help="folder of headerless UTF-8 text files with one post per line")
    add(
        "output",
        help="folder whose tables are written, each in place of an earlier one",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of setting it aside",
    )


def _add_language_args(add: Callable) -> None:
    add(
        "--languages",
        nargs="+",
        default=_DEFAULTS.languages,
        metavar="TAG",
        help="tags to study",
    )


def _add_settings_args(add: Callable) -> None:
    fit = _DEFAULTS.fit
    add("-k", type=int, default=_DEFAULTS.per_language, help="centres per language")
    add(
        "--ks",
        type=int,
        nargs="+",
        default=_DEFAULTS.ks,
        metavar="K",
        help="the k of the sweep",
    )
    add(
        "--spread",
        type=int,
        default=fit.spread,
        help="distance between neighbouring languages",
    )
    add(
        "--eta",
        type=float,
        default=fit.eta,
        help="stop below this total squared movement",
    )
    add("--max-iter", type=int, default=fit.max_iter, help="stop after this many steps")
    add("--medians", action="store_true", help="fit k-medians instead of k-means")
    add("--seed", type=int, default=_DEFAULTS.seed, help="seed of the starting centres")
    add(
        "--elbow-rule",
        choices=ELBOW_RULES,
        default=_DEFAULTS.elbow_rule,
        help="how k is chosen",
    )
    add(
        "--expected-points",
        type=int,
        metavar="N",
        help="fail unless there are this many points",
    )
    add(
        "--skip-empty-languages",
        action="store_true",
        help="allow languages without points",
    )


def _add_initial_centres_args(add: Callable) -> None:
    add("--tables", required=True, help="folder that holds start_centres.parquet")
    add(
        "--start",
        default="k45",
        metavar="MODEL_NAME",
        help="whose starting centres to use",
    )


def _add_model_args(add: Callable) -> None:
    add("--model", required=True, help="folder of the saved model")


def _add_postings_args(add: Callable) -> None:
    add(
        "--postings",
        required=True,
        help="Parquet table of the posts before the feed began",
    )


def _add_export_args(add: Callable) -> None:
    add("postings", help="Parquet table of typed posts")
    add("output", help="folder for the dump and its quarantine")


def _add_minibatch_args(add: Callable) -> None:
    add("tables", help="folder of the input tables")
    add("output", help="folder for the table of centres")
    add(
        "--share",
        type=float,
        default=BATCH_FRACTION,
        help="share of threads in the largest batch",
    )


def _add_query_args(add: Callable) -> None:
    add("name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s")
    add("tables", help="folder of the input tables")
    add("--output", help="folder in which to store the result under the query's name")


def _add_stream_args(add: Callable) -> None:
    add("source", help="folder in which new files land")
    add("folder", help="folder of the job's tables and progress")
    add(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "5 minutes" or so',
    )


def _add_session_args(add: Callable) -> None:
    def setting(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    add("--master", help="Spark master, unless spark-submit sets it")
    add(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="K=V",
        help="Spark setting",
    )
