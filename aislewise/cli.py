"""Product recommendations from a shop's tracking logs. Every job is safe to rerun after an interruption."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.events import EVENT_NAMES, VIEW
from aislewise.operators.factorization import FactorModel
from aislewise.operators.interactions import distinct_interactions
from aislewise.plans import loading, refitting, retraining, serving
from aislewise.plans.rebuilds import ReleaseVersions
from aislewise.queries.catalog import all_queries, supports_output_folder
from aislewise.runtime.scratch import materialize
from aislewise.runtime.session import build_session
from aislewise.settings import DEFAULTS, FactorSettings, RetrainSettings
from aislewise.sources.inbox import Inbox
from aislewise.sources.models import ReleaseStore
from aislewise.sources.shop import SCHEMAS
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.interactions import (
    InteractionFeed,
    LiveRecommendations,
    LiveSimilarProducts,
    LiveUserCounts,
    ViewStreamConsumer,
)
from aislewise.streaming.loading import (
    start_deduplication,
    start_log_ingest,
    start_view_upserts,
)
from aislewise.streaming.serving import (
    AnswerLog,
    start_rebuilds,
    start_similar_answers,
    start_versioned_reco_answers,
)

_PATHS = {
    "logs": "folder of waiting tracking-log files",
    "loads": "folder of bulk load files with row_key,u_id,p_id,c_id lines",
    "tables": "folder of the keyed view and cart tables",
    "archive": "folder, on the same file system, that consumed files are moved to",
    "output": "folder of the results",
    "data": "folder of the shop's recorded Parquet tables",
    "reco-requests": "Parquet files of recommendation calls",
    "similar-requests": "Parquet files of similar-product calls",
    "rebuild-requests": "Parquet files of rebuild calls",
    "user-vectors": "Parquet files of the stored model's (user_id, features)",
    "product-vectors": "Parquet files of the stored model's (product, features)",
}

_SETTINGS = {
    "n_recommendations": "products recommended to each user",
    "max_sims": "similar products kept per product",
    "pair_support": "a pair's users must exceed this share of all interactions",
    "itemset_support": "a set's users must reach this share of all users",
    "min_confidence": "lowest confidence of a rule",
}

_FACTOR_SETTINGS = {
    "n_factors": "length of the model's vectors",
    "n_iterations": "training iterations",
    "regularization": "penalty on long vectors",
    "seed": "seed of the random start",
}

_LOAD_MODES = {
    "upsert": loading.upsert_load_lines,
    "reload": loading.reload_from_lines,
    "merge-cells": loading.merge_load_cells,
}


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load pending log files into the view and cart tables, and archive them."""
    loading.load_and_archive(
        Inbox(spark, args.logs), Warehouse(spark, args.tables), args.archive
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load bulk load files into one event table."""
    _LOAD_MODES[args.mode](
        _require_files(spark, args.loads),
        Warehouse(spark, args.tables),
        args.event_type,
    )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Write recommendations, similar pairs, itemsets and rules from the view table."""
    retraining.retrain(_resolve_views(spark, args), args.output, args.settings)


def _run_model_refresh(spark: SparkSession, args: Namespace) -> None:
    """Fold new users into a stored model, then refit it; save both versions, each with its recommendations."""
    model = FactorModel(
        *(
            _read(spark, name, getattr(args, name))
            for name in ("user_vectors", "product_vectors")
        )
    )
    interactions = materialize(distinct_interactions(_resolve_views(spark, args)))
    refitting.refresh_model(interactions, model, args.output, args.settings)


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Load pending log files, retrain, and archive the files."""
    retraining.nightly(
        spark, args.logs, args.tables, args.output, args.archive, args.settings
    )


def _reload_and_retrain(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the view table from bulk load files, and retrain."""
    _require_files(spark, args.loads)
    retraining.reload_and_retrain(
        spark, args.loads, args.tables, args.output, args.settings
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Serve logged requests from the latest release in the output folder."""
    requests = (
        _read(spark, name, getattr(args, name))
        for name in ("reco_requests", "similar_requests")
    )
    serving.serve(*requests, args.output, args.positional)


def _reload_and_serve(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the view table, retrain according to the latest rebuild request, and serve the logged requests."""
    _require_files(spark, args.loads)
    names = "rebuild_requests", "reco_requests", "similar_requests"
    requests = (_read(spark, name, getattr(args, name)) for name in names)
    serving.reload_and_serve(
        spark, args.loads, args.tables, args.output, *requests, args.settings
    )


def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load log files into the view and cart tables as they arrive."""
    inbox = Inbox(spark, args.logs)
    warehouse = Warehouse(spark, args.tables)
    start_log_ingest(
        inbox, warehouse, f"{args.tables}/log-progress", args.archive, args.interval
    ).awaitTermination()


def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Upsert bulk load files into the view table as they arrive."""
    inbox = Inbox(spark, args.loads)
    warehouse = Warehouse(spark, args.tables)
    start_view_upserts(
        inbox, warehouse, f"{args.tables}/load-progress", args.archive, args.interval
    ).awaitTermination()


def _stream_dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate log events, keeping state for the last two days."""
    start_deduplication(
        Inbox(spark, args.logs), f"{args.output}/distinct", interval=args.interval
    ).awaitTermination()


def _stream_interactions(spark: SparkSession, args: Namespace) -> None:
    """Emit each user-product pair on its first occurrence in the log."""
    _run_stream(InteractionFeed(spark, f"{args.output}/live-interactions"), args)


def _stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each user's count of viewed products."""
    _run_stream(LiveUserCounts(spark, f"{args.output}/live-counts"), args)


def _stream_similar(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update pair counts and similar products."""
    _run_stream(
        LiveSimilarProducts(
            spark, f"{args.output}/live-similar", args.pair_support, args.max_sims
        ),
        args,
    )


def _stream_recommendations(spark: SparkSession, args: Namespace) -> None:
    """Refresh active users' recommendations using the product vectors of the latest release in the output folder."""
    folder = f"{args.output}/live-recommendations"
    products = ReleaseStore(spark, args.output).load().products
    _run_stream(
        LiveRecommendations(spark, folder, products, args.n_recommendations), args
    )


def _stream_rebuilds(spark: SparkSession, args: Namespace) -> None:
    """Retrain, publish a release and write the result files for each rebuild request as it arrives."""
    releases = ReleaseVersions(spark, args.output, args.settings)
    views = Warehouse(spark, args.tables).events(VIEW)
    start_rebuilds(
        args.rebuild_requests, releases, views, f"{args.output}/training", args.interval
    ).awaitTermination()


def _stream_reco_answers(spark: SparkSession, args: Namespace) -> None:
    """Serve recommendation requests as they arrive, from the releases that rebuilds publish to the output folder."""
    releases = ReleaseVersions(spark, args.output)
    log = AnswerLog(spark, f"{args.output}/reco-calls")
    start_versioned_reco_answers(
        args.reco_requests, releases, log, args.interval
    ).awaitTermination()


def _stream_similar_answers(spark: SparkSession, args: Namespace) -> None:
    """Serve each incoming similar-product request once the matching rebuild's release is in the output folder."""
    releases = ReleaseVersions(spark, args.output)
    log = AnswerLog(spark, f"{args.output}/similar-calls")
    start_similar_answers(
        args.similar_requests, args.rebuild_requests, releases, log, args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of recorded tables."""
    result = all_queries()[args.name](
        spark, args.data, **({"output": args.keep} if args.keep else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _require_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of the pending files. Raise if there are no files, since a reload would wipe its table."""
    pending = Inbox(spark, folder).waiting()
    if not pending.files:
        raise FileNotFoundError(f"no files are waiting in {folder}")
    return pending.lines


def _resolve_views(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        _read(spark, "product_views", args.views)
        if args.views
        else _read_stored_views(spark, args.tables)
    )


def _read_stored_views(spark: SparkSession, warehouse_path: str) -> DataFrame:
    table = Warehouse(spark, warehouse_path).events(VIEW)
    if not table.exists():
        raise FileNotFoundError(f"no views have been loaded into {warehouse_path}")
    return table.read()


def _run_stream(consumer: ViewStreamConsumer, args: Namespace) -> None:
    inbox = Inbox(consumer.spark, args.logs)
    stored_views = _read_stored_views(consumer.spark, args.tables)
    consumer.start(inbox, stored_views, args.interval).awaitTermination()


def _add_settings(command: ArgumentParser, *names: str) -> ArgumentParser:
    defaults = vars(DEFAULTS) | vars(DEFAULTS.factors)
    help_texts = _SETTINGS | _FACTOR_SETTINGS
    for name in names:
        flag = f"--{name.replace('_', '-')}"
        default = defaults[name]
        command.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"{help_texts[name]} (default: {default})",
        )
    return command


def _settings(args: Namespace) -> RetrainSettings:
    """Build validated settings from the arguments, using defaults for those the command does not expose."""

    def get_overrides(*names: str) -> dict:
        return {name: getattr(args, name) for name in names if name in args}

    return RetrainSettings(
        FactorSettings(**get_overrides(*_FACTOR_SETTINGS)),
        **get_overrides(*_SETTINGS, "positional", "database"),
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="aislewise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATHS[path]
            )
        return command

    add("ingest", _ingest, "logs", "tables", "archive")
    load = add("load", _load, "loads", "tables")
    load.add_argument(
        "--mode",
        choices=_LOAD_MODES,
        default="upsert",
        help="what happens to the stored rows",
    )
    load.add_argument(
        "--event-type", choices=EVENT_NAMES, default=VIEW, help="the table to load"
    )

    retrain = add("retrain", _retrain, "output")
    refresh = add(
        "refresh-model", _run_model_refresh, "user-vectors", "product-vectors", "output"
    )
    for command in (
        retrain,
        _add_settings(refresh, "n_recommendations", "n_factors", "n_iterations"),
    ):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", metavar="PATH", help=_PATHS["tables"])
        source.add_argument(
            "--views", metavar="PATH", help="a view table held as plain Parquet"
        )
    request_paths = "reco-requests", "similar-requests"
    training_commands = [
        retrain,
        add("nightly", _run_nightly, "logs", "tables", "output", "archive"),
        add("reload-and-retrain", _reload_and_retrain, "loads", "tables", "output"),
        add(
            "reload-and-serve",
            _reload_and_serve,
            "loads",
            "tables",
            "output",
            "rebuild-requests",
            *request_paths,
        ),
    ]
    for command in training_commands:
        _add_settings(command, *_SETTINGS, *_FACTOR_SETTINGS)
        command.add_argument(
            "--database",
            help="catalog database in which to register the published tables",
        )
    for command in (*training_commands, add("serve", _serve, "output", *request_paths)):
        command.add_argument(
            "--positional",
            action="store_true",
            help="skip as many top products as a user has seen, seen or not",
        )

    stream_paths = ("logs", "tables", "output")
    rebuild_paths = ("rebuild-requests", "tables", "output")
    for command in (
        add("stream-ingest", _stream_ingest, "logs", "tables", "archive"),
        add("stream-load", _stream_load, "loads", "tables", "archive"),
        add("stream-dedupe", _stream_dedupe, "logs", "output"),
        add("stream-interactions", _stream_interactions, *stream_paths),
        add("stream-counts", _stream_counts, *stream_paths),
        _add_settings(
            add("stream-similar", _stream_similar, *stream_paths),
            "pair_support",
            "max_sims",
        ),
        _add_settings(
            add("stream-recommendations", _stream_recommendations, *stream_paths),
            "n_recommendations",
        ),
        _add_settings(
            add("stream-rebuilds", _stream_rebuilds, *rebuild_paths), *_FACTOR_SETTINGS
        ),
        add("stream-reco-answers", _stream_reco_answers, "reco-requests", "output"),
        add(
            "stream-similar-answers",
            _stream_similar_answers,
            "similar-requests",
            "rebuild-requests",
            "output",
        ),
    ):
        command.add_argument(
            "--interval",
            help="keep running, e.g. every '5 minutes'; else stop once caught up",
        )

    queries = all_queries()
    query = add("query", _query, "data")
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--output",
        metavar="PATH",
        help="new folder for the result as Parquet; else rows are shown",
    )
    query.add_argument(
        "--keep",
        metavar="PATH",
        help="lasting folder for the files and models that the query writes",
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Arguments are validated before Spark is started."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.settings = _settings(args)
    except ValueError as error:
        parser.error(str(error))
    if getattr(args, "keep", None) and not supports_output_folder(
        all_queries()[args.name]
    ):
        parser.error(f"{args.name} writes nothing to keep")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    args.run(build_session(), args)
