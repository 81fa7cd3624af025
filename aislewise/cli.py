"""Command-line interface with one subcommand per job, each operating on a store."""

from __future__ import annotations

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from inspect import Parameter, signature

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aislewise.defaults import BATCH_INTERVAL
from aislewise.jobs import factors, loading, popularity, refresh, serving, similarity
from aislewise.operators.als import PRODUCTION, Setting
from aislewise.operators.online.scoring import Scorer
from aislewise.plans import all_plans
from aislewise.session import build_session
from aislewise.sources import collections as c
from aislewise.sources.messages import folder_stream, kafka_options, kafka_stream
from aislewise.sources.scratch import scratch_path
from aislewise.sources.store import Store
from aislewise.sources.tables import open_store, read_lines, read_numbered_lines
from aislewise.streaming import counters, ingest, online
from aislewise.streaming.runner import RunConfig

_COLLECTIONS = {
    value.name: value for value in vars(c).values() if isinstance(value, c.Collection)
}
_STREAMS = {
    "append": ingest.start_appending,
    "dedup": ingest.start_deduplicating,
    "recent-ratings": ingest.start_recent_ratings,
    "history-lookup": online.start_history_lookup,
    "popularity": counters.start_popularity,
    "trending": counters.start_trending,
    "cooccurrence": counters.start_cooccurrence,
    "hot-estimates": counters.start_hot_estimates,
}

Command = Callable[[Store, Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and output its result, or await termination if it starts a streaming query."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "plans":
        for name, plan in all_plans().items():
            defaults = "".join(
                f" [{param.name}={param.default}]"
                for param in _get_optional_parameters(plan)
            )
            print(f"{name}: {plan.__doc__.splitlines()[0]}{defaults}")
        return

    if options.command == "plan":
        plan, overrides = all_plans()[options.name], dict(options.set)
        if unknown_params := overrides.keys() - {
            param.name for param in _get_optional_parameters(plan)
        }:
            parser.error(
                f"{options.name} has no parameter {', '.join(sorted(unknown_params))}"
            )
        result = plan(build_session("aislewise plan"), options.data, **overrides)
    else:
        spark = build_session(f"aislewise {options.command}")
        store = (
            open_store(spark, options.data, options.store)
            if options.data
            else Store(spark, options.store)
        )
        store.require(*options.needs)
        result = options.run(store, options)

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result:
        print(result)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "aislewise",
        description="Product recommendations for a shop, computed with Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    output, store, files, input_path, model, source, stream = _build_parent_parsers()

    def add_command(
        name: str,
        help_text: str,
        handler: Command,
        *parents: ArgumentParser,
        needs: Sequence[c.Collection] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            parents=[store, output, *parents],
        )
        subparser.set_defaults(run=handler, needs=needs)
        return subparser

    def add_ratings_command(
        name: str, help_text: str, handler: Command, *parents: ArgumentParser
    ) -> None:
        add_command(name, help_text, handler, *parents, needs=[c.RATINGS])

    add_command("load", "load the catalogue file and the rating file", _load, files)
    add_command(
        "refresh",
        "load both files and rebuild every offline collection",
        _refresh,
        files,
    )
    add_command(
        "merge-catalogue",
        "upsert a catalogue file into the products",
        _merge_catalogue,
        input_path,
    )
    add_command(
        "merge-ratings",
        "store each user's latest verdicts, with those of a rating file",
        _merge_ratings,
        input_path,
    )
    add_command(
        "add-counts", "add a rating file to the pair counts", _add_counts, input_path
    )
    content_handler = _make_command(similarity.rebuild_content_similarities)
    add_command(
        "content-similarity",
        "rebuild the lists by tags",
        content_handler,
        needs=[c.PRODUCTS],
    )
    add_ratings_command(
        "popularity",
        "rebuild the three popularity rankings",
        _make_command(popularity.rebuild_popularity),
    )
    add_ratings_command(
        "item-similarity",
        "rebuild the lists by raters",
        _make_command(similarity.rebuild_item_similarities),
    )
    add_ratings_command(
        "count-pairs",
        "rebuild the pair counts",
        _make_command(similarity.rebuild_cooccurrence_counts),
    )
    add_ratings_command(
        "recommend",
        "fit a model and store its lists",
        _make_rebuild_command(factors.rebuild_factor_recommendations),
        model,
    )
    add_ratings_command(
        "tune",
        "compare ranks and regularisations on held-out ratings",
        _make_command(factors.tune),
    )
    add_ratings_command(
        "fit",
        "fit a model and store its vectors",
        _make_rebuild_command(factors.fit_model),
        model,
    )
    add_ratings_command(
        "refit",
        "retrain the stored model from its product vectors",
        _make_stored_model_command(factors.refit_model),
        model,
    )
    add_ratings_command(
        "fold-in",
        "add new users to the stored model",
        _make_stored_model_command(factors.add_missing_users),
        model,
    )

    add_command(
        "publish", "serve the stored model's similarities from now on", _publish, model
    )
    add_command(
        "backfill",
        "give every user the list for their latest stored rating",
        _backfill,
        source,
    )
    add_command(
        "update-lists",
        "write a Parquet table of new lists over the online lists",
        _update_lists,
        input_path,
    )
    add_command(
        "clean-lists",
        "drop rated and discontinued products from the lists",
        _make_command(serving.clean_online_lists),
    )
    online_parser = add_command(
        "online",
        "refresh users' lists as their ratings arrive",
        _start_online_scoring,
        stream,
        source,
    )
    online_parser.add_argument(
        "--recent",
        type=int,
        help="score candidates by only this many of a user's newest ratings",
    )
    go_live_parser = add_command(
        "go-live",
        "load, publish, backfill, follow the stream and clean",
        _go_live,
        files,
        stream,
        model,
    )
    go_live_parser.add_argument(
        "--model", required=True, help="Parquet table of product_id and features"
    )
    add_command(
        "monitor",
        "track the stored model's error on incoming ratings",
        _start_error_monitor,
        stream,
        model,
    )
    add_command(
        "stream", "keep ratings or counts current", _start_stream, stream
    ).add_argument("job", choices=_STREAMS)

    add_command(
        "history", "read users' ratings, oldest first", _get_user_histories
    ).add_argument("users", type=int, nargs="+")
    for name, help_text, handler in [
        ("show", "read a collection", _show),
        ("expired", "list superseded folders", _list_expired),
    ]:
        add_command(name, help_text, handler).add_argument(
            "collection", choices=_COLLECTIONS, metavar="COLLECTION"
        )

    subparsers.add_parser(
        "plans", help="list the ready-made queries and their parameters"
    )
    plan_parser = subparsers.add_parser(
        "plan", help="run a ready-made query on a data folder", parents=[output]
    )
    plan_parser.add_argument("name", choices=all_plans(), metavar="NAME")
    plan_parser.add_argument("--data", required=True, help="folder of <table>.parquet")
    plan_parser.add_argument(
        "--set",
        type=_parse_json_key_value,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a parameter",
    )
    return parser


def _build_parent_parsers() -> list[ArgumentParser]:
    parsers = output, store, files, input_path, model, source, stream = [
        ArgumentParser(add_help=False) for _ in range(7)
    ]
    output.add_argument(
        "--output",
        help="write the resulting rows to this new Parquet folder instead of printing some",
    )
    store.add_argument("--store", required=True, help="folder of the collections")
    store.add_argument(
        "--data", help="folder of <table>.parquet that unwritten collections start from"
    )
    files.add_argument(
        "--products", required=True, help="text file or folder of catalogue lines"
    )
    files.add_argument(
        "--ratings", required=True, help="text file or folder of rating lines"
    )
    input_path.add_argument("path", help="the new file or folder")
    model.add_argument(
        "--rank",
        type=int,
        help=f"length of a vector; that of the stored model, or {PRODUCTION.rank}",
    )
    model.add_argument(
        "--reg",
        type=float,
        help=f"regularisation; that of the stored model, or {PRODUCTION.reg}",
    )
    source.add_argument(
        "--similarities",
        choices=serving.SIMILARITY_SOURCES,
        help="by default the first one stored",
    )
    stream_source = stream.add_mutually_exclusive_group(required=True)
    stream_source.add_argument(
        "--folder", help="folder in which Parquet files of messages appear"
    )
    stream_source.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    stream.add_argument("--group-id", help="Kafka consumer group")
    stream.add_argument(
        "--starting-offsets",
        default="latest",
        help="on the first start: latest, earliest or JSON",
    )
    stream.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="KEY=VALUE for the Spark source",
    )
    stream.add_argument(
        "--interval", default=BATCH_INTERVAL, help="time between micro-batches"
    )
    stream.add_argument(
        "--catch-up",
        action="store_true",
        help="handle what has arrived so far, then stop",
    )
    return parsers


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_json_key_value(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    return name, json.loads(value)


def _get_optional_parameters(plan: Callable[..., DataFrame]) -> list[Parameter]:
    return [
        param
        for param in signature(plan).parameters.values()
        if param.default is not Parameter.empty
    ]


def _make_command(job: Callable[[Store], object]) -> Command:
    return lambda store, _: job(store)


def _make_rebuild_command(job: Callable[[Store, Setting], object]) -> Command:
    def run(store: Store, options: Namespace) -> object:
        reg = PRODUCTION.reg if options.reg is None else options.reg
        return job(store, Setting(options.rank or PRODUCTION.rank, reg))

    return run


def _make_stored_model_command(job: Callable[[Store, Setting], object]) -> Command:
    return lambda store, options: job(
        store, factors.stored_setting(store, options.rank, options.reg)
    )


def _load(store: Store, options: Namespace) -> DataFrame:
    return loading.load_files(store, options.products, options.ratings)


def _refresh(store: Store, options: Namespace) -> DataFrame:
    return refresh.refresh_offline(store, options.products, options.ratings)


def _merge_catalogue(store: Store, options: Namespace) -> None:
    loading.merge_catalogue(store, read_numbered_lines(store.spark, options.path))


def _merge_ratings(store: Store, options: Namespace) -> None:
    loading.merge_ratings(store, read_lines(store.spark, options.path))


def _add_counts(store: Store, options: Namespace) -> str:
    return f"counted in batch {similarity.add_rating_file(store, read_lines(store.spark, options.path))}"


def _publish(store: Store, options: Namespace) -> None:
    serving.publish_vectors(store, _load_product_vectors(store, options))


def _backfill(store: Store, options: Namespace) -> DataFrame:
    return serving.backfill_online_lists(store, options.similarities)


def _update_lists(store: Store, options: Namespace) -> None:
    serving.apply_list_updates(
        store, store.spark.read.schema(c.USER_LIST_UPDATES.schema).parquet(options.path)
    )


def _start_online_scoring(store: Store, options: Namespace) -> StreamingQuery:
    source = serving.similarity_source(store, options.similarities)
    scorer = Scorer(serving.served_similarities(store, source), recent=options.recent)
    return online.start_online_scoring(
        _read_message_stream(store, options),
        store,
        scorer,
        source,
        _get_run_config(options),
    )


def _go_live(store: Store, options: Namespace) -> None:
    model_store = Store(
        store.spark,
        scratch_path(store.spark, "model"),
        {c.PRODUCT_FACTORS: options.model},
    )
    vectors_df = _load_product_vectors(model_store, options)
    streams = [_read_message_stream(store, options)]
    online.go_live(
        store,
        options.products,
        options.ratings,
        vectors_df,
        streams,
        _get_run_config(options),
    )


def _start_error_monitor(store: Store, options: Namespace) -> StreamingQuery:
    rank = factors.stored_setting(store, options.rank).rank
    return counters.start_error_monitor(
        _read_message_stream(store, options), store, rank, _get_run_config(options)
    )


def _start_stream(store: Store, options: Namespace) -> StreamingQuery:
    return _STREAMS[options.job](
        _read_message_stream(store, options), store, run=_get_run_config(options)
    )


def _get_user_histories(store: Store, options: Namespace) -> DataFrame:
    users_df = store.spark.createDataFrame(
        [(user_id,) for user_id in options.users], "user_id bigint"
    )
    return (
        serving.user_histories(store, users_df)
        .orderBy("user_id", "page")
        .selectExpr("user_id", "inline(history)")
    )


def _show(store: Store, options: Namespace) -> DataFrame:
    collection = _COLLECTIONS[options.collection]
    store.require(collection)
    return (
        popularity.served_ranking(store, collection)
        if collection in popularity.RANKINGS
        else store.read(collection)
    )


def _list_expired(store: Store, options: Namespace) -> str:
    return "\n".join(store.expired(_COLLECTIONS[options.collection]))


def _load_product_vectors(store: Store, options: Namespace) -> DataFrame:
    return factors.load_product_vectors(
        store, factors.stored_setting(store, options.rank).rank
    )


def _read_message_stream(store: Store, options: Namespace) -> DataFrame:
    if options.folder:
        return folder_stream(store.spark, options.folder, **dict(options.option))
    kafka_config = kafka_options(
        *options.kafka, options.group_id, options.starting_offsets
    )
    return kafka_stream(store.spark, kafka_config | dict(options.option))


def _get_run_config(options: Namespace) -> RunConfig:
    return RunConfig(interval=None if options.catch_up else options.interval)
