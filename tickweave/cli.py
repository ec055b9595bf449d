"""Run the jobs that take exchange market data from landed responses to metrics and dashboards."""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tickweave import defaults
from tickweave.catalog import QUERIES
from tickweave.jobs.end_to_end import (
    end_to_end_all_outputs,
    end_to_end_price_indices,
    end_to_end_trading_activity,
)
from tickweave.jobs.setup import create_tables
from tickweave.metrics.transform import MetricSettings, transform_all_metrics
from tickweave.plans.requests import backfill_repair_plan, backfill_request_plan
from tickweave.producer.backfill import backfill_candles_publish
from tickweave.producer.selection import SelectionSettings
from tickweave.producer.service import producer_service_run
from tickweave.producer.snapshot import daily_snapshot_publish
from tickweave.session import build_session
from tickweave.sources.topics import Topics
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.bursts import SendingBurstsJob
from tickweave.streaming.consumer import consume
from tickweave.streaming.dedup import CandleDedupJob
from tickweave.streaming.feeds import FEEDS, HISTORICAL, MARKET
from tickweave.streaming.live_activity import LiveActivity
from tickweave.streaming.live_candles import (
    LiveBeta,
    LiveDailyBars,
    LivePriceAlerts,
    LiveVolatility,
)
from tickweave.streaming.live_pairs import LivePriceIndex, LiveProducts
from tickweave.streaming.replay import replay_rejected
from tickweave.streaming.runner import RunOptions, run_streams
from tickweave.streaming.upserts import CandleUpsert, SnapshotUpsert

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

LIVE_TABLES = {
    job.name: job
    for job in (
        CandleUpsert,
        SnapshotUpsert,
        CandleDedupJob,
        LiveProducts,
        LiveActivity,
        LivePriceIndex,
        LiveDailyBars,
        LiveVolatility,
        LiveBeta,
        LivePriceAlerts,
        SendingBurstsJob,
    )
}


def run_create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create the dataset and both warehouse tables, unless they exist."""
    create_tables(_build_warehouse(spark, args))


def run_plan_backfill(spark: SparkSession, args: Arguments) -> None:
    """Plan the candle requests for the history of each run's top products."""
    backfill_request_plan(
        spark,
        args.data_dir,
        days=args.days,
        granularity=args.granularity,
        since=args.since,
        selection=_build_selection(args),
        warehouse=_build_warehouse(spark, args),
    )


def run_plan_repairs(spark: SparkSession, args: Arguments) -> None:
    """Plan only the candle requests that the stored history still needs."""
    warehouse = _build_warehouse(spark, args)
    backfill_repair_plan(
        spark, args.data_dir or warehouse.folder, days=args.days, warehouse=warehouse
    )


def run_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Publish each run's most traded products."""
    daily_snapshot_publish(
        spark,
        args.data_dir,
        since=args.since,
        selection=_build_selection(args),
        topics=_build_topics(args),
    )


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish the landed candles."""
    warehouse = _build_warehouse(spark, args)
    backfill_candles_publish(
        spark,
        args.data_dir,
        since=args.since,
        topics=_build_topics(args),
        warehouse=warehouse,
    )


def run_produce(spark: SparkSession, args: Arguments) -> None:
    """Publish the backfill, then the snapshot, and report what was sent."""
    producer_service_run(
        spark,
        args.data_dir,
        backfill=args.backfill,
        snapshot=args.snapshot,
        since=args.since,
        selection=_build_selection(args),
        topics=_build_topics(args),
        warehouse=_build_warehouse(spark, args),
    ).orderBy("run_time", ascending=False).show()


def run_consume(spark: SparkSession, args: Arguments) -> None:
    """Load the topics into the warehouse tables."""
    warehouse = _build_warehouse(spark, args)
    create_tables(warehouse)
    consume(
        warehouse,
        _build_topics(args),
        [feed for feed in FEEDS if feed in (args.feeds or FEEDS)],
        _build_run_options(args),
    )


def run_replay(spark: SparkSession, args: Arguments) -> None:
    """Load the rejected candles whose time can be repaired."""
    replay_rejected(_build_warehouse(spark, args))


def run_live(spark: SparkSession, args: Arguments) -> None:
    """Keep some live tables up to date from the topics."""
    warehouse = _build_warehouse(spark, args)
    jobs = [LIVE_TABLES[name](warehouse) for name in args.tables]
    run_streams(
        spark,
        [(job, job.feed.topic(_build_topics(args))) for job in jobs],
        _build_run_options(args),
    )


def run_transform(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the price index, volatility and beta tables."""
    warehouse = _build_warehouse(spark, args)
    data_dir = args.data_dir or warehouse.folder
    settings = _build_metric_settings(args)
    transform_all_metrics(
        spark,
        data_dir,
        settings=settings,
        write=args.write,
        preview=args.preview,
        warehouse=warehouse,
    )


def run_end_to_end(spark: SparkSession, args: Arguments) -> None:
    """Run all stages of the candle path, the snapshot path or both, in order."""
    io_kwargs = {
        "topics": _build_topics(args),
        "warehouse": _build_warehouse(spark, args),
    }
    if args.path == "candles":
        result_df = end_to_end_price_indices(spark, args.data_dir, **io_kwargs)
    elif args.path == "snapshots":
        result_df = end_to_end_trading_activity(
            spark, args.data_dir, selection=_build_selection(args), **io_kwargs
        )
    else:
        settings = _build_metric_settings(args)
        result_df = end_to_end_all_outputs(
            spark,
            args.data_dir,
            selection=_build_selection(args),
            settings=settings,
            **io_kwargs
        )
    result_df.show()


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run any query by name, and show or save its result."""
    query = QUERIES[args.name]
    query_kwargs = dict(args.settings)
    if args.warehouse and "warehouse" in inspect.signature(query).parameters:
        query_kwargs["warehouse"] = _build_warehouse(spark, args)
    result_df = query(spark, args.data_dir, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def build_parser() -> Parser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = Parser(prog="tickweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_args in arg_groups:
            add_args(subparser)
        return subparser

    boolean_action = argparse.BooleanOptionalAction
    add_command("create-tables", run_create_tables, _add_warehouse_args)

    subparser = add_command(
        "plan-backfill",
        run_plan_backfill,
        _add_landed_args,
        _add_warehouse_args,
        _add_selection_args,
        _add_time_range_args,
    )
    subparser.add_argument(
        "--granularity", default="ONE_HOUR", help="candle length, by name or in seconds"
    )
    add_command(
        "plan-repairs",
        run_plan_repairs,
        _add_history_args,
        _add_warehouse_args,
        _add_time_range_args,
    )

    add_command(
        "snapshot", run_snapshot, _add_landed_args, _add_topic_args, _add_selection_args
    )
    add_command(
        "backfill", run_backfill, _add_landed_args, _add_topic_args, _add_warehouse_args
    )
    subparser = add_command(
        "produce",
        run_produce,
        _add_landed_args,
        _add_topic_args,
        _add_warehouse_args,
        _add_selection_args,
    )
    subparser.add_argument(
        "--backfill",
        action=boolean_action,
        default=True,
        help="publish the landed candles",
    )
    subparser.add_argument(
        "--snapshot",
        action=boolean_action,
        default=True,
        help="publish the top products",
    )

    subparser = add_command(
        "consume", run_consume, _add_topic_args, _add_warehouse_args, _add_stream_args
    )
    subparser.add_argument(
        "--market-data",
        dest="feeds",
        action="append_const",
        const=MARKET,
        help="load snapshots",
    )
    subparser.add_argument(
        "--historical-data",
        dest="feeds",
        action="append_const",
        const=HISTORICAL,
        help="load candles",
    )
    subparser.add_argument(
        "--all",
        dest="feeds",
        action="store_const",
        const=list(FEEDS),
        help="load both (the default)",
    )
    add_command("replay-rejected", run_replay, _add_warehouse_args)
    subparser = add_command(
        "live", run_live, _add_topic_args, _add_warehouse_args, _add_stream_args
    )
    subparser.add_argument(
        "tables",
        nargs="+",
        choices=LIVE_TABLES,
        metavar="TABLE",
        help=", ".join(LIVE_TABLES),
    )

    subparser = add_command(
        "transform",
        run_transform,
        _add_history_args,
        _add_warehouse_args,
        _add_metric_args,
    )
    subparser.add_argument(
        "--write",
        action=boolean_action,
        default=True,
        help="store the tables, or only preview them",
    )
    subparser.add_argument(
        "--preview",
        action=boolean_action,
        default=True,
        help="show five rows of each table",
    )

    end_to_end_arg_groups = (
        _add_input_args,
        _add_topic_args,
        _add_warehouse_args,
        _add_selection_args,
        _add_metric_args,
    )
    add_command("end-to-end", run_end_to_end, *end_to_end_arg_groups).add_argument(
        "path", choices=("candles", "snapshots", "all")
    )

    subparser = add_command("query", run_query, _add_input_args)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    subparser.add_argument("--output", help="a new folder for the result as Parquet")
    subparser.add_argument(
        "--set",
        dest="settings",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    _add_warehouse_args(subparser, required=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command in its own SparkSession."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickweave").setLevel(logging.INFO)
    # Handle a scheduler's SIGTERM like Ctrl-C so that streams shut down gracefully.
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    with build_session() as spark:
        try:
            args.run(spark, args)
        except KeyboardInterrupt:
            raise SystemExit(
                "Stopped on request. A stream repeats its unfinished batch at its next start."
            ) from None


def _add_input_args(parser: Parser) -> None:
    parser.add_argument("--data-dir", required=True, help="the folder of input tables")


def _add_landed_args(parser: Parser) -> None:
    _add_input_args(parser)
    parser.add_argument(
        "--since",
        type=_parse_timestamp,
        help="take only the runs from this ISO date or time on",
    )


def _add_history_args(parser: Parser) -> None:
    parser.add_argument(
        "--data-dir",
        help="a folder to read the candle history from instead of the warehouse",
    )


def _add_warehouse_args(parser: Parser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="the folder that holds the datasets"
    )
    parser.add_argument(
        "--dataset", default=defaults.DATASET, help="the dataset's name"
    )
    parser.add_argument(
        "--id-buckets",
        type=int,
        default=defaults.ID_BUCKETS,
        help="buckets of pairs in a new dataset",
    )


def _add_topic_args(parser: Parser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--bootstrap-servers", help="the Kafka brokers")
    backend_group.add_argument("--topics-dir", help="a folder that stands in for Kafka")
    parser.add_argument(
        "--topic",
        default=defaults.MARKET_TOPIC,
        help="the market topic; candles use TOPIC-historical",
    )
    parser.set_defaults(batch_size=None)


def _add_selection_args(parser: Parser) -> None:
    parser.add_argument(
        "--limit",
        type=int,
        default=defaults.TOP_PRODUCTS,
        help="products to pick per run",
    )
    parser.add_argument(
        "--quote-currency",
        default=defaults.QUOTE_CURRENCY,
        help="empty for all currencies",
    )


def _add_time_range_args(parser: Parser) -> None:
    parser.add_argument(
        "--days",
        type=int,
        default=defaults.BACKFILL_DAYS,
        help="days of history to cover",
    )


def _add_stream_args(parser: Parser) -> None:
    parser.add_argument(
        "--once", action="store_true", help="stop at the current end of the topics"
    )
    parser.add_argument(
        "--flush-seconds",
        type=int,
        default=defaults.FLUSH_SECONDS,
        help="time between batches",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        help="most messages (Kafka) or files (folder) in one batch",
    )
    parser.add_argument(
        "--consumer-group-suffix",
        default=defaults.CONSUMER_GROUP_SUFFIX,
        help="a new suffix starts from the earliest message, a known one resumes",
    )


def _add_metric_args(parser: Parser) -> None:
    parser.add_argument(
        "--window",
        type=int,
        default=defaults.VOLATILITY_WINDOW,
        help="earlier candles in volatility",
    )
    parser.add_argument(
        "--beta-window",
        type=int,
        default=defaults.BETA_WINDOW,
        help="earlier returns in beta",
    )
    parser.add_argument(
        "--benchmark",
        default=defaults.BENCHMARK,
        help="the pair that stands for the market",
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.dataset, args.id_buckets)


def _build_topics(args: Arguments) -> Topics:
    if args.bootstrap_servers:
        return Topics.on_kafka(
            args.bootstrap_servers,
            args.topic,
            args.batch_size or defaults.MESSAGES_PER_BATCH,
        )
    return Topics.in_folder(
        args.topics_dir, args.topic, args.batch_size or defaults.FILES_PER_BATCH
    )


def _build_selection(args: Arguments) -> SelectionSettings:
    return SelectionSettings(args.limit, args.quote_currency)


def _build_run_options(args: Arguments) -> RunOptions:
    return RunOptions(args.once, args.flush_seconds, args.consumer_group_suffix)


def _build_metric_settings(args: Arguments) -> MetricSettings:
    return MetricSettings(args.window, args.beta_window, args.benchmark)
