"""Command-line interface: ``python -m shopsignals JOB --help``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, get_type_hints

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.times import Duration, to_micros
from shopsignals.plans.ads import jobs as ads
from shopsignals.plans.ingest import jobs as ingest
from shopsignals.plans.items import jobs as items
from shopsignals.plans.logins import jobs as logins
from shopsignals.plans.marketing import jobs as marketing
from shopsignals.plans.orders import jobs as orders
from shopsignals.plans.pages import jobs as pages
from shopsignals.plans.payments import jobs as payments
from shopsignals.plans.shoppers import jobs as shoppers
from shopsignals.plans.traffic import jobs as traffic
from shopsignals.session import build_session
from shopsignals.sinks import console
from shopsignals.sinks.tables import write_table
from shopsignals.sources import feeds
from shopsignals.sources.feeds import FEEDS, Feed
from shopsignals.sources.readers import LAYOUTS, stream_events
from shopsignals.streaming import activity, landing, late_events
from shopsignals.streaming import ads as live_ads
from shopsignals.streaming import items as live_items
from shopsignals.streaming import logins as live_logins
from shopsignals.streaming import marketing as live_marketing
from shopsignals.streaming import orders as live_orders
from shopsignals.streaming import pages as live_pages
from shopsignals.streaming import payments as live_payments
from shopsignals.streaming import shoppers as live_shoppers
from shopsignals.streaming import traffic as live_traffic
from shopsignals.streaming.clock import UnnumberedStreamError
from shopsignals.streaming.output import StreamOutput, await_queries
from shopsignals.streaming.replay import StreamJob, backfill

_BATCH_MODULES = (
    ingest,
    items,
    pages,
    traffic,
    shoppers,
    marketing,
    ads,
    logins,
    orders,
    payments,
)
_STREAM_MODULES = (
    landing,
    activity,
    late_events,
    live_items,
    live_pages,
    live_traffic,
    live_shoppers,
    live_marketing,
    live_ads,
    live_logins,
    live_orders,
    live_payments,
)

# Maps each input parameter of the streaming jobs to its feed.
_STREAM_SOURCES = {
    "behavior": feeds.BEHAVIOR,
    "requests": feeds.ACCESS,
    "marketing": feeds.MARKETING,
    "clicks": feeds.AD_CLICKS,
    "logins": feeds.LOGINS,
    "orders": feeds.ORDERS,
    "receipts": feeds.RECEIPTS,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    runner = options.pop("run")
    function = options.pop("function")
    runner(spark or build_session(f"shopsignals {name}"), name, function, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per batch job, streaming job, and additional report on the log tables."""
    parser = argparse.ArgumentParser(
        prog="shopsignals",
        description="Analytics over the event logs of an online shop.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(
        name: str, function: Callable, runner: Callable
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(function)
        job_parser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        job_parser.set_defaults(run=runner, function=function)
        _add_parameters(job_parser, function)
        return job_parser

    for name, function in _get_public_functions(_BATCH_MODULES):
        if name.startswith("run_"):
            job_parser = add_command(name.removeprefix("run_"), function, _run_batch)
            job_parser.add_argument(
                "--echo", action="store_true", help="also print the rows"
            )
    for name, function in _get_public_functions(_BATCH_MODULES):
        if not name.startswith("run_") and name not in subparsers.choices:
            report_parser = add_command(name, function, _run_report)
            report_parser.add_argument(
                "--output", help="write the table here instead of printing it"
            )
    for name, function in _get_public_functions(_STREAM_MODULES):
        if name.startswith("start_"):
            _add_stream_options(
                add_command(
                    name.replace("start_", "stream_", 1), function, _run_stream
                ),
                function,
            )
    return parser


def duration(text: str) -> str:
    to_micros(text)
    return text


def feed(name: str) -> Feed:
    if name not in FEEDS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(FEEDS)}")
    return FEEDS[name]


def _get_public_functions(modules: Sequence[Any]) -> list[tuple[str, Callable]]:
    return [
        (name, member)
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int},
        Duration: {"type": duration},
        Feed: {"type": feed},
        Sequence[Feed]: {"type": feed, "nargs": "+"},
    }
    type_hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if type_hints[name] is not SparkSession:
            required = parameter.default is inspect.Parameter.empty
            help_text = None if required else f"default: {parameter.default}"
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                required=required,
                help=help_text,
                **kwargs_by_type.get(type_hints[name], {}),
            )


def _add_stream_options(parser: argparse.ArgumentParser, start: Callable) -> None:
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        type=duration,
        help="keep running at this pace, instead of stopping when idle",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files per batch"
    )
    parser.add_argument(
        "--echo", action="store_true", help="also print the appended rows"
    )
    parser.add_argument(
        "--keep-late",
        action="store_true",
        help="keep the events that counts, rankings and matches miss",
    )
    if "requests" in inspect.signature(start).parameters:
        parser.add_argument(
            "--zone",
            help="the time zone in which the web server writes its times; default: UTC",
        )
    if "landing" not in inspect.signature(start).parameters:
        parser.add_argument(
            "--layout",
            choices=LAYOUTS,
            help="needed only while the source is still empty",
        )
        mode_group.add_argument(
            "--backfill",
            type=int,
            dest="batches",
            help="replay a finished log in this many batches",
        )
    if "delay" in inspect.signature(start).parameters:
        parser.add_argument(
            "--fit-delay",
            action="store_true",
            help="in a backfill, allow a delay that loses no event",
        )


def _run_batch(
    spark: SparkSession,
    name: str,
    function: Callable,
    echo: bool = False,
    **options: Any,
) -> None:
    result = function(spark, **options)
    if echo:
        console.show(result, name)


def _run_report(
    spark: SparkSession,
    name: str,
    function: Callable,
    data_dir: str,
    output: str | None = None,
) -> None:
    result = function(spark, data_dir)
    if output is None:
        console.show(result, name)
    else:
        write_table(result, output, name)


def _run_stream(
    spark: SparkSession,
    _: str,
    start: Callable,
    output: str,
    every: str | None = None,
    echo: bool = False,
    keep_late: bool = False,
    layout: str | None = None,
    files_per_batch: int | None = None,
    batches: int | None = None,
    fit_delay: bool = False,
    **options: Any,
) -> None:
    if fit_delay and batches is None:
        raise ValueError(
            "--fit-delay needs --backfill, as the disorder of a live feed is not known beforehand"
        )
    sink = StreamOutput(output, every, echo, keep_late)
    source_params = [
        name for name in inspect.signature(start).parameters if name in _STREAM_SOURCES
    ]
    sources = {_STREAM_SOURCES[name]: options.pop(name) for name in source_params}
    if batches is not None:
        backfill(spark, start, sources, sink, batches, fit_delay, **options)
    elif "landing" in options:
        await_queries(
            start(
                landing.stream_landed_lines(
                    spark, options.pop("landing"), files_per_batch
                ),
                sink,
                **options,
            )
        )
    else:
        time_zone = options.pop("zone", "UTC")
        await_queries(
            _start_streaming_job(
                spark,
                partial(start, **options),
                sources,
                sink,
                layout,
                files_per_batch,
                time_zone,
            )
        )


def _start_streaming_job(
    spark: SparkSession,
    start: StreamJob,
    sources: dict[Feed, str],
    output: StreamOutput,
    layout: str | None,
    files_per_batch: int | None,
    time_zone: str,
) -> list[StreamingQuery]:
    """Start a streaming job, first adding sequence numbers to its text sources if the job requires them."""
    streams = {
        source_feed: stream_events(
            spark, source_feed, path, layout, files_per_batch, time_zone
        )
        for source_feed, path in sources.items()
    }
    try:
        return start(*streams.values(), output)
    except UnnumberedStreamError:
        feeds_without_seq = [
            source_feed
            for source_feed, events in streams.items()
            if "seq" not in events.columns
        ]
    sequencing_queries = []
    for source_feed in feeds_without_seq:
        streams[source_feed], queries = landing.number_live_text(
            spark, source_feed, sources[source_feed], output, files_per_batch, time_zone
        )
        sequencing_queries += queries
    return sequencing_queries + start(*streams.values(), output)
