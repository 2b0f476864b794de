"""The command line: the operational jobs with their parameters, and any ready-made job by name."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadbook.functions.places import TEST_ZONE, Zone
from roadbook.jobs import all_jobs
from roadbook.plans.dashboard.monitor import run_training_monitor
from roadbook.plans.dashboard.push import BATCH_SIZE, push_table
from roadbook.plans.storage.archive import archive_tables
from roadbook.plans.storage.compaction import compact_by_date, read_compacted
from roadbook.plans.storage.registration import describe_tables, register_tables
from roadbook.plans.uploads.files import load_points
from roadbook.plans.uploads.publish import (
    publish_failure_records,
    publish_positions,
    publish_weather,
)
from roadbook.plans.weather.calls import ingest_responses
from roadbook.plans.weather.hold import REFRESH_INTERVAL
from roadbook.plans.zones.suspensions import SUSPENSION_INTERVAL
from roadbook.records import (
    FAILURES,
    GPS,
    TABLES_WITH_ID,
    RECORD_TYPES,
    TELEMETRY_RECORD_TYPES,
    VEHICLE,
    WEATHER,
)
from roadbook.session import build_session
from roadbook.sinks.receivers import (
    EndpointReceiver,
    FolderReceiver,
    Pace,
    Receiver,
    make_http_sender,
)
from roadbook.sinks.tables import materialize_table
from roadbook.sources.brokers import Broker, FolderBroker, KafkaBroker
from roadbook.sources.gpx import (
    GPX_1_1_NAMESPACE,
    RECORDER_NAMESPACE,
    count_track_points,
    read_gpx_folder,
)
from roadbook.sources.responses import SERVICES
from roadbook.sources.services import Services
from roadbook.sources.tables import read_table, stream_table, table_path
from roadbook.streaming.forwarding import push_new_records
from roadbook.streaming.ingest import ingest_topics, summarise_tables
from roadbook.streaming.live import LIVE_TABLES, Sources
from roadbook.streaming.runtime import LiveTable
from roadbook.streaming.uploads import ingest_track_files

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made job on a data folder."""
    return _store_if_requested(all_jobs()[args.job](spark, args.data), args.out)


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store topics as typed Parquet tables."""
    records = [RECORD_TYPES[name] for name in args.tables]
    return summarise_tables(
        ingest_topics(
            spark,
            _create_broker(args),
            args.data,
            records,
            dict(args.topic),
            args.every,
        )
    )


def ingest_tracks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the track files that are new in a folder to the track points."""
    files = read_gpx_folder(spark, args.gpx, args.device, as_stream=True)
    return ingest_track_files(files, args.data, args.extension_namespace).catch_up(
        args.every
    )


def load_tracks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the points of a folder of track files."""
    return load_points(
        read_gpx_folder(spark, args.gpx, args.device),
        args.out,
        args.extension_namespace,
    )


def count_points(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the points in each track file of a folder."""
    counts = count_track_points(
        read_gpx_folder(spark, args.gpx, args.device), args.namespace
    )
    return counts.select("file_name", "n_points", "error")


def send_positions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a position fix for every point of a folder of track files."""
    files = read_gpx_folder(spark, args.gpx, args.device)
    return publish_positions(
        files,
        _create_broker(args),
        args.out,
        args.topic,
        args.vehicle_type,
        args.extension_namespace,
    )


def fetch_weather(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ask the weather and air services along a folder of track files, and store their answers."""
    services = Services(
        {"weather": args.weather_url, "air": args.air_url}, args.connections
    )
    responses = ingest_responses(
        read_gpx_folder(spark, args.gpx, args.device), services, args.data, args.minutes
    )
    return responses.groupBy("service", "http_status").count()


def send_weather(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a weather message for every point of a folder of track files."""
    files = read_gpx_folder(spark, args.gpx, args.device)
    responses = read_table(spark, args.data, "api_responses")
    return publish_weather(
        files, responses, _create_broker(args), args.out, args.topic, args.minutes
    )


def send_failures(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a failure record for every point of a folder of test drives."""
    files = read_gpx_folder(spark, args.gpx, args.device)
    zone = Zone(*args.centre, args.radius_km)
    return publish_failure_records(
        files, _create_broker(args), args.out, args.topic, zone, args.minutes
    )


def register(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register a data folder's tables in the catalog."""
    register_tables(
        spark,
        args.database,
        {name: table_path(args.data, name) for name in args.tables},
    )
    return describe_tables(spark, args.database, args.tables)


def push(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deliver a table to the dashboard in JSON batches."""
    rows = spark.table(args.table) if args.table else spark.read.parquet(args.path)
    return (
        push_table(rows, _create_receiver(args), args.log, args.batch_size)
        .groupBy("delivered", "error")
        .count()
    )


def push_new(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deliver the vehicle records that were stored since the last run."""
    log = push_new_records(
        stream_table(spark, args.data, VEHICLE.name), _create_receiver(args), args.state
    )
    return log.catch_up(args.every).groupBy("delivered", "error").count()


def watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a live table up to date, or keep it so."""
    return _create_live_table(spark, args).catch_up(args.every)


def show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a live table as it is, also while another process keeps it."""
    return _store_if_requested(_create_live_table(spark, args).read(), args.out)


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rewrite a stored table by date, in few files and without repeats."""
    compact_by_date(read_table(spark, args.data, args.table), args.into, args.dates)
    return (
        read_compacted(spark, args.into, RECORD_TYPES[args.table])
        .groupBy("event_date")
        .count()
        .orderBy("event_date")
    )


def archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Lay new rows of the stored tables out by date, and move the dates before a cut to archive tables."""
    return archive_tables(
        spark, args.data, args.into, args.database, args.before, args.tables
    )


def monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the test-drive, vehicle and weather topics, and deliver each suspension with its speed and weather."""
    log = run_training_monitor(
        spark, _create_broker(args), args.state, args.database, _create_receiver(args)
    )
    return log.groupBy("delivered", "error").count()


def build_parser() -> argparse.ArgumentParser:
    """All commands and their options."""
    parser = argparse.ArgumentParser(
        prog="roadbook", description="Vehicle telemetry on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made jobs.").set_defaults(
        command=None
    )

    def add(
        command: Command, *shared: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.set_defaults(command=command)
        for add_shared in shared:
            add_shared(options)
        return options

    add(run, _data_option, _result_option).add_argument(
        "job", choices=all_jobs(), metavar="job"
    )

    options = add(
        ingest, _data_option, _broker_options, _tables_option, _trigger_option
    )
    options.add_argument(
        "--topic", nargs=2, action="append", default=[], metavar=("TABLE", "TOPIC")
    )

    add(ingest_tracks, _track_options, _extension_option, _data_option, _trigger_option)
    add(load_tracks, _track_options, _extension_option, _out_option)
    add(count_points, _track_options).add_argument(
        "--namespace", default=GPX_1_1_NAMESPACE
    )

    options = add(
        send_positions, _track_options, _extension_option, _broker_options, _out_option
    )
    options.add_argument("--topic", default=GPS.name)
    options.add_argument("--vehicle-type", default="private")

    options = add(fetch_weather, _track_options, _data_option, _refresh_option)
    for service in SERVICES:
        options.add_argument(
            f"--{service}-url",
            required=True,
            help="with {latitude} and {longitude} in it",
        )
    options.add_argument(
        "--connections",
        type=int,
        default=Services.connections,
        help="how many tasks may call",
    )

    options = add(
        send_weather,
        _track_options,
        _data_option,
        _refresh_option,
        _broker_options,
        _out_option,
    )
    options.add_argument("--topic", default=WEATHER.name)

    options = add(send_failures, _track_options, _broker_options, _out_option)
    options.add_argument("--topic", default=FAILURES.name)
    options.add_argument(
        "--minutes",
        type=_minutes,
        default=SUSPENSION_INTERVAL,
        help="between suspensions",
    )
    options.add_argument(
        "--centre",
        nargs=2,
        type=float,
        default=(TEST_ZONE.latitude, TEST_ZONE.longitude),
    )
    options.add_argument("--radius-km", type=float, default=TEST_ZONE.radius_km)

    add(register, _data_option, _tables_option, _database_option)

    options = add(compact, _data_option)
    options.add_argument("--table", choices=TABLES_WITH_ID, default=GPS.name)
    options.add_argument(
        "--into",
        required=True,
        help="the compact table's folder, the same for every run",
    )
    options.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="take in only these dates"
    )

    options = add(archive, _data_option, _tables_option, _database_option)
    options.add_argument(
        "--into", required=True, help="the folder of both tiers, the same for every run"
    )
    options.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first date that stays live",
    )

    add(monitor, _broker_options, _state_option, _receiver_options).add_argument(
        "--database", default="training"
    )

    options = add(push, _receiver_options)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="a table in the catalog")
    source.add_argument("--path", help="a Parquet folder")
    options.add_argument(
        "--log", required=True, help="a new folder for the outcome of every batch"
    )
    options.add_argument("--batch-size", type=int, default=BATCH_SIZE)

    add(push_new, _data_option, _receiver_options, _state_option, _trigger_option)
    add(watch, _live_options, _trigger_option)
    add(show, _live_options, _result_option)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, function in all_jobs().items():
            print(f"{name:28} {function.__doc__}")
    else:
        args.command(spark or build_session(), args).show(truncate=40)


def _data_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--data", required=True, help="the folder of <table>.parquet tables"
    )


def _database_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--database", default="telemetry")


def _out_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--out", required=True, help="a new folder for the run's tables"
    )


def _result_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--out", help="a new folder for the result, as Parquet")


def _state_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--state", required=True, help="the stream's own folder, the same for every run"
    )


def _trigger_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )


def _live_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("name", choices=LIVE_TABLES)
    _data_option(options)
    _state_option(options)
    _broker_options(options, required=False)


def _receiver_options(options: argparse.ArgumentParser) -> None:
    target = options.add_mutually_exclusive_group(required=True)
    target.add_argument("--url", help="the dashboard's push address")
    target.add_argument("--folder", help="a folder that collects the batches")
    options.add_argument(
        "--rate",
        type=float,
        help="batches per second over all connections; 1 for an address",
    )
    options.add_argument(
        "--connections",
        type=int,
        default=Pace.connections,
        help="how many tasks share that rate",
    )


def _tables_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--tables",
        nargs="+",
        choices=RECORD_TYPES,
        default=[record.name for record in TELEMETRY_RECORD_TYPES],
    )


def _track_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--gpx", required=True, help="a folder of .gpx files")
    options.add_argument(
        "--device",
        help="the device of all files; by default, the name of each file's folder",
    )


def _extension_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--extension-namespace",
        default=RECORDER_NAMESPACE,
        help="that of speed and length",
    )


def _refresh_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--minutes", type=_minutes, default=REFRESH_INTERVAL, help="between refreshes"
    )


def _broker_options(options: argparse.ArgumentParser, required: bool = True) -> None:
    broker = options.add_mutually_exclusive_group(required=required)
    broker.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
    broker.add_argument(
        "--topic-folder", help="a Parquet folder that stands in for Kafka"
    )
    options.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )


def _create_broker(args: Arguments) -> Broker:
    if args.kafka:
        return KafkaBroker(args.kafka, options=dict(args.kafka_option))
    return (
        FolderBroker(args.topic_folder)
        if args.topic_folder
        else FolderBroker.in_data_folder(args.data)
    )


def _create_receiver(args: Arguments) -> Receiver:
    pace = Pace(args.rate or Pace.batches_per_s, args.connections)
    if args.url:
        return EndpointReceiver(make_http_sender(args.url), pace)
    return FolderReceiver(args.folder, pace if args.rate else None)


def _create_live_table(spark: SparkSession, args: Arguments) -> LiveTable:
    return LIVE_TABLES[args.name](
        Sources(spark, args.data, _create_broker(args)), args.state
    )


def _store_if_requested(result: DataFrame, folder: str | None) -> DataFrame:
    return result if folder is None else materialize_table(result, folder)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))
