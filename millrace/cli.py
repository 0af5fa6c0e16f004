"""Command-line interface: `python -m millrace <job> --input ... --output ... --progress ...`."""

import json
from argparse import SUPPRESS, ArgumentParser, Namespace
from base64 import b64decode
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import wraps
from itertools import islice
from pathlib import Path
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import SparkSession

from millrace.plans.inventory.audit import audit_mirror
from millrace.plans.inventory.jobs import (
    LowStockLakeJob,
    ProductImageLakeJob,
    ProductMirrorJob,
)
from millrace.plans.manufacturing import jobs as production_jobs
from millrace.plans.manufacturing.dashboard import (
    REFRESH_INTERVAL,
    Dashboard,
    Filters,
    recompute_panels,
)
from millrace.plans.manufacturing.live_dashboard import LiveDashboard
from millrace.plans.payments import jobs as payment_jobs
from millrace.plans.profiles.jobs import ProfileDecryptionJob, ProfileProtectionJob
from millrace.plans.profiles.rotation import KeyRotation
from millrace.plans.retail.expiry import ExpiredRowPurger, InteractionLakeJob
from millrace.plans.retail.funnel import publish_funnel
from millrace.plans.retail.jobs import (
    ItemDetailsChangeFeedJob,
    ItemDetailsViewJob,
    PersonalizationJob,
)
from millrace.plans.trading import join_jobs, lake_jobs, pattern_jobs, volume_jobs
from millrace.plans.trading.joins import JoinRetention
from millrace.plans.transit.jobs import LiveFleetJob, SurgeAdviceJob, SurgeDetectionJob
from millrace.plans.transit.stations import publish_directory
from millrace.session import build_session
from millrace.sinks.connectors import Connector
from millrace.sinks.database import CREDENTIAL_ENV_VARS, Database, DatabaseTable
from millrace.sinks.folder_table import publish
from millrace.sinks.lake import TARGET_FILE_BYTES, LakeTable
from millrace.sinks.maintained_table import MaintainedTable
from millrace.sinks.upkeep import TableMaintenance
from millrace.sources.feeds import ArchivedTopics, Feeds, FileFeeds, KafkaFeeds
from millrace.sources.registry import RegisteredSchemas
from millrace.sources.tables import read_table
from millrace.storage import StoragePath
from millrace.streaming.job import JobLocations, StreamJob
from millrace.streaming.retries import Backoff
from millrace.streaming.schedule import run_periodically
from millrace.streaming.topic_load import RegisteredTopicJob

KAFKA_SCHEME = "kafka://"

CommandHandler = Callable[[SparkSession, Namespace], None]


def _parse_duration(seconds: str) -> timedelta:
    return timedelta(seconds=float(seconds))


def _parse_max_lateness(seconds: str) -> timedelta | None:
    return None if seconds == "unlimited" else _parse_duration(seconds)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _make_join_job_factory(
    job_class: type[join_jobs.BoundedTradeJoinJob],
) -> Callable[..., StreamJob]:
    """Return a join job factory that accepts the `JoinRetention` fields as keyword arguments."""

    @wraps(job_class, updated=())
    def create_job(
        spark: SparkSession, locations: JobLocations, **retention_kwargs: Any
    ) -> StreamJob:
        return job_class(spark, locations, JoinRetention(**retention_kwargs))

    return create_job


def _read_json_file(path: str) -> dict[str, Any]:
    return json.loads(Path(path).read_text())


def _secrets(path: str) -> dict[str, bytes]:
    return {region: b64decode(key) for region, key in _read_json_file(path).items()}


def _load_connector(path: str) -> Connector:
    return Connector(**_read_json_file(path))


MAX_LATENESS_HELP = "seconds that a row may lag behind the newest, or 'unlimited'"
# Maps each configurable job parameter to its (flag, value parser, help text).
OPTIONS: dict[str, tuple[str, Callable[[str], Any], str]] = {
    "table_name": ("--table", str, "name of the catalog or database table"),
    "tolerated_disorder": ("--disorder", _parse_max_lateness, MAX_LATENESS_HELP),
    "shards": (
        "--shards",
        int,
        "split traders with more than one in this many trades; fixed at the first start",
    ),
    "target_bytes": ("--target-bytes", int, "size of the compacted files"),
    "compact_every": (
        "--compact-every",
        int,
        "number of batches between compactions; 0 leaves them to lake-upkeep",
    ),
    "delay": ("--delay", _parse_duration, "the watermark's lag in seconds"),
    "partitions": (
        "--partitions",
        int,
        "topic partitions that must have been seen before any window closes",
    ),
    "idle_after": (
        "--idle-after",
        _parse_duration,
        "seconds that a silent partition may lag before it is not waited for",
    ),
    "ledger": (
        "--ledger",
        str,
        "the folder named ledger among the outputs of payment-ledger",
    ),
    "topic": ("--topic", str, "name of the topic, and of its folder below --schemas"),
    "backoff": (
        "--retry-after",
        lambda seconds: Backoff(_parse_duration(seconds)),
        "seconds before the first retry",
    ),
    "secrets": ("--keys", _secrets, "JSON file with a base-64 AES key for each region"),
    "forward_to": (
        "--forward",
        _load_connector,
        "JSON file with the format and options of a Spark connector",
    ),
    "schema_id": ("--schema-id", int, "registered schema id for the message header"),
    "model": ("--model", resolve_name, "the text model, as package.module:function"),
    "max_tokens": ("--max-tokens", int, "token limit of an answer"),
    "concurrency": (
        "--concurrency",
        int,
        "number of tasks that call the model at once",
    ),
    "prompts_per_second": (
        "--prompts-per-second",
        float,
        "the quota that the tasks of --concurrency share",
    ),
}
REQUIRED_OPTIONS = ("secrets", "ledger", "topic")
STREAM_JOBS: dict[str, tuple[Callable[..., StreamJob], Sequence[str]]] = {
    "payment-ledger": (payment_jobs.PaymentLedgerJob, ["table_name"]),
    "payment-topic": (payment_jobs.PaymentTopicJob, []),
    "ledger-lookup": (payment_jobs.LedgerLookupJob, ["ledger"]),
    "registered-topic": (RegisteredTopicJob, ["topic"]),
    "upsell-leads": (payment_jobs.UpsellLeadJob, []),
    "fraud-alerts": (payment_jobs.FraudAlertJob, []),
    "profile-protection": (ProfileProtectionJob, ["secrets"]),
    "profile-decryption": (ProfileDecryptionJob, ["secrets"]),
    "trade-lake": (lake_jobs.TradeLakeJob, ["table_name"]),
    "maintained-trade-lake": (
        lake_jobs.MaintainedTradeLakeJob,
        ["table_name", "target_bytes", "compact_every"],
    ),
    "trade-volume": (volume_jobs.TradeVolumeJob, ["forward_to"]),
    "minute-revenue": (volume_jobs.MinuteRevenueJob, ["tolerated_disorder"]),
    "symbol-totals": (volume_jobs.SymbolTotalsJob, []),
    "trade-windows": (
        volume_jobs.WatermarkedWindowJob,
        ["delay", "partitions", "idle_after"],
    ),
    "trade-join": (
        _make_join_job_factory(join_jobs.BoundedTradeJoinJob),
        ["tolerated_disorder", "shards"],
    ),
    "trade-join-by-clock": (
        _make_join_job_factory(join_jobs.ClockTradeJoinJob),
        ["shards"],
    ),
    "transaction-enrichment": (join_jobs.TransactionEnrichmentJob, []),
    "price-increases": (pattern_jobs.PriceIncreaseJob, []),
    "personalization": (PersonalizationJob, []),
    "item-details": (ItemDetailsViewJob, []),
    "item-details-feed": (ItemDetailsChangeFeedJob, []),
    "interaction-lake": (InteractionLakeJob, ["table_name"]),
    "low-stock-lake": (LowStockLakeJob, ["table_name"]),
    "product-mirror": (ProductMirrorJob, []),
    "product-image-lake": (ProductImageLakeJob, ["table_name"]),
    "production-metrics": (production_jobs.ProductionMetricsJob, ["table_name"]),
    "production-history": (
        production_jobs.ProductionHistoryJob,
        ["table_name", "tolerated_disorder"],
    ),
    "work-order-feed": (production_jobs.WorkOrderFeedJob, []),
    "late-sensor-events": (production_jobs.LateEventsJob, ["delay"]),
    "surge-detection": (SurgeDetectionJob, ["schema_id", "forward_to"]),
    "surge-advice": (
        SurgeAdviceJob,
        [
            "model",
            "max_tokens",
            "concurrency",
            "prompts_per_second",
            "schema_id",
            "forward_to",
            "backoff",
        ],
    ),
    "live-fleet": (LiveFleetJob, []),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    options.run(spark or build_session(f"millrace {options.command}"), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="millrace", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add_command(
        name: str, description: str, handler: CommandHandler
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_io_command(
        name: str, description: str, handler: CommandHandler
    ) -> ArgumentParser:
        subparser = add_command(name, description, handler)
        subparser.add_argument(
            "--input",
            required=True,
            help="folder of inputs, or kafka://host:port for streams",
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        return subparser

    for name, (job_factory, param_names) in STREAM_JOBS.items():
        _add_stream_options(
            add_io_command(name, job_factory.__doc__, _run_stream_job), param_names
        )
    add_io_command("station-directory", _build_directory.__doc__, _build_directory)
    dashboard = add_io_command(
        "shopfloor-dashboard", _refresh_dashboard.__doc__, _refresh_dashboard
    )
    live = add_io_command("live-dashboard", _poll_history.__doc__, _poll_history)
    for flag in ("--lines", "--stages", "--work-orders"):
        for subparser in (dashboard, live):
            subparser.add_argument(
                flag, nargs="*", default=(), help="values to show; all if left out"
            )
    live.add_argument(
        "--table", default="production_history", help="the history's name in a database"
    )
    live.add_argument(
        "--every",
        type=float,
        default=REFRESH_INTERVAL.total_seconds(),
        help="seconds between refreshes",
    )
    live.add_argument("--refreshes", type=int, help="stop after this many")
    add_io_command("session-funnel", _build_funnel.__doc__, _build_funnel)
    audit = add_io_command("mirror-audit", _audit_mirror.__doc__, _audit_mirror)
    audit.add_argument("--mirror", required=True, help="folder of the mirror")
    audit.add_argument(
        "--repair", action="store_true", help="also make the mirror agree with the log"
    )
    dashboard.add_argument(
        "--newest", type=int, help="show only this many of the latest events"
    )
    add_io_command("query", _run_query.__doc__, _run_query).add_argument(
        "name", help="such as payments.account_ledger"
    )
    _add_maintenance_commands(add_command)
    return parser


def _add_maintenance_commands(
    add_command: Callable[[str, str, CommandHandler], ArgumentParser],
) -> None:
    compaction = add_command("compact-lake", _compact_lake.__doc__, _compact_lake)
    compaction.add_argument(
        "folder", help="the folder named lake among the job's outputs"
    )
    compaction.add_argument("table", help="the table's name in the catalog")
    maintenance = add_command("lake-upkeep", _maintain_lake.__doc__, _maintain_lake)
    maintenance.add_argument(
        "tables",
        nargs="+",
        metavar="NAME=FOLDER",
        help="a table's name in the catalog and its folder",
    )
    maintenance.add_argument(
        "--report", required=True, help="folder for the outcome of every pass"
    )
    maintenance.add_argument(
        "--every",
        type=_parse_duration,
        metavar="SECONDS",
        help="keep running, with a pass this often",
    )
    for subparser in (compaction, maintenance):
        subparser.add_argument(
            "--target-bytes",
            type=int,
            default=TARGET_FILE_BYTES,
            help="size of the new files",
        )
    purge = add_command("purge-expired", _purge_expired.__doc__, _purge_expired)
    purge.add_argument(
        "folder", help="the folder named lake among the outputs of interaction-lake"
    )
    purge.add_argument("table", help="the table's name in the catalog")
    purge.add_argument(
        "--log", required=True, help="folder for the list of deleted rows"
    )
    purge.add_argument(
        "--clock",
        type=_parse_timestamp,
        help="ISO 8601 time, in UTC unless it says otherwise; now if left out",
    )
    rotation = add_command("rotate-keys", _rotate_keys.__doc__, _rotate_keys)
    rotation.add_argument(
        "--input",
        required=True,
        help="folder of inputs, from which dead letters are retried",
    )
    rotation.add_argument(
        "--feed", required=True, help="the output profile_changes of profile-protection"
    )
    rotation.add_argument(
        "--dead-letters", required=True, help="its output dead_letters"
    )
    for flag in ("--old-keys", "--new-keys"):
        rotation.add_argument(
            flag, type=_secrets, required=True, help=OPTIONS["secrets"][2]
        )


def _add_stream_options(parser: ArgumentParser, param_names: Sequence[str]) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder from which the job resumes"
    )
    parser.add_argument(
        "--start",
        choices=("earliest", "latest"),
        default="earliest",
        help="first start only",
    )
    parser.add_argument("--max-files", type=int, help="most input files in one batch")
    parser.add_argument(
        "--kafka",
        type=_read_json_file,
        default={},
        help="JSON file with options for the Kafka source",
    )
    parser.add_argument(
        "--schemas",
        help="folder with <topic>/reader.avsc and <topic>/<id>.avsc for some topics",
    )
    parser.add_argument(
        "--encoding",
        choices=("json", "avro"),
        default="json",
        help="of those topics' messages",
    )
    parser.add_argument(
        "--archived", action="store_true", help="the input files hold raw topic records"
    )
    parser.add_argument(
        "--database",
        help=f"JDBC URL; the login comes from {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="for each database table",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--follow",
        type=float,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )
    mode_group.add_argument(
        "--finish",
        action="store_true",
        help="the input is complete: release what is held back",
    )
    for name in param_names:
        flag, parse_value, help_text = OPTIONS[name]
        parser.add_argument(
            flag,
            dest=name,
            type=parse_value,
            help=help_text,
            default=SUPPRESS,
            required=name in REQUIRED_OPTIONS,
        )


def _run_stream_job(spark: SparkSession, options: Namespace) -> None:
    job_factory, param_names = STREAM_JOBS[options.command]
    database = (
        Database.at(options.database, options.connections) if options.database else None
    )
    locations = JobLocations(
        _build_feeds(spark, options), options.output, options.progress, database
    )
    job_kwargs = {
        name: getattr(options, name) for name in param_names if name in options
    }
    if "topic" in job_kwargs:
        if options.topic not in (schemas := _load_schemas(spark, options)):
            raise SystemExit(
                f"--schemas must name a folder that holds the folder {options.topic}"
            )
        job_kwargs["schemas"] = schemas[options.topic]
    job = job_factory(spark, locations, **job_kwargs)
    if options.follow is not None:
        job.follow(timedelta(seconds=options.follow), options.start).wait()
    else:
        job.catch_up(options.start)
    if options.finish:
        job.finish()


def _build_feeds(spark: SparkSession, options: Namespace) -> Feeds:
    if options.input.startswith(KAFKA_SCHEME):
        return KafkaFeeds(
            options.input.removeprefix(KAFKA_SCHEME),
            options.kafka,
            schemas=_load_schemas(spark, options),
        )
    file_feeds = FileFeeds(options.input, options.max_files)
    return (
        ArchivedTopics(file_feeds, schemas=_load_schemas(spark, options))
        if options.archived
        else file_feeds
    )


def _load_schemas(
    spark: SparkSession, options: Namespace
) -> dict[str, RegisteredSchemas]:
    topics = StoragePath(spark, options.schemas).children() if options.schemas else []
    return {
        topic: RegisteredSchemas.load(
            spark, f"{options.schemas}/{topic}", options.encoding
        )
        for topic in topics
    }


def _build_directory(spark: SparkSession, options: Namespace) -> None:
    """Build the station directory, with reports of stops without a location and suspicious gaps."""
    stops, points = (
        read_table(spark, options.input, name)
        for name in ("route_stops", "station_points")
    )
    publish_directory(stops, points, options.output)


def _refresh_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Recompute and overwrite the data for every shop-floor dashboard panel."""
    events, work_orders = (
        read_table(spark, options.input, name)
        for name in ("sensor_events", "work_orders")
    )
    filters = Filters(options.lines, options.stages, options.work_orders)
    Dashboard.of_events(events, work_orders, filters, options.newest).refresh(
        options.output
    )


def _poll_history(spark: SparkSession, options: Namespace) -> None:
    """Periodically refresh the dashboard from the stored production history.

    The input is the history directory of work-order-feed, or the JDBC URL that production-history writes to.
    Refreshes are incremental, except that a database table without batch tracking is read in full.
    """
    filters = Filters(options.lines, options.stages, options.work_orders)
    interval = timedelta(seconds=options.every)
    if options.input.startswith("jdbc:"):
        history = DatabaseTable(
            spark, Database.at(options.input, Database.connections), options.table
        )
    else:
        history = production_jobs.history_table(spark, options.input)
    if isinstance(history, DatabaseTable) and not history.is_tracked():
        refreshes = run_periodically(
            lambda: recompute_panels(history.read(), options.output, filters), interval
        )
    else:
        refreshes = LiveDashboard(history, options.output, filters).refreshes(interval)
    for panels in islice(refreshes, options.refreshes):
        panels["headline"].show()


def _build_funnel(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the session table and the view-click-purchase funnel table."""
    publish_funnel(read_table(spark, options.input, "interaction_docs"), options.output)


def _audit_mirror(spark: SparkSession, options: Namespace) -> None:
    """Reconcile a mirror against the shop's change log and report mismatched rows."""
    audit_mirror(
        read_table(spark, options.input, "shop_changes"),
        options.mirror,
        options.output,
        options.repair,
    )


def _compact_lake(spark: SparkSession, options: Namespace) -> None:
    """Compact a stopped job's lake table into a few large files."""
    LakeTable(spark, options.folder, options.table).compact(options.target_bytes)


def _maintain_lake(spark: SparkSession, options: Namespace) -> None:
    """Compact the tables of maintained-trade-lake or interaction-lake, whose loads may go on meanwhile."""
    tables = [
        MaintainedTable(spark, *reversed(table_spec.split("=", 1)))
        for table_spec in options.tables
    ]
    maintenance = TableMaintenance(spark, options.report, options.target_bytes)
    runs = (
        run_periodically(lambda: maintenance.run(tables), options.every)
        if options.every
        else [maintenance.run(tables)]
    )
    for results in runs:
        print(*results, sep="\n")
    if failed_tables := [result.table_name for result in results if result.failure]:
        raise SystemExit(f"the upkeep of {', '.join(failed_tables)} failed")


def _purge_expired(spark: SparkSession, options: Namespace) -> None:
    """Delete the shop's event documents whose TTL has expired, and log the deletions."""
    purger = ExpiredRowPurger(
        MaintainedTable(spark, options.folder, options.table), options.log
    )
    _require_removal(
        purger.purge(options.clock or datetime.now(UTC)), "expired documents"
    )


def _rotate_keys(spark: SparkSession, options: Namespace) -> None:
    """Re-encrypt the published profile feed with new keys, and replay dead letters that now have a key."""
    rotation = KeyRotation(spark, options.feed, options.dead_letters)
    source_df = read_table(spark, options.input, "profile_changes")
    _require_removal(
        rotation.rotate(source_df, options.old_keys, options.new_keys),
        "values under the old keys",
    )


def _require_removal(stale_dirs: Sequence[str], description: str) -> None:
    if stale_dirs:
        raise SystemExit(
            "\n".join(
                [
                    f"Readers have switched. Remove these folders to be rid of {description}:",
                    *stale_dirs,
                ]
            )
        )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a function from a business domain's queries module and publish its result."""
    domain, _, query_name = options.name.partition(".")
    publish(
        resolve_name(f"millrace.plans.{domain}.queries:{query_name}")(
            spark, options.input
        ),
        options.output,
    )
