"""Run the procurement warehouse's jobs and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tenderhouse.catalog import QUERIES
from tenderhouse.charts import gold as gold_charts
from tenderhouse.charts import silver as silver_charts
from tenderhouse.plans import bronze, gold, silver
from tenderhouse.plans.medallion import STAGES, MedallionPipeline
from tenderhouse.plans.publication import publish_star
from tenderhouse.plans.takeover import take_over
from tenderhouse.quality import profiles, suites
from tenderhouse.quality.folder_reports import write_folder_reports
from tenderhouse.runtime.session import build_session
from tenderhouse.settings import FIRST_YEAR, LAST_CALENDAR_YEAR, LOOK_BACK_MONTHS
from tenderhouse.sources.http_api import HttpApi
from tenderhouse.sources.jdbc import Database
from tenderhouse.sources.paged_api import RecordedApi
from tenderhouse.sources.pages import page_inventory
from tenderhouse.sources.silver_files import open_silver
from tenderhouse.sources.star import Star
from tenderhouse.sources.store import TableStore
from tenderhouse.sources.tables import BATCH_BYTES, open_table, stream_table
from tenderhouse.streaming import agencies, splitting, validation
from tenderhouse.streaming import silver as silver_stream

SUITES = {
    "tolerant": suites.TOLERANT_SUITE,
    "recent": suites.RECENT_SUITE,
    "extended": suites.EXTENDED_SUITE,
}

# Start function and source table of each streaming job.
STREAMS = {
    "silver": (silver_stream.start, "paginas_brutas"),
    "validation": (validation.start, "contratos_brutos"),
    "splitting": (splitting.start, "contratos_brutos"),
    "agencies": (agencies.start, "contratos_silver"),
}

# Catalog query options that default to --now.
CLOCK_OPTIONS = ("today", "now", "run_time", "load_time")

# Catalog query parameters that cannot be set as NAME=VALUE options.
NON_OPTION_PARAMS = ("spark", "data_dir", "api", "database", "rules")

LOCATION_HELP = {
    "bronze": "the bronze store",
    "pages": "a bronze store, a folder of month folders, or a Parquet table of pages",
    "silver": "a silver store, a data folder, or a folder of silver Parquet files",
    "old_folder": "a folder of [FONTE/]YYYY_MM/_manifesto.json",
    "folder": "a folder of silver Parquet files",
    "warehouse": "the gold store",
    "data_dir": "a folder of <table>.parquet, or a store that holds the tables",
    "output": "the store to write to",
    "store": "any store",
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download the pending months into raw page files."""
    if args.replay:
        api = RecordedApi(open_table(spark, args.replay, "api_respostas"))
        months_df = api.months()
    else:
        api = HttpApi(
            {int(source): url for source, url in args.endpoint}, args.connections
        )
        sources_df = spark.createDataFrame(
            [[source] for source in api.endpoints], "fonte bigint"
        )
        months_df = bronze.calendar_months(sources_df, args.now)
    store = TableStore(spark, args.bronze)
    return bronze.ingest(
        store, api, months_df, args.now, args.months_per_commit, args.compare_records
    )


def _import_legacy_manifests(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Import the monthly manifests from a legacy landing zone."""
    report_df = take_over(
        TableStore(spark, args.bronze), args.old_folder, args.now, args.fonte
    )
    return report_df.orderBy("fonte", "ano_mes")


def _inspect_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count each month's usable and unusable pages."""
    inventory_df = page_inventory(bronze.open_pages(spark, args.pages))
    return inventory_df.groupBy("ano_mes", "state").count().orderBy("ano_mes", "state")


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate raw pages against a suite of rules."""
    suite = SUITES[args.suite]
    suite = suites.ValidationSuite(suite.rules, args.months or suite.months)
    pages = bronze.open_pages(spark, args.pages)
    return suites.validate_pages(
        TableStore(spark, args.output), pages, suite, dict(args.json_key)
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean raw pages and write them to the silver layer."""
    jobs = {
        "resume": silver.resume,
        "refresh": silver.refresh_from_pages,
        "rebuild": silver.build,
    }
    store = TableStore(spark, args.output)
    pages = bronze.open_pages(spark, args.pages)
    jobs[args.mode](store, pages, args.now, json_keys=dict(args.json_key))
    return store.read(
        silver.CLEANING_REPORT_TABLE, silver.CLEANING_REPORT_SCHEMA
    ).orderBy("ano_mes")


def _setup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create any missing star schema tables and populate the date dimension."""
    store = TableStore(spark, args.warehouse)
    if args.adopt:
        gold.adopt(store, args.adopt)
    gold.set_up(store, args.first_year, args.last_year)
    if args.adopt:
        gold.cover_fact_dates(store)
    return gold.inventory(Star.from_store(store))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the silver months that are not yet in the warehouse."""
    store = TableStore(spark, args.warehouse)
    job = partial(gold.refresh, look_back=args.look_back) if args.refresh else gold.load
    silver_df = open_silver(spark, args.silver, skip_unreadable=False)
    return job(store, silver_df, args.now).orderBy("ano_mes_coleta")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the validation, silver and gold stages, or only the selected ones."""
    pages = bronze.open_pages(spark, args.pages)
    pipeline = MedallionPipeline(
        pages, args.output, args.now, args.refresh, dict(args.json_key)
    )
    pipeline.run(args.stage or STAGES)
    for stage, status in pipeline.statuses().items():
        print(stage, *status.values(), sep="\t")


def _quality_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the data quality report for the silver layer."""
    return profiles.write_report(
        TableStore(spark, args.output), open_silver(spark, args.silver)
    )


def _silver_charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the data for the exploratory charts."""
    silver_df = open_silver(spark, args.silver)
    return silver_charts.refresh(TableStore(spark, args.output), silver_df, args.now)


def _folder_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the quality report and chart data for a silver folder, listing any corrupt files."""
    months_df = write_folder_reports(
        TableStore(spark, args.output), args.folder, args.now
    )
    return months_df.orderBy("ano_mes_coleta")


def _gold_charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the data for the dashboard charts."""
    return gold_charts.refresh(
        TableStore(spark, args.output), Star.open(spark, args.warehouse)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the star schema to a relational database."""
    lines = Path(args.properties).read_text().splitlines() if args.properties else []
    database = Database(
        args.url,
        dict(_parse_key_value(line) for line in lines if line),
        args.connections,
    )
    published_months = publish_star(
        Star(TableStore(spark, args.warehouse).read), database
    )
    print(f"{len(published_months)} months published")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    start_query, source_table = STREAMS[args.job]
    stream_df = stream_table(spark, args.data_dir, source_table, args.batch_bytes)
    start_query(stream_df, args.output, every=args.every).awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against the star schema."""
    return QUERIES["star_adhoc_sql"](spark, args.warehouse, args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query from the catalog; see "list"."""
    query = QUERIES[args.name]
    defaults = _get_query_options(query)
    options = {name: args.now for name in defaults if name in CLOCK_OPTIONS}
    for name, raw_value in args.option:
        if name not in defaults:
            raise ValueError(
                f"{args.name} has no option {name!r}; it has {list(defaults)}"
            )
        options[name] = _parse_option_value(defaults[name], raw_value)
    return query(spark, args.data_dir, **options)


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show a table from a store, or list the store's tables or unused folders."""
    store = TableStore(spark, args.store)
    if args.table:
        return store.read(args.table)
    print(*(store.unused_folders() if args.unused else store.tables), sep="\n")
    return None


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table fragmented by many small appends."""
    TableStore(spark, args.store).compact(args.table)


def _get_query_options(query: Callable) -> dict[str, object]:
    parameters = inspect.signature(query).parameters
    return {
        name: parameters[name].default
        for name in parameters
        if name not in NON_OPTION_PARAMS
    }


def _parse_option_value(default: object, text: str) -> object:
    """Parse ``text`` according to the type of the option's default value."""
    if isinstance(default, date):
        return datetime.fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(item for item in text.split(",") if item)
    return int(text) if isinstance(default, int) else text


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_command(
    commands, name: str, run: Callable, *locations: str
) -> argparse.ArgumentParser:
    parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for location in locations:
        parser.add_argument(location, help=LOCATION_HELP[location])
    if locations == ("pages", "output"):
        parser.add_argument(
            "--json-key",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="FIELD=KEY",
            help="read a record field from another JSON key",
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tenderhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the time of the run",
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries and their options.")
    add_command = partial(_add_command, commands)

    command = add_command("ingest", _ingest, "bronze")
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--endpoint", type=_parse_key_value, action="append", metavar="FONTE=URL"
    )
    source_group.add_argument(
        "--replay", metavar="LOG", help="replay a table of recorded answers"
    )
    command.add_argument("--connections", type=int, default=HttpApi.connections)
    command.add_argument(
        "--months-per-commit", type=int, default=bronze.MONTHS_PER_COMMIT
    )
    command.add_argument(
        "--compare-records", action="store_true", help="also notice a fuller last page"
    )

    command = add_command("take-over", _import_legacy_manifests, "old_folder", "bronze")
    command.add_argument(
        "--fonte", type=int, default=1, help="for month folders without one"
    )

    add_command("inspect-pages", _inspect_pages, "pages")

    command = add_command("validate", _validate, "pages", "output")
    command.add_argument("--suite", choices=SUITES, default="tolerant")
    command.add_argument(
        "--months", type=int, help="how many of the latest months to check"
    )

    command = add_command("silver", _silver, "pages", "output")
    command.add_argument(
        "--mode", choices=["resume", "refresh", "rebuild"], default="resume"
    )

    command = add_command("setup", _setup, "warehouse")
    command.add_argument(
        "--adopt", metavar="DATA_DIR", help="start from existing Parquet tables"
    )
    command.add_argument("--first-year", type=int, default=FIRST_YEAR)
    command.add_argument("--last-year", type=int, default=LAST_CALENDAR_YEAR)

    command = add_command("load", _load, "silver", "warehouse")
    command.add_argument(
        "--refresh", action="store_true", help="reload months cleaned again"
    )
    command.add_argument(
        "--look-back", type=int, default=LOOK_BACK_MONTHS, metavar="MONTHS"
    )

    command = add_command("run", _run, "pages", "output")
    command.add_argument("--stage", choices=STAGES, action="append")
    command.add_argument(
        "--refresh", action="store_true", help="carry late pages through"
    )

    add_command("quality-report", _quality_report, "silver", "output")
    add_command("silver-charts", _silver_charts, "silver", "output")
    add_command("folder-reports", _folder_reports, "folder", "output")
    add_command("gold-charts", _gold_charts, "warehouse", "output")
    add_command("sql", _sql, "warehouse").add_argument("statement")

    command = add_command("export", _export, "warehouse")
    command.add_argument("url", help="JDBC URL")
    command.add_argument(
        "--properties", metavar="FILE", help="lines such as user=... password=..."
    )
    command.add_argument("--connections", type=int, default=Database.connections)

    command = add_command("stream", _stream, "data_dir", "output")
    command.add_argument("job", choices=STREAMS)
    command.add_argument("--every", metavar="INTERVAL", help='such as "5 minutes"')
    command.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)

    command = add_command("query", _query, "data_dir")
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("option", type=_parse_key_value, nargs="*", help="NAME=VALUE")

    add_command("compact", _compact, "store").add_argument("table")

    command = add_command("show", _show, "store")
    command.add_argument("table", nargs="?")
    command.add_argument("--unused", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(
                f"{name}({', '.join(_get_query_options(query))})\n    {query.__doc__.splitlines()[0]}"
            )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenderhouse").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(args.master), args)
    except ValueError as error:
        parser.exit(2, f"tenderhouse: {error}\n")
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(args.rows, truncate=60)
