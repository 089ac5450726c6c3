"""Entry points that run the batch jobs against a directory of input tables.

Input tables are never modified. Each job writes to the store at ``output``, or to scratch space
if none is given, and returns results based on the stored tables.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tenderhouse.analytics.spending import yearly_headlines
from tenderhouse.functions.dates import timestamp_ntz_literal
from tenderhouse.plans import bronze, reconciliation, silver
from tenderhouse.plans.medallion import STAGES, MedallionPipeline
from tenderhouse.runtime.scratch import scratch_folder
from tenderhouse.settings import AS_OF, FIRST_YEAR, LAST_CALENDAR_YEAR, LOOK_BACK_MONTHS
from tenderhouse.sources.paged_api import PagedApi, RecordedApi
from tenderhouse.sources.star import Star
from tenderhouse.sources.store import TableStore, output_store
from tenderhouse.sources.tables import read_table, table_path

# Replaying a request log has no connection limit, so several batches of months run concurrently.
REPLAYED_WAVES = 6


def _load_recorded_api(spark: SparkSession, data_dir: str) -> RecordedApi:
    return RecordedApi(read_table(spark, data_dir, "api_respostas"))


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, silver.SILVER_TABLE)


def pending_months(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return the months the next ingestion run must check for every known source system."""
    manifests_df = read_table(spark, data_dir, bronze.MANIFEST_TABLE)
    sources_df = manifests_df.select("fonte").union(
        _load_recorded_api(spark, data_dir).log.select("fonte")
    )
    return bronze.pending_months(sources_df, manifests_df, today)


def late_arrival_check(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Report which months have late-arriving data and whether the page count check detects it."""
    api = _load_recorded_api(spark, data_dir)
    manifests_df = read_table(spark, data_dir, bronze.MANIFEST_TABLE)
    return bronze.detect_late_arrivals(api, api.months(), manifests_df, today)


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AS_OF,
    api: PagedApi | None = None,
    months_per_commit: int = bronze.MONTHS_PER_COMMIT,
) -> DataFrame:
    """Ingest the pending months in the request log, replaying it unless ``api`` is given."""
    store = output_store(spark, output)
    bronze.bootstrap_manifests(store, table_path(data_dir, bronze.MANIFEST_TABLE))
    recorded_api = _load_recorded_api(spark, data_dir)
    api, concurrency = (api, 1) if api else (recorded_api, REPLAYED_WAVES)
    return bronze.ingest(
        store,
        api,
        recorded_api.months(),
        now,
        months_per_commit,
        waves_at_once=concurrency,
    )


def silver_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Build the silver table from all raw pages and return its rows."""
    store = output_store(spark, output)
    silver.build(store, read_table(spark, data_dir, "paginas_brutas"), run_time)
    return silver.read_stored_silver(store)


def incremental_silver(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Incrementally load the raw months that are missing from the existing silver table."""
    store = output_store(spark, output)
    silver.adopt(store, _read_silver(spark, data_dir))
    actions_df = silver.resume(
        store, read_table(spark, data_dir, "paginas_brutas"), run_time
    )
    return silver.with_totals(actions_df, store)


def late_month_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    earlier_run: datetime = datetime(2026, 2, 1),
    now: datetime = AS_OF,
) -> DataFrame:
    """Build silver from the record feed as of ``earlier_run``, then refresh it with later data."""
    store = output_store(spark, output)
    feed_df = read_table(spark, data_dir, "contratos_brutos")
    if silver.SILVER_TABLE not in store.tables:
        silver.refresh(
            store,
            feed_df.filter(F.col("recebido_em") < timestamp_ntz_literal(earlier_run)),
            earlier_run,
        )
    return silver.with_totals(silver.refresh(store, feed_df, now), store)


def cleaning_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile raw row counts by month and quarantine the rows dropped during cleaning."""
    feed_df = read_table(spark, data_dir, "contratos_brutos")
    return reconciliation.reconcile(output_store(spark, output), feed_df)


def medallion_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AS_OF,
    stages: Collection[str] = STAGES,
) -> DataFrame:
    """Run validation, silver and gold on the raw pages and return totals by signing year."""
    pages_df = read_table(spark, data_dir, "paginas_brutas")
    pipeline = MedallionPipeline(
        pages_df, output or scratch_folder(spark, "medallion"), now
    )
    pipeline.run(stages)
    return yearly_headlines(pipeline.star())


def api_to_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Ingest all months in the request log, build the star schema and return yearly totals."""
    output = output or scratch_folder(spark, "lake")
    api = _load_recorded_api(spark, data_dir)
    store = TableStore(spark, f"{output}/bronze")
    bronze.ingest(store, api, api.months(), now, waves_at_once=REPLAYED_WAVES)
    pipeline = MedallionPipeline(bronze.read_landed_pages(store), output, now)
    pipeline.run()
    return yearly_headlines(pipeline.star())
