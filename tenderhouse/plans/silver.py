"""Silver: clean raw data into Parquet, writing each month atomically.

Alongside the contracts table, the store holds a per-month cleaning report and a table of skipped
pages. All three are published in the same snapshot.
"""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderhouse.functions.numbers import nan_to_null, null_to_zero, read_number
from tenderhouse.operators.months import count_rows_by_month, repartition_by_month
from tenderhouse.operators.ranking import deduplicate_by_key
from tenderhouse.plans.bronze import in_look_back_window
from tenderhouse.plans.cleaning import (
    clean,
    clean_deduplicated,
    cleaning_counts,
    contract_id,
    flatten,
    over_cap,
    record_count,
    source_order_columns,
)
from tenderhouse.runtime.frames import strings_to_df
from tenderhouse.runtime.scratch import materialize, staged
from tenderhouse.schemas import INT, LONG, MONTH_COLUMN, SILVER_SCHEMA, TEXT, columns
from tenderhouse.sources.pages import (
    JsonKeys,
    explode_pages,
    page_records,
    extract_records,
    extract_skipped_pages,
)
from tenderhouse.sources.silver_files import SILVER_TABLE
from tenderhouse.sources.store import TableStore, Update

CLEANING_REPORT_TABLE = "cleaning_report"
SKIPPED_PAGES_TABLE = "skipped_pages"

STORED_SILVER_SCHEMA = StructType([*SILVER_SCHEMA, *columns(pagina=LONG, posicao=INT)])
CLEANING_REPORT_SCHEMA = columns(
    ano_mes=TEXT, records=LONG, duplicates=LONG, over_cap=LONG, kept=LONG
)

log = logging.getLogger(__name__)


def read_stored_silver(store: TableStore) -> DataFrame:
    return store.read(SILVER_TABLE, STORED_SILVER_SCHEMA).select(
        *STORED_SILVER_SCHEMA.names
    )


def _is_stored(store: TableStore, month_column: str) -> Column:
    return F.col(month_column).isin(*store.months(SILVER_TABLE))


def _replace_silver(
    update: Update, silver: DataFrame, month_counts: Mapping[str, int]
) -> None:
    if "ordem" in silver.columns:
        # Treat each individually delivered record as a single-record page.
        silver = silver.withColumns({"pagina": F.col("ordem"), "posicao": F.lit(0)})
    df = repartition_by_month(
        silver.select(*STORED_SILVER_SCHEMA.names), MONTH_COLUMN, month_counts, "pagina"
    )
    update.replace_months(SILVER_TABLE, df, MONTH_COLUMN, month_counts)


def _replace_report(
    update: Update, table: str, df: DataFrame, months: Collection[str]
) -> None:
    unchanged = update.store.read(table, df.schema).filter(
        ~F.col("ano_mes").isin(*months)
    )
    update.replace(table, unchanged.unionByName(df))


def _clean_records(
    update: Update,
    records: DataFrame,
    month_counts: Mapping[str, int],
    run_time: datetime,
) -> None:
    _replace_silver(update, clean(records, run_time), month_counts)
    _replace_report(
        update, CLEANING_REPORT_TABLE, cleaning_counts(records), month_counts
    )


def build(
    store: TableStore,
    pages: DataFrame,
    run_time: datetime,
    json_keys: JsonKeys | None = None,
) -> set[str]:
    """Clean the full months in ``pages``, overwrite their partitions and return those months."""
    if months := count_rows_by_month(pages, "ano_mes"):
        # Give each page's trailer row its own key so its record count survives deduplication.
        dedup_keys = [
            "ano_mes",
            contract_id(),
            F.when(F.col("posicao").isNull(), F.col("pagina")),
        ]
        parsed = explode_pages(pages, json_keys=json_keys)
        deduped = deduplicate_by_key(parsed, dedup_keys, source_order_columns(parsed))
        with staged(deduped) as deduped, store.update() as update:
            _replace_silver(
                update,
                clean_deduplicated(flatten(extract_records(deduped)), run_time),
                months,
            )
            _replace_report(
                update, CLEANING_REPORT_TABLE, _count_deduplicated(deduped), months
            )
            _replace_report(
                update, SKIPPED_PAGES_TABLE, extract_skipped_pages(deduped), months
            )
        _warn_on_missing_ids(store, months)
    return set(months)


def _count_deduplicated(deduped: DataFrame) -> DataFrame:
    n_records = F.sum("n_records")
    n_contracts = F.count("posicao")
    n_over_cap = F.count_if(over_cap(read_number("valor_global")))
    counts = deduped.groupBy("ano_mes").agg(
        n_records, n_records - n_contracts, n_over_cap, n_contracts - n_over_cap
    )
    return counts.toDF(*CLEANING_REPORT_SCHEMA.names).filter(F.col("records") > 0)


def _warn_on_missing_ids(store: TableStore, months: Collection[str]) -> None:
    """Warn when deduplication collapses a month to a single record.

    Records without an id count as one contract, so a wrong JSON key drops nearly the whole month.
    """
    is_collapsed = (F.col("duplicates") > 0) & (
        F.col("duplicates") == F.col("records") - 1
    )
    report = store.read(CLEANING_REPORT_TABLE).filter(
        F.col("ano_mes").isin(*months) & is_collapsed
    )
    for month, n_records in sorted(report.select("ano_mes", "records").collect()):
        log.warning(
            "all %d records of month %s have the same id or none; check the id's JSON key",
            n_records,
            month,
        )


def adopt(store: TableStore, silver: DataFrame) -> None:
    """Import months missing from the store from an existing silver table, without recleaning."""
    missing = silver.filter(~_is_stored(store, MONTH_COLUMN))
    if month_counts := count_rows_by_month(missing, MONTH_COLUMN):
        with store.update() as update:
            _replace_silver(update, missing, month_counts)


def resume(
    store: TableStore,
    pages: DataFrame,
    run_time: datetime,
    json_keys: JsonKeys | None = None,
) -> DataFrame:
    """Clean only the months missing from silver.

    Returns every month with its ``action``: ``kept``, ``cleaned``, or ``empty`` if its pages
    contain no records.
    """
    stored_months = store.months(SILVER_TABLE)
    new_months = build(
        store, pages.filter(~_is_stored(store, "ano_mes")), run_time, json_keys
    )

    record_counts = store.read(CLEANING_REPORT_TABLE, CLEANING_REPORT_SCHEMA).select(
        F.col("ano_mes").alias(MONTH_COLUMN), "records"
    )
    action = (
        F.when(F.col(MONTH_COLUMN).isin(*stored_months), "kept")
        .when(F.col("records") > 0, "cleaned")
        .otherwise("empty")
    )
    months = strings_to_df(store.spark, MONTH_COLUMN, stored_months | new_months).join(
        record_counts, MONTH_COLUMN, "left"
    )
    return months.select(MONTH_COLUMN, action.alias("action"))


def _build_refresh_plan(
    store: TableStore, records: DataFrame, now: datetime
) -> DataFrame:
    """Choose each month's refresh action by comparing its record count with the cleaning report."""
    previous_counts = store.read(CLEANING_REPORT_TABLE, CLEANING_REPORT_SCHEMA).select(
        "ano_mes", F.col("records").alias("seen")
    )
    n_late = F.col("records") - null_to_zero("seen")
    action = (
        F.when(F.col("seen").isNull(), "new")
        .when(n_late == 0, "unchanged")
        .when(in_look_back_window(now), "rebuilt")
        .otherwise("frozen")
    )
    return (
        records.groupBy("ano_mes")
        .agg(record_count(records).alias("records"))
        .join(previous_counts, "ano_mes", "left")
        .select(
            "ano_mes", action.alias("action"), n_late.alias("late_records"), "records"
        )
    )


def _stale_months(plan: DataFrame) -> dict[str, int]:
    stale = plan.filter(F.col("action").isin("new", "rebuilt"))
    return dict(stale.select("ano_mes", "records").collect())


def refresh(store: TableStore, records: DataFrame, now: datetime) -> DataFrame:
    """Refresh silver with late-arriving records.

    New months are cleaned, and months in the look-back window that gained records are rebuilt.
    Older months stay ``frozen``; their ``late_records`` counts the records that were not loaded.
    """
    plan = materialize(_build_refresh_plan(store, records, now))
    if stale := _stale_months(plan):
        with store.update() as update:
            _clean_records(
                update, records.filter(F.col("ano_mes").isin(*stale)), stale, now
            )
    return plan.drop("records")


def refresh_from_pages(
    store: TableStore,
    pages: DataFrame,
    now: datetime,
    json_keys: JsonKeys | None = None,
) -> None:
    """Refresh silver from raw pages, like :func:`refresh`. Frozen months are not parsed."""
    refreshable_pages = pages.filter(
        in_look_back_window(now) | ~_is_stored(store, "ano_mes")
    )
    records = page_records(refreshable_pages, ["numero_controle"])
    stale = _stale_months(_build_refresh_plan(store, records, now))
    build(store, pages.filter(F.col("ano_mes").isin(*stale)), now, json_keys)


def with_totals(months: DataFrame, store: TableStore) -> DataFrame:
    """Add each month's stored contract count and total value. The first column is the join key."""
    month_column = months.columns[0]
    totals = (
        read_stored_silver(store)
        .groupBy(F.col(MONTH_COLUMN).alias(month_column))
        .agg(
            F.count("*").alias("n_contratos"),
            F.sum(nan_to_null("valor_global")).alias("valor_total"),
        )
    )
    return months.join(totals, month_column, "left").fillna(
        0, ["n_contratos", "valor_total"]
    )
