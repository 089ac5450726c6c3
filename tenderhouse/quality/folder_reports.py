"""Run the report stage on a plain folder of silver files, some of which may be corrupt."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.charts import silver as charts
from tenderhouse.functions.numbers import null_to_zero
from tenderhouse.quality import profiles
from tenderhouse.runtime.frames import union
from tenderhouse.runtime.scratch import materialize, scratch_scope
from tenderhouse.schemas import MONTH_COLUMN, SILVER_SCHEMA
from tenderhouse.sources.silver_files import (
    UNREADABLE_FILES_TABLE,
    SilverFolder,
    extract_month_from_path,
)
from tenderhouse.sources.store import TableStore

MONTHS_TABLE = "months"


def write_folder_reports(store: TableStore, location: str, today: date) -> DataFrame:
    """Publish the quality report, chart data and list of unreadable files in one snapshot.

    Returns a summary of every month that has a file: its ``state`` (``unreadable`` if any file
    is unreadable, otherwise ``empty`` or ``ok``) and the report metrics for its readable rows.
    """
    with scratch_scope():
        folder = SilverFolder(store.spark, location)
        silver = folder.rows()
        is_analysable = charts.is_analysable(today)
        counts = materialize(
            profiles.month_counts(
                silver,
                F.count_if(is_analysable).alias("chart_rows"),
                F.sum(F.when(is_analysable, F.col("valor_global"))).alias(
                    "valor_total"
                ),
            )
        )
        store.publish(
            {
                **profiles.build_report_sections(silver, counts),
                **charts.datasets_with_index(silver, today),
                UNREADABLE_FILES_TABLE: folder.unreadable(),
                MONTHS_TABLE: _summarize_months(counts, folder.files),
            }
        )
    return store.read(MONTHS_TABLE)


def _summarize_months(counts: DataFrame, files: DataFrame) -> DataFrame:
    is_unreadable = F.col("reason").isNotNull()
    unreadable_or_empty = files.filter(
        is_unreadable | (F.col("announced") == 0)
    ).select(
        extract_month_from_path().alias(MONTH_COLUMN),
        is_unreadable.alias("is_unreadable"),
    )
    n_missing = sum(
        F.col(profiles.missing_count_name(name)) for name in SILVER_SCHEMA.names
    )
    state = F.when(F.bool_or("is_unreadable"), "unreadable").when(
        F.sum("total_rows") > 0, "ok"
    )
    measures = (
        "total_rows",
        "valid_rows",
        "chart_rows",
        "valor_total",
        "missing_values",
    )
    return (
        union([counts.withColumn("missing_values", n_missing), unreadable_or_empty])
        .groupBy(MONTH_COLUMN)
        .agg(
            state.otherwise("empty").alias("state"),
            *[null_to_zero(F.sum(name)).alias(name) for name in measures],
        )
    )
