"""Incrementally update the silver table from incoming pages, including late-arriving ones."""

from collections import Counter
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderhouse.operators.months import count_rows_by_month, repartition_by_month
from tenderhouse.operators.ranking import deduplicate_by_key
from tenderhouse.plans.cleaning import (
    cast_to_silver_schema,
    flatten,
    over_cap,
    source_order_columns,
)
from tenderhouse.plans.silver import SILVER_TABLE
from tenderhouse.runtime.frames import union
from tenderhouse.schemas import MONTH_COLUMN
from tenderhouse.sources.pages import JsonKeys, page_records
from tenderhouse.sources.store import Update
from tenderhouse.streaming.batches import start_stream

# Records over the amount cap are excluded from silver, but are needed to deduplicate later batches.
OVER_CAP_TABLE = "over_cap_records"


def _upsert_month_partitions(update: Update, batch_df: DataFrame) -> None:
    """Merge and deduplicate new and existing records, then overwrite the affected months."""
    store = update.store
    batch_month_counts = count_rows_by_month(batch_df, MONTH_COLUMN)
    existing_dfs = [
        store.read(name, batch_df.schema, batch_month_counts)
        for name in (SILVER_TABLE, OVER_CAP_TABLE)
    ]
    if "raw_id" not in existing_dfs[0].columns:
        raise ValueError(
            f"{store.uri} was written by the batch job; use another folder"
        )
    deduped_df = deduplicate_by_key(
        union([batch_df, *existing_dfs]),
        [MONTH_COLUMN, "raw_id"],
        source_order_columns(batch_df),
    )
    # A single late page rewrites its whole month, so include existing rows when sizing partitions.
    total_month_counts = Counter(batch_month_counts) + Counter(
        count_rows_by_month(existing_dfs[0], MONTH_COLUMN)
    )
    silver_df = repartition_by_month(
        deduped_df.filter(~over_cap()), MONTH_COLUMN, total_month_counts, "pagina"
    )
    update.replace_months(SILVER_TABLE, silver_df, MONTH_COLUMN, batch_month_counts)
    update.append(OVER_CAP_TABLE, batch_df.filter(over_cap()), MONTH_COLUMN)


def start(
    pages: DataFrame,
    location: str,
    run_time: datetime | None = None,
    every: str | None = None,
    json_keys: JsonKeys | None = None,
) -> StreamingQuery:
    """Maintain the silver table at ``location`` from a stream of pages.

    Each page is parsed once. There is no watermark: a record from a lower-numbered page replaces
    its stored duplicate even if it arrives months later, so the result matches a batch build. Rows
    are timestamped with ``run_time``, which defaults to the batch's processing time.
    """

    def apply_batch(update: Update, records_df: DataFrame) -> None:
        flattened_df = flatten(records_df).withColumn("raw_id", F.col("id"))
        _upsert_month_partitions(
            update, cast_to_silver_schema(flattened_df, run_time or datetime.now())
        )

    return start_stream(
        pages, location, apply_batch, every, partial(page_records, json_keys=json_keys)
    )
