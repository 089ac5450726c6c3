"""Validate raw records as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderhouse.functions.dates import month_label
from tenderhouse.quality.rules import broken_rules
from tenderhouse.quality.suites import TOLERANT_SUITE, with_id
from tenderhouse.runtime.scratch import materialize
from tenderhouse.sources.store import TableStore, Update
from tenderhouse.streaming.batches import start_stream

DAILY_COUNTS_TABLE = "daily_violations"
QUARANTINE_TABLE = "quarantine"
SEEN_RECORDS_TABLE = "records_seen"

# Maps each rule to its violation count column.
COUNT_COLUMN_BY_RULE = {
    "id_not_null": "id_null",
    "cnpj_format": "bad_cnpj",
    "valor_global_range": "bad_valor",
    "tipo_pessoa_set": "bad_tipo_pessoa",
    "ano_contrato_range": "bad_ano",
}


def _drop_redelivered_records(store: TableStore, arrived: DataFrame) -> DataFrame:
    """Drop records already processed in an earlier batch.

    Redelivered records keep their original arrival time, so only the batch's days need to be read.
    """
    if SEEN_RECORDS_TABLE not in store.tables:
        return arrived
    month_by_day = dict(arrived.select("dia", "mes").distinct().collect())
    seen_df = store.read(SEEN_RECORDS_TABLE, months=set(month_by_day.values())).filter(
        F.col("dia").isin(*month_by_day)
    )
    return materialize(arrived.join(seen_df, "ordem", "left_anti"))


def _count_and_quarantine(update: Update, arrived: DataFrame) -> None:
    day = F.to_date("recebido_em")
    month = month_label(F.col("recebido_em"))
    new_records_df = _drop_redelivered_records(
        update.store, arrived.withColumns({"dia": day, "mes": month})
    )
    is_invalid = F.col("offender").isNotNull()
    flags_df = new_records_df.select(
        "dia",
        F.lit(1).cast("bigint").alias("n_records"),
        *[
            F.array_contains("broken_rules", rule).cast("bigint").alias(count_column)
            for rule, count_column in COUNT_COLUMN_BY_RULE.items()
        ],
        is_invalid.cast("bigint").alias("bad_records"),
    )
    combined_df = flags_df.unionByName(
        update.store.read(DAILY_COUNTS_TABLE, flags_df.schema)
    )
    sum_exprs = [F.sum(name).alias(name) for name in flags_df.columns[1:]]
    update.replace(DAILY_COUNTS_TABLE, combined_df.groupBy("dia").agg(*sum_exprs))
    update.append(
        QUARANTINE_TABLE,
        new_records_df.filter(is_invalid)
        .select("offender.*", "broken_rules")
        .hint("rebalance"),
    )
    seen_df = new_records_df.select("mes", "dia", "ordem").hint("rebalance", "mes")
    update.append(
        SEEN_RECORDS_TABLE, seen_df.sortWithinPartitions("mes", "dia", "ordem"), "mes"
    )


def start(feed: DataFrame, location: str, every: str | None = None) -> StreamingQuery:
    """Maintain violation counts per arrival day and quarantine each invalid record once.

    A record can be redelivered at any time, so a watermark cannot bound the deduplication state.
    The sequence numbers of processed records are stored in a table instead.
    """
    # Shuffle the full payload only for invalid records.
    invalid_record = F.when(F.size("broken_rules") > 0, F.struct(*feed.columns))
    validated_df = (
        with_id(feed)
        .withColumn("broken_rules", broken_rules(TOLERANT_SUITE.rules))
        .select(
            "ordem", "recebido_em", "broken_rules", invalid_record.alias("offender")
        )
    )
    return start_stream(
        validated_df,
        location,
        _count_and_quarantine,
        every,
        lambda batch_df: batch_df.distinct(),
    )
