"""Detect possible contract splitting directly from the raw feed.

Contract history is stored in a table with one row per contract rather than in per-group state, so
even very large groups are distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderhouse.functions.numbers import read_number
from tenderhouse.functions.text import text_or_null
from tenderhouse.operators.joins import lookup_join
from tenderhouse.operators.months import count_rows_by_month, repartition_by_month
from tenderhouse.operators.ranking import top_n_per_group
from tenderhouse.plans.cleaning import raw_fields
from tenderhouse.settings import AMOUNT_CAP, SPLITTING_THRESHOLD
from tenderhouse.sources.store import Update
from tenderhouse.streaming.batches import start_stream

ALERTS_TABLE = "splitting_alerts"
CONTRACT_ARRIVALS_TABLE = "sightings"

GROUP = ["orgao_entidade_id", "cnpj_contratada", "ano_mes"]


def sightings(feed: DataFrame) -> DataFrame:
    """Return arrivals with non-null contract, agency and supplier IDs and a valid amount."""
    raw_columns = raw_fields()
    key_columns = [
        text_or_null(raw_columns[name]).alias(name)
        for name in ("orgao_entidade_id", "cnpj_contratada", "id")
    ]
    amount = read_number("valor_global")
    valid_df = feed.filter((amount > 0) & (amount <= AMOUNT_CAP))
    return valid_df.select(*key_columns, "ano_mes", "recebido_em").dropna()


def _get_first_arrivals(seen: DataFrame) -> DataFrame:
    return seen.groupBy(*GROUP, "id").agg(F.min("recebido_em").alias("recebido_em"))


def _build_alerts(contracts_df: DataFrame, threshold: int) -> DataFrame:
    """Return groups with at least ``threshold`` contracts and the time each reached that count."""
    counts_df = contracts_df.groupBy(*GROUP).agg(
        F.count("recebido_em").alias("qtd_contratos")
    )
    earliest_df = top_n_per_group(
        contracts_df, GROUP, threshold, ["recebido_em"], "position"
    )
    return (
        counts_df.filter(F.col("qtd_contratos") >= threshold)
        .join(earliest_df.filter(F.col("position") == threshold), GROUP)
        .select(*GROUP, "qtd_contratos", F.col("recebido_em").alias("alerta_em"))
    )


def start(
    feed: DataFrame,
    location: str,
    threshold: int = SPLITTING_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per agency, supplier and month, recomputing only groups with new records.

    Arrivals and alerts are partitioned by month, and a batch reads and writes only its own months.
    """

    def apply_batch(update: Update, batch_df: DataFrame) -> None:
        store = update.store
        month_counts = count_rows_by_month(batch_df, "ano_mes")
        if ALERTS_TABLE in store.tables:
            affected_groups_df = batch_df.select(*GROUP).distinct()
            history_df = store.read(CONTRACT_ARRIVALS_TABLE, months=month_counts)
            arrivals_df = batch_df.unionByName(
                lookup_join(history_df, affected_groups_df, GROUP, "left_semi")
            )
            unchanged_df = store.read(ALERTS_TABLE, months=month_counts).join(
                affected_groups_df, GROUP, "left_anti"
            )
            alerts_df = unchanged_df.unionByName(
                _build_alerts(_get_first_arrivals(arrivals_df), threshold)
            )
        else:
            alerts_df = _build_alerts(batch_df, threshold)
        update.replace_months(
            ALERTS_TABLE,
            alerts_df.hint("rebalance", "ano_mes"),
            "ano_mes",
            month_counts,
        )
        update.append(
            CONTRACT_ARRIVALS_TABLE,
            repartition_by_month(batch_df, "ano_mes", month_counts, "id"),
            "ano_mes",
        )

    return start_stream(
        sightings(feed), location, apply_batch, every, prepare=_get_first_arrivals
    )
