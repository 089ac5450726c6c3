"""Maintain each agency's current name, unit and total spend from a stream of silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderhouse.functions.numbers import nan_to_null, null_to_zero
from tenderhouse.operators.merge import upsert
from tenderhouse.plans.cleaning import over_cap
from tenderhouse.plans.dimensions import AGENCIES
from tenderhouse.runtime.session import temporary_settings
from tenderhouse.schemas import MONTH_COLUMN
from tenderhouse.sources.store import Update
from tenderhouse.streaming.batches import start_stream

AGENCY_TABLE = "agencies"

# A stream opens one state store per shuffle partition. There are only a few thousand agencies
# regardless of contract volume, so a typical cluster setting would only add checkpoint files.
STATE_STORE_PARTITIONS = "8"


def aggregate_agency_state(silver: DataFrame) -> DataFrame:
    """Aggregate the stream into one state row per agency.

    All aggregations are commutative, so the result does not depend on arrival order.
    """
    # Select the first row of the latest month. Bitwise NOT reverses the sort order and, unlike
    # negation, never overflows.
    sort_key = F.struct(MONTH_COLUMN, F.bitwise_not("ordem"))
    agency_attributes = F.struct("orgao_entidade_nome", "nome_unidade", MONTH_COLUMN)
    positive_amount = F.when(nan_to_null("valor_global") > 0, F.col("valor_global"))
    return (
        silver.withColumn(AGENCIES.key, AGENCIES.key_source.read())
        .filter(~over_cap() & F.col(AGENCIES.key).isNotNull())
        .groupBy(AGENCIES.key)
        .agg(
            F.max_by(agency_attributes, sort_key).alias("current"),
            F.count(positive_amount).alias("qtd_contratos"),
            null_to_zero(F.sum(positive_amount)).alias("valor_total"),
        )
        .select("*", "current.*")
        .select(
            AGENCIES.key,
            *[
                AGENCIES.attributes[name].read().alias(name)
                for name in ("nome_orgao", "nome_unidade")
            ],
            F.col(MONTH_COLUMN).alias("ultimo_mes"),
            "qtd_contratos",
            "valor_total",
        )
    )


def _upsert_agencies(update: Update, changed: DataFrame) -> None:
    existing_df = update.store.read(AGENCY_TABLE, changed.schema)
    update.replace(
        AGENCY_TABLE, upsert(existing_df, changed, AGENCIES.key).drop("change")
    )


def start(silver: DataFrame, location: str, every: str | None = None) -> StreamingQuery:
    """Maintain the agency table at ``location``. An older month never overwrites a newer one."""
    with temporary_settings(
        silver.sparkSession, {"spark.sql.shuffle.partitions": STATE_STORE_PARTITIONS}
    ):
        return start_stream(
            aggregate_agency_state(silver), location, _upsert_agencies, every
        )
