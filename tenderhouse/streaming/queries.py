"""Run the streaming jobs over a data directory with the ``availableNow`` trigger.

Each job reads the input files not yet processed into the store at ``output``, then stops and
returns its output table.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderhouse.plans.silver import read_stored_silver
from tenderhouse.runtime.scratch import scratch_folder
from tenderhouse.settings import AS_OF
from tenderhouse.sources.store import TableStore
from tenderhouse.sources.tables import stream_table
from tenderhouse.streaming import agencies, silver, splitting, validation


def _run_available_now(
    start: Callable[[DataFrame, str], StreamingQuery],
    stream_df: DataFrame,
    output: str | None,
) -> TableStore:
    location = output or scratch_folder(stream_df.sparkSession, "stream")
    start(stream_df, location).awaitTermination()
    return TableStore(stream_df.sparkSession, location)


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Refresh silver from new pages and return each row's source position, keys and amount."""
    pages_df = stream_table(spark, data_dir, "paginas_brutas")
    store = _run_available_now(
        partial(silver.start, run_time=run_time), pages_df, output
    )
    return read_stored_silver(store).select(
        "pagina", "posicao", "ano_mes_coleta", "id", "orgao_entidade_id", "valor_global"
    )


def stream_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return running counts of records and rule violations per arrival day."""
    store = _run_available_now(
        validation.start, stream_table(spark, data_dir, "contratos_brutos"), output
    )
    return store.read(validation.DAILY_COUNTS_TABLE)


def stream_splitting_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return agency-supplier pairs with 5+ contracts in a month, and when the fifth arrived."""
    store = _run_available_now(
        splitting.start, stream_table(spark, data_dir, "contratos_brutos"), output
    )
    return store.read(splitting.ALERTS_TABLE)


def stream_agency_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each agency's latest name, unit and total spend to date."""
    store = _run_available_now(
        agencies.start, stream_table(spark, data_dir, "contratos_silver"), output
    )
    return store.read(agencies.AGENCY_TABLE)
