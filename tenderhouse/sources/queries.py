"""Query entry points that run the sources against a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.functions.numbers import money_sum
from tenderhouse.schemas import MONTH_COLUMN
from tenderhouse.sources.paged_api import (
    SOURCE_MONTH_KEY,
    PagedApi,
    RecordedApi,
    download,
)
from tenderhouse.sources.store import output_store
from tenderhouse.sources.tables import read_table


def source_paged_api(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    api: PagedApi | None = None,
) -> DataFrame:
    """Return the records of every month in the request log that can be fully downloaded.

    Incomplete months are written to the ``failed_months`` table in ``output``. Responses are
    replayed from the log unless ``api`` is provided.
    """
    recorded_api = RecordedApi(read_table(spark, data_dir, "api_respostas"))
    api = api or recorded_api
    months = recorded_api.months()
    result = download(api, months)
    failed_months = months.join(result.months, SOURCE_MONTH_KEY, "left_anti")
    output_store(spark, output).publish({"failed_months": failed_months})
    return result.records()
