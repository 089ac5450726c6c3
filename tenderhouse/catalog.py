"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tenderhouse.analytics import queries as analytics
from tenderhouse.charts import queries as charts
from tenderhouse.models import queries as models
from tenderhouse.plans import queries as plans
from tenderhouse.quality import queries as quality
from tenderhouse.sources import queries as sources
from tenderhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, plans, streaming, quality, analytics, charts, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
