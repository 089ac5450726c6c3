"""Per-category amount bounds, for detecting data entry errors that the fixed cap misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.operators.clipping import sigma_clip
from tenderhouse.plans.cleaning import has_plausible_amount


def amount_bounds(facts: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute each category's bounds by sigma clipping its log amounts until convergence."""
    plausible = facts.filter(has_plausible_amount())
    margin = sigmas * F.col("stddev")
    return sigma_clip(
        plausible, F.log10("valor_global"), ["categoria_processo"], sigmas
    ).select(
        "categoria_processo",
        "n",
        (F.col("n") - F.col("kept")).alias("n_outliers"),
        F.col("iterations").alias("rounds"),
        F.pow(10.0, F.col("mean") - margin).alias("limite_inferior"),
        F.pow(10.0, F.col("mean") + margin).alias("limite_superior"),
    )
