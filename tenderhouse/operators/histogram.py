"""Histograms with equal-width bins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.schemas import DOUBLE, INT, LONG, columns

HISTOGRAM_SCHEMA = columns(bin=INT, start=DOUBLE, end=DOUBLE, count=LONG)


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins. Each is ``[start, end)``, except the last, which is closed."""

    low: float
    high: float
    count: int

    @classmethod
    def between(cls, low: float | None, high: float | None, count: int) -> "Bins":
        """Create bins over a range. Equal bounds are padded by 0.5; missing bounds give no bins."""
        if low is None:
            return cls(0, 1, 0)
        return (
            cls(low - 0.5, high + 0.5, count) if low == high else cls(low, high, count)
        )

    @property
    def _width(self) -> float:
        return (self.high - self.low) / max(self.count, 1)

    def _edge(self, index: Column) -> Column:
        return F.when(index < self.count, index * self._width + self.low).otherwise(
            self.high
        )

    def index(self, x: Column) -> Column:
        """Return the zero-based bin index of a value."""
        # Floating-point division can be off by one bin near an edge, so check against the edges.
        estimate = F.floor((x - self.low) / self._width)
        index = (
            estimate
            - (x < self._edge(estimate)).cast(INT)
            + (x >= self._edge(estimate + 1)).cast(INT)
        )
        return F.least(index, F.lit(self.count - 1))

    def histogram(self, bin_counts: DataFrame) -> DataFrame:
        """Sum (:meth:`index`, count) rows per bin and fill empty bins with zero."""
        all_bins = bin_counts.sparkSession.range(0, self.count, 1, 1).withColumn(
            "count", F.lit(0)
        )
        bin_index = F.col("id")
        return (
            all_bins.union(bin_counts)
            .groupBy(bin_index)
            .agg(F.sum("count").alias("count"))
            .select(
                bin_index + 1, self._edge(bin_index), self._edge(bin_index + 1), "count"
            )
            .toDF(*HISTOGRAM_SCHEMA.names)
            .to(HISTOGRAM_SCHEMA)
        )


def equal_width_histogram(df: DataFrame, value: Column, n_bins: int) -> DataFrame:
    """Count a finite ``value`` in ``n_bins`` :class:`Bins` between its minimum and maximum."""
    values = df.select(value.cast(DOUBLE).alias("x")).dropna()
    bins = Bins.between(*values.agg(F.min("x"), F.max("x")).first(), n_bins)
    return bins.histogram(values.select(bins.index(F.col("x")), F.lit(1)))
