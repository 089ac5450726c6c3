"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from tenderhouse.catalog import QUERIES
from tenderhouse.charts import silver as silver_charts
from tenderhouse.operators.joins import bounded_lookup_join
from tenderhouse.plans.cleaning import clean
from tenderhouse.quality import profiles
from tenderhouse.runtime.sizing import ensure_parallelism
from tenderhouse.sources.pages import page_records
from tenderhouse.sources.tables import read_table
from tests.builders import NOW, make_df_from_columns, collect_sorted_tuples

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("analytics", "charts", "quality")
    and "output" not in query.__annotations__
]


def get_formatted_plan(df) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_in_memory_percentile(
    spark, small_dir, name
):
    forbidden = r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|[ \[_](percentile|median)\("
    assert not re.search(forbidden, get_formatted_plan(QUERIES[name](spark, small_dir)))


@pytest.mark.parametrize("name", ["yearly_by_type", "monthly_series"])
def test_year_and_amount_filters_are_pushed_down_and_columns_pruned(
    spark, small_dir, name
):
    plan = get_formatted_plan(QUERIES[name](spark, small_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert "LessThan(data_assinatura,2027-01-01" in pushed_filters
    assert re.search(r"GreaterThan\w*\(valor_global", pushed_filters)
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") <= 3


def test_cleaning_parses_once_and_deduplicates_before_shuffling_records(
    spark, small_dir
):
    plan = get_formatted_plan(
        clean(page_records(read_table(spark, small_dir, "paginas_brutas")), NOW)
    )
    assert plan.count("from_json(StructField(values") == 1
    operators = re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert operators == ["Exchange", "WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_ensure_parallelism_repartitions_only_small_inputs_with_few_partitions(spark):
    assert "Exchange" in get_formatted_plan(
        ensure_parallelism(spark.range(0, 1000, 1, 1), "id")
    )
    assert "Exchange" not in get_formatted_plan(
        ensure_parallelism(spark.range(1000), "id")
    )
    assert "Exchange" not in get_formatted_plan(
        ensure_parallelism(spark.range(0, 10**12, 1, 1), "id")
    )


def test_bounded_lookup_join_does_not_shuffle_large_table_for_small_input(spark):
    lookup_df = spark.range(5_000_000).withColumn("twice", F.col("id") * 2)
    joined_df = bounded_lookup_join(
        make_df_from_columns(spark, id=[7, 7, -1, None]), lookup_df, ["id"]
    )
    assert "hashpartitioning" not in get_formatted_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == [
        (None, None),
        (-1, None),
        (7, 14),
        (7, 14),
    ]


def test_month_filter_prunes_store_partitions(spark, store):
    with store.update() as update:
        update.append(
            "t",
            make_df_from_columns(spark, month=["202401", "202402"], n=[1, 2]),
            "month",
        )
    assert re.search(
        r"PartitionFilters: .*202402",
        get_formatted_plan(store.read("t").where("month = '202402'")),
    )


def count_table_scans(job, df) -> float:
    """Return the number of times ``job`` scans ``df``, measured as rows read / row count."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema)).collect()
    return rows_read.value / df.count()


@pytest.mark.parametrize(
    ("job", "at_most"),
    [
        (lambda store, silver_df: silver_charts.refresh(store, silver_df, NOW), 5),
        (profiles.write_report, 4),
    ],
)
def test_jobs_stay_within_silver_scan_limit(spark, small_dir, store, job, at_most):
    silver_df = read_table(spark, small_dir, "contratos_silver")
    assert 1 <= count_table_scans(lambda df: job(store, df), silver_df) <= at_most
