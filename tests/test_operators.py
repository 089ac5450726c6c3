"""Test the generic operators against plain Python and NumPy reference results."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderhouse.operators import joins
from tenderhouse.operators.components import connected_components, build_edges_by_key
from tenderhouse.operators.histogram import equal_width_histogram
from tenderhouse.operators.months import count_rows_by_month, repartition_by_month
from tenderhouse.operators.quantiles import box_statistics, interpolate, summarize
from tenderhouse.operators.ranking import (
    deduplicate_by_key,
    with_running_total,
    with_sequential_id,
)
from tests.builders import make_df_from_columns, collect_sorted_tuples

QUANTILES = {"p0": 0, "p5": 0.05, "p50": 0.5, "p99": 0.99, "p100": 1}


@pytest.fixture
def many_tasks(spark):
    """Return a session without partition coalescing or auto-broadcast, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("few_groups", [True, False])
def test_summary_statistics_are_exact(many_tasks, few_groups):
    rng = Random(1)
    groups = {
        "long tail": [rng.lognormvariate(8, 3) for _ in range(2000)],
        "one bucket": [1000 + rng.random() / 100 for _ in range(300)],
        "hot value": [5.0] * 500 + [rng.uniform(-50, 50) for _ in range(501)],
        "far apart": [-1e150, 0.0, 1e-300, 1e150],
        None: [0.1, 0.1, 0.1],
    }
    pairs = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = make_df_from_columns(
        many_tasks, g=[g for g, _ in pairs], x=[x for _, x in pairs]
    )
    summary = summarize(df, "x", QUANTILES, ["g"], few_groups)
    summary = summary.select(
        "g", "n", "minimum", "maximum", "stddev", *map(interpolate, QUANTILES)
    ).collect()
    assert len(summary) == len(groups)
    for group, *stats in summary:
        x = np.array(groups[group])
        expected = [
            len(x),
            x.min(),
            x.max(),
            x.std(ddof=1),
            *np.quantile(x, list(QUANTILES.values())),
        ]
        assert stats == pytest.approx(expected, rel=1e-9)


def test_value_exactly_on_iqr_fence_is_not_an_outlier(spark):
    amounts = [Decimal(text) for text in ("0.10", "0.10", "0.20", "0.30", "0.60")]
    df = make_df_from_columns(
        spark,
        g=["on"] * 5 + ["beyond"] * 5,
        x=[*amounts, *amounts[:4], Decimal("0.61")],
    )
    actual = collect_sorted_tuples(
        box_statistics(df, "x", ["g"]), "g", "whisker_high", "outliers"
    )
    assert actual == [("beyond", 0.3, 1), ("on", 0.6, 0)]


@pytest.mark.parametrize(
    "values", [[i / 10 for i in range(31)], [2.0, 2.0], [-1.0, 7.5]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 30)
    actual = collect_sorted_tuples(
        equal_width_histogram(
            make_df_from_columns(spark, x=[*values, None]), F.col("x"), 30
        )
    )
    assert actual == list(zip(range(1, 31), edges, edges[1:], counts))


def test_sequential_ids_have_no_gaps_regardless_of_key_distribution(many_tasks):
    rng = Random(2)
    positions = rng.sample(range(10_000), 6000) + [-(2**62), 2**62, 2**62 + 1]
    keys = [
        (rng.choice(["202401", "202403", "202403", "202402"]), position)
        for position in positions
    ]
    df = make_df_from_columns(many_tasks, month=[m for m, _ in keys], place=positions)
    numbered_df = with_sequential_id(df, "serial", ["month", "place"], after=10)
    expected = [(row_id, *key) for row_id, key in enumerate(sorted(keys), 11)]
    assert collect_sorted_tuples(numbered_df, "serial", "month", "place") == expected


def test_running_total_is_correct_across_range_partitions_and_ties(many_tasks):
    amounts = [7] * 200 + list(range(300))
    df = make_df_from_columns(many_tasks, key=range(500), amount=amounts)
    actual_df = with_running_total(df, "amount", [F.desc("amount"), "key"])
    sorted_keys = sorted(range(500), key=lambda key: (-amounts[key], key))
    running_totals = accumulate(amounts[key] for key in sorted_keys)
    expected = list(
        zip(range(1, 501), sorted_keys, running_totals, [sum(amounts)] * 500)
    )
    assert (
        collect_sorted_tuples(actual_df, "rank", "key", "running_total", "grand_total")
        == expected
    )


def test_deduplicate_by_key_treats_null_as_a_key(spark):
    df = make_df_from_columns(spark, key=["a", "a", None, None], place=[2, 1, 4, 3])
    assert collect_sorted_tuples(deduplicate_by_key(df, ["key"], ["place"])) == [
        (None, 3),
        ("a", 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(many_tasks, how):
    key_col = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = many_tasks.range(0, 3000, 1, 12).withColumn("key", key_col)
    lookup_df = many_tasks.range(0, 3000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("v")
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_ids = {
        partition_id
        for key, partition_id in joined_df.select(
            "key", F.spark_partition_id()
        ).collect()
        if key == 0
    }
    assert len(partition_ids) > 2


def test_lookup_join_broadcasts_only_within_threshold(spark, many_tasks):
    def get_join_plan(session) -> str:
        joined_df = joins.lookup_join(
            session.range(100),
            session.range(90, 100_000).withColumn("v", F.lit(1)),
            ["id"],
        )
        assert joined_df.filter("v = 1").count() == 10
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "_salt" not in get_join_plan(spark)
    assert "_salt" in get_join_plan(many_tasks)


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = joins.bloom_prefilter(
        spark.range(100_000), spark.range(0, 10**6, 10), "id"
    )
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_100
    )


def test_repartition_by_month_splits_only_large_months(many_tasks):
    month_col = F.when(F.col("id") < 1000, "small").otherwise("large")
    df = many_tasks.range(100_000).withColumn("month", month_col)
    repartitioned_df = repartition_by_month(
        df, "month", count_rows_by_month(df, "month"), "id"
    )
    month_partitions = {
        tuple(row)
        for row in repartitioned_df.select("month", F.spark_partition_id()).collect()
    }
    partition_counts = Counter(month for month, _ in month_partitions)
    assert partition_counts["small"] == 1 and partition_counts["large"] > 4


def test_connected_components_on_path_star_and_random_graphs(many_tasks):
    rng = Random(3)
    path_nodes = rng.sample(range(150), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(500, leaf) for leaf in range(300, 700)],
        *[(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)],
    ]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    edges_df = make_df_from_columns(
        many_tasks, node=[a for a, _ in edges], other=[b for _, b in edges]
    )
    assert (
        collect_sorted_tuples(connected_components(edges_df, chunk_edges=40))
        == expected
    )


def test_shared_key_produces_one_edge_per_node(spark):
    nodes_df = make_df_from_columns(
        spark, node=range(103), key=["hot"] * 100 + ["alone", None, None]
    )
    assert collect_sorted_tuples(build_edges_by_key(nodes_df)) == [
        (node, 0) for node in range(100)
    ]
