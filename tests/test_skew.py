"""Test running values, lookup joins and quantiles on heavily skewed keys."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from dropsift.operators import quantiles, skew
from dropsift.sources.scratch import cached, materialize
from tests.builders import get_executed_plan, sort_rows, collect_rows, make_df


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    keys = ["hot"] * 6 + [None, None, "a", ""]
    return [
        (
            rng.choice(keys) if n % 7 else f"cold{n // 20}",
            n,
            rng.randint(-3, 9) if rng.random() < 0.05 else None,
        )
        for n in rng.sample(range(3000), 3000)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("row_estimate", [None, 0, 10**13])
def test_running_values_match_reference_for_any_range_boundaries(
    spark, rows, keys, row_estimate
):
    state, expected = {}, []
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        total, last_value = state.get(key if keys else None, (0, None))
        expected.append((key, position, value, total, last_value))
        state[key if keys else None] = (
            total + (value or 0),
            last_value if value is None else value,
        )

    result_df = skew.with_running_values(
        make_df(spark, "key string, place int, value int", rows),
        keys,
        ["place"],
        totals={"total": F.col("value")},
        previous={"last": F.col("value")},
        row_estimate=row_estimate,
    )
    assert collect_rows(result_df) == sort_rows(expected)


def test_running_values_on_file_source_with_max_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(skew, "CHUNK_ROWS", 1)
    input_df = materialize(
        spark.range(2 * skew.MAX_CUTS).withColumn("key", F.lit("hot"))
    )
    result_df = skew.with_running_values(
        input_df, ["key"], ["id"], totals={"before": F.lit(1)}
    )
    assert result_df.filter("before = id").count() == 2 * skew.MAX_CUTS


@pytest.mark.parametrize("count", [0, 3000])
def test_running_values_on_cached_input_compute_range_boundaries_once(
    spark, rows, count
):
    def with_running_count(df):
        return skew.with_running_values(
            df, ["key"], ["value", "place"], totals={"before": F.lit(1)}
        )

    input_df = materialize(
        make_df(spark, "key string, place int, value int", rows[:count])
    )
    expected = collect_rows(with_running_count(input_df))
    with cached(input_df):
        result_df = with_running_count(input_df)
        assert (
            get_executed_plan(result_df).count("InMemoryTableScan") <= 2
            and collect_rows(result_df) == expected
        )


def test_running_values_distribute_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_df = spark.range(200_000).withColumn("key", F.lit("hot"))
    result_df = skew.with_running_values(
        input_df, ["key"], ["id"], totals={"before": F.lit(1)}
    )
    partition_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(F.col("before") != F.col("id"))
    )
    assert all(
        count < 80_000 and mismatches == 0
        for _, count, mismatches in partition_stats_df.collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_with_aggregate_splits_skewed_partition(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    skewed_df = spark.range(300_000).select(
        "id", F.greatest("id", F.lit(280_000)).alias("key")
    )
    joined_df = skew.lookup_join(
        skewed_df, skewed_df.groupBy("key").count().filter("key < 299000"), ["key"], how
    )
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())


def test_lookup_join_matches_null_keys(spark):
    lookup_df = make_df(
        spark, "a string, b int, value int", [("x", None, 1), ("x", 1, 2)]
    )
    assert collect_rows(
        skew.lookup_join(lookup_df.drop("value"), lookup_df, ["a", "b"])
    ) == collect_rows(lookup_df)


def test_salted_join_matches_unsalted_join(spark, rows):
    skewed_df = make_df(spark, "key string, place int, value int", rows + rows[:50])
    keys_df = make_df(
        spark,
        "key string, turn int",
        [("hot", 1), ("hot", 2), ("cold3", 3), (None, 4), ("absent", 5)],
    )
    assert collect_rows(skew.salted_join(keys_df, skewed_df, "key")) == collect_rows(
        keys_df.join(skewed_df, "key")
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(80_000).withColumn("key", F.greatest("id", F.lit(79_000)))
    joined_df = skew.salted_join(
        spark.range(79_000, 80_000).toDF("key"), skewed_df, "key"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 15_000


def test_quantiles_are_exact(spark, rows):
    values_by_key = {}
    for key, _, value in rows:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    input_df = make_df(spark, "key string, place int, value int", rows)
    assert collect_rows(
        quantiles.compute_medians(input_df, ["key"], "value")
    ) == sort_rows(
        (key, len(values), statistics.median(values))
        for key, values in values_by_key.items()
    )
    assert collect_rows(
        quantiles.compute_percentiles(input_df, ["key"], "value", [0, 25, 99, 100])
    ) == sort_rows(
        (
            key,
            pct,
            len(values),
            sorted(values)[max(math.ceil(len(values) * pct / 100) - 1, 0)],
        )
        for key, values in values_by_key.items()
        for pct in (0, 25, 99, 100)
    )
