"""Test sketch estimates against exact counts."""

import random
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from dropsift.operators import records, sketches
from dropsift.plans import summaries
from dropsift.plans.namespaces import DEV
from dropsift.sources.store import Store
from tests.builders import at_hour, make_table_df, collect_rows, save, make_df


def test_rolling_distinct_estimates_are_within_tolerance(spark):
    rng = random.Random(7)
    scans = [
        ("big", f"n{rng.randrange(60_000)}", rng.choice([0, 1, 20, 30, 31, 70]))
        for _ in range(90_000)
    ]
    scans += [
        ("tiny", "", 3),
        ("tiny", "", 4),
        ("tiny", "A", 4),
        ("tiny", "a", 4),
        ("tiny", None, 5),
    ]
    scans_df = make_table_df(
        spark,
        "domain_scans",
        [
            {"feed": f, "name": n, "scanned_at": at_hour(24 * day)}
            for f, n, day in scans
        ],
    )

    estimates = collect_rows(sketches.estimate_rolling_distinct_names(scans_df))
    assert len(estimates) == 8
    for feed, scan_date, daily_estimate, window_estimate in estimates:
        end_day = (scan_date - at_hour(0).date()) // timedelta(days=1)
        for estimate, start_day in (
            (daily_estimate, end_day),
            (window_estimate, end_day - 30),
        ):
            exact_count = len(
                {
                    n
                    for f, n, day in scans
                    if f == feed and n is not None and start_day <= day <= end_day
                }
            )
            assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_finds_heavy_hitters_among_many_rare_names(spark):
    names = (
        ["hot"] * 100_000
        + [""] * 301
        + [f"near{n}" for n in range(100, 400, 10) for _ in range(n)]
    )
    names += [f"rare{n}" for n in range(300_000 - len(names))]
    random.Random(8).shuffle(names)
    exact_counts = Counter(names)
    estimates = dict(
        sketches.estimate_frequent_checks(
            make_df(spark, "name string", zip(names))
        ).collect()
    )
    assert {name for name, count in exact_counts.items() if count >= 300} <= set(
        estimates
    )
    assert all(
        exact_counts[name] >= 150 and abs(count - exact_counts[name]) <= 150
        for name, count in estimates.items()
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(
    spark, tmp_path, store_path
):
    name_col = F.when(F.col("id") > 0, F.format_string("n%d", "id")).otherwise("")
    stored_df = spark.range(200_000).select(name_col.alias("name"))
    with Store(spark, store_path).transaction() as transaction:
        DEV.upsert(transaction, records.make_domains(stored_df))
    summaries.summarise_names(spark, store_path, str(tmp_path / "summary"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "summary").iterdir())
        < 3.5 * 200_000
    )

    known_names = ["", *(f"n{n}" for n in range(1, 200_000, 10))]
    new_names = [f"N{n}" for n in range(20_000)]
    scans_path = save(
        tmp_path,
        "domain_scans",
        [{"name": name} for name in [*known_names, *new_names, *new_names, None]],
    )
    probe_results = collect_rows(
        summaries.probe_names(spark, str(tmp_path / "summary"), scans_path)
    )
    assert [name for name, _ in probe_results] == sorted(known_names + new_names)
    maybe_stored = dict(probe_results)
    assert all(maybe_stored[name] for name in known_names)
    assert sum(maybe_stored[name] for name in new_names) < 0.01 * len(new_names)
