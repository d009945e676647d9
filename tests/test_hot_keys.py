"""Test the operators that replace per-group window functions against brute-force results on skewed data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.asof import as_of_join
from shelfcast.operators.keyed import split_hot_keys
from shelfcast.operators.movements import (
    RISK_COLUMNS,
    build_anomaly_features,
    score_movement_risk,
    profile_movements,
)
from shelfcast.operators.panel import (
    deduplicate_hot_key_demand,
    build_demand_series,
    build_parts_metadata,
)
from shelfcast.operators.quantiles import higher_quantile, linear_quantile, rank_values
from shelfcast.operators.running import OrderedGroups
from tests.support import (
    LARGE_DATA_OPTIONS,
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    session_options,
    make_input_table,
)

SCHEMA = "key string, place int, value double"


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 8 + [f"key{i}" for i in range(30)]
    return [
        (rng.choice(keys), position, rng.choice([None, 0.0, rng.uniform(-9, 9)]))
        for position in range(600)
    ]


@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_running_aggregates_match_sequential_scan(spark, skewed_rows, blocks):
    seen, expected = defaultdict(list), []
    for key, position, value in skewed_rows:
        expected.append(
            (
                key,
                position,
                value,
                float(sum(seen[key])),
                seen[key][-1] if seen[key] else None,
            )
        )
        seen[key] += [] if value is None else [value]

    value = F.col("value")
    groups = OrderedGroups.of(
        make_df(spark, SCHEMA, skewed_rows), ["key"], ["place"], blocks
    )
    scanned = groups.scan(
        sums={"before": value}, lasts={"previous": value}, totals={"total": value}
    )
    assert_same_rows(
        scanned.rows, [(*row, float(sum(seen[row[0]]))) for row in expected]
    )


def test_hot_key_is_split_into_balanced_blocks(spark, skewed_rows):
    groups = OrderedGroups.of(
        make_df(spark, SCHEMA, skewed_rows), ["key"], ["place"], blocks=10
    )
    max_block_size = (
        groups.blocked.groupBy("ordered_block").count().agg(F.max("count")).first()[0]
    )
    assert max_block_size <= 1.5 * len(skewed_rows) / 10


def test_exact_quantiles_match_numpy(spark, skewed_rows):
    values_by_key = defaultdict(list)
    for key, _, value in skewed_rows:
        values_by_key[key] += [] if value is None else [value]
    expected = [
        (
            (key, np.quantile(values, 0.9, method="higher"), np.quantile(values, 0.25))
            if values
            else (key, None, None)
        )
        for key, values in values_by_key.items()
    ]
    with session_options(spark, LARGE_DATA_OPTIONS):
        ranked_df = rank_values(make_df(spark, SCHEMA, skewed_rows), ["key"])
        assert_same_rows(
            ranked_df.groupBy("key").agg(higher_quantile(0.9), linear_quantile(0.25)),
            expected,
        )


def test_higher_quantile_of_one_to_ten_is_ten(spark):
    ranked_df = rank_values(spark.range(1, 11).selectExpr("double(id) as value"), [])
    assert ranked_df.agg(higher_quantile(0.9)).first()[0] == 10


def test_split_hot_keys_isolates_hot_keys_and_preserves_all_rows(spark, skewed_rows):
    df = make_df(spark, SCHEMA, skewed_rows)
    non_hot_df, hot_df = split_hot_keys(df, "key", limit=100)
    assert {row.key for row in hot_df.collect()} == {"hot"}
    assert_same_rows(non_hot_df.unionByName(hot_df), skewed_rows)
    assert split_hot_keys(df, "key", limit=600)[1] is None


@pytest.mark.parametrize(
    ("hot_key_rows", "gathered"), [(0, 10), (100, 35), (1000, 300)]
)
def test_demand_series_keeps_latest_daily_line_and_deduplicates_hot_keys_first(
    spark, hot_key_rows, gathered
):
    line_nos = random.Random(3).sample(range(300), 300)
    lines = [
        ("hot" if i >= 30 else "calm", day(i % 5), float(i), 0, None, line_no)
        for i, line_no in enumerate(line_nos)
    ]
    latest_quantities = {
        line[:2]: line[2] for line in sorted(lines, key=lambda line: line[-1])
    }
    deduped_df = deduplicate_hot_key_demand(
        make_input_table(spark, "demand_history", lines), hot_key_rows
    )
    days = [*map(day, range(5))]
    series = build_demand_series(
        deduped_df, build_parts_metadata(make_input_table(spark, "part_master", []))
    ).collect()
    assert deduped_df.count() == gathered
    assert {row.part_id: (row.dates, row.quantities) for row in series} == {
        part_id: (days, [latest_quantities[part_id, date] for date in days])
        for part_id in ("hot", "calm")
    }


@pytest.mark.parametrize("bucket_days", [1, 16])
def test_as_of_join_matches_brute_force_lookup(spark, bucket_days):
    rng = random.Random(2)
    keys = ["hot"] * 4 + ["a", "b", None]

    def sample_timestamp():
        return rng.choice(
            [None, *[make_timestamp(hours=12 * rng.randrange(-100, 100))] * 20]
        )

    events = [
        (event_id, rng.choice([*keys, "new"]), sample_timestamp())
        for event_id in range(400)
    ]
    facts = [
        (rng.choice(keys), sample_timestamp(), line_no, rng.choice([None, line_no]))
        for line_no in range(60)
    ]

    def find_latest_fact(key, event_time):
        candidates = [
            fact for fact in facts if key and event_time and fact[0] == key and fact[1]
        ]
        within_ttl = [
            fact[1:]
            for fact in candidates
            if timedelta(0) <= event_time - fact[1] <= timedelta(days=5)
        ]
        return max(within_ttl)[::2] if within_ttl else (None, None)

    joined_df = as_of_join(
        make_df(spark, "event int, key string, at timestamp_ntz", events),
        make_df(spark, "key string, since timestamp_ntz, line int, value int", facts),
        "key",
        "at",
        "since",
        ttl_days=5,
        tie_breakers=["line"],
        bucket_days=bucket_days,
    )
    assert_same_rows(
        joined_df, [(*event, *find_latest_fact(*event[1:])) for event in events]
    )


def test_as_of_join_uses_aqe_skew_join_for_hot_bucket(spark):
    ids_df = spark.range(20_000, numPartitions=8)
    events_df = ids_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id) as key", "localtimestamp() as at"
    )
    facts_df = spark.range(100).selectExpr(
        "id as key", "current_date() as since", "id as line"
    )
    skew_join_options = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_options(spark, LARGE_DATA_OPTIONS | skew_join_options):
        joined_df = as_of_join(events_df, facts_df, "key", "at", "since", 5, ["line"])
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
