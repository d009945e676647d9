"""Test column functions against known values and Python reference implementations."""

from __future__ import annotations

import math
from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfcast.errors import InputError
from shelfcast.functions import (
    distributions,
    inventory,
    movements,
    numeric,
    scores,
    text,
    variants,
)
from tests.support import evaluate, make_df, session_options


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on rows of numeric arguments."""

    def apply_to_rows(function, *rows):
        names = [f"argument_{i}" for i in range(len(rows[0]))]
        return evaluate(
            spark,
            ", ".join(f"{name} double" for name in names),
            rows,
            function(*map(F.col, names)),
        )

    return apply_to_rows


def test_service_level_z():
    assert inventory.service_level_z(0.95) == approx(1.64485362695147)
    for level in (0, 1, nan):
        with pytest.raises(InputError):
            inventory.service_level_z(level)


def test_safety_stock_is_zero_for_invalid_inputs(apply):
    rows = [
        (1.5, 2, 9),
        (-1, 2, 9),
        (1.5, -2, 9),
        (1.5, nan, 9),
        (1.5, 2, 0),
        (1.5, 2, inf),
        (1.5, None, 9),
    ]
    assert apply(inventory.safety_stock, *rows) == [9, -6, 0, 0, 0, 0, 0]


def test_reorder_point_clamps_negative_terms_to_zero(apply):
    assert apply(inventory.reorder_point, (40, 12.5), (-4, 3), (4, -3)) == [52.5, 3, 4]


def test_economic_order_quantity_requires_positive_inputs(apply):
    rows = [
        (1000, 50, 2),
        (1000, 0, 2),
        (1000, 50, 0),
        (-1, 50, 2),
        (nan, 50, 2),
        (1000, 50, None),
    ]
    assert apply(inventory.economic_order_quantity, *rows) == [
        approx(math.sqrt(50_000)),
        *[None] * 5,
    ]


def test_stockout_risk(apply):
    rows = [(10, 2, 4, 35), (10, 2, 4, 40), (10, 0, 4, 39), (10, 0, 4, 40)]
    rows += [(10, 2, 0, 0), (10, 2, 4, 65), (0, 2, 4, -9)]
    assert apply(inventory.stockout_risk, *rows) == [
        approx(0.894350226333),
        0.5,
        1,
        0,
        0,
        0,
        0.5,
    ]


def test_stockout_risk_ignores_float_error_when_stock_equals_expected_demand(apply):
    rows = [
        (mean, stddev, 7, 7) for stddev in (2, 0) for mean in (1 - 4e-16, 1 + 4e-16)
    ]
    assert apply(inventory.stockout_risk, *rows) == [0.5, 0.5, 0, 0]


def test_stockout_level_medium_bounds_are_inclusive(apply):
    assert apply(inventory.stockout_level, (0.19,), (0.2,), (0.5,), (0.51,)) == [
        "low",
        "medium",
        "medium",
        "high",
    ]


def test_critical_ratio(apply):
    assert apply(inventory.critical_ratio, (8, 2), (0, 0), (-1, 2), (0, 2)) == [
        0.8,
        0.5,
        0.5,
        0,
    ]


def test_nearest_level_prefers_lower_level_on_ties(apply):
    levels = {level: F.lit(level) for level in (0.9, 0.1, 0.5)}
    targets = [(0,), (0.3,), (0.31,), (0.7,), (1,)]
    assert apply(
        lambda target: inventory.lookup_nearest_level(target, levels), *targets
    ) == [0.1, 0.1, 0.5, 0.5, 0.9]


def test_quantile_column_names():
    assert [inventory.quantile_column(level) for level in (0.05, 0.1, 0.975)] == [
        "q05",
        "q10",
        "q97_5",
    ]


def test_pinball_loss_weights_errors_by_quantile_level(apply):
    assert apply(scores.pinball, (10, 8, 0.8), (5, 7, 0.8)) == approx([1.6, 0.4])


def test_reduction_pct_requires_positive_baseline(apply):
    assert apply(numeric.reduction_pct, (200, 50), (100, 150), (0, 5)) == [75, -50, 0]


@pytest.mark.parametrize(
    ("higher_is_better", "clear_cases"),
    [
        (False, ["promote_challenger", "keep_champion"]),
        (True, ["keep_champion", "promote_challenger"]),
    ],
)
def test_model_promotion_decision(apply, higher_is_better, clear_cases):
    def decide(champion, challenger):
        return scores.decide_promotion(
            scores.gain_pct(champion, challenger, higher_is_better), 5.0
        )

    assert apply(decide, (2, 1.5), (1.5, 2), (2, 1.98), (0, 1), (None, 1)) == [
        *clear_cases,
        *["manual_review"] * 3,
    ]


def test_normal_tail_has_double_precision(apply):
    points = [-50, -6, -1.3, -1e-9, 0, 1e-9, 0.2, 1, 2.5, 6, 8.8, 8.9, 20, 1e200]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in points]
    assert apply(distributions.normal_tail, *[(z,) for z in points]) == approx(
        expected, rel=1e-12, abs=1e-300
    )
    assert apply(distributions.normal_tail, (None,)) == [None]


def test_chi_square_tail_across_degrees_of_freedom(apply):
    def compute_reference_tail(statistic, dof):
        x, offset = statistic / 2, dof % 2 / 2
        terms = [
            math.exp((offset + k) * math.log(x) - x - math.lgamma(offset + k + 1))
            for k in range(dof // 2)
        ]
        return math.fsum(terms) + (math.erfc(math.sqrt(x)) if offset else 0)

    ratios = (0.01, 0.99, 1, 1.02, 4)
    cases = [
        (ratio * dof, dof) for dof in (1, 2, 3, 10, 301, 100_000) for ratio in ratios
    ]
    assert apply(distributions.chi_square_tail, *cases) == approx(
        [compute_reference_tail(*case) for case in cases], rel=1e-8
    )
    assert apply(
        distributions.chi_square_tail, (0, 3), (3.841458820694124, 1)
    ) == approx([1, 0.05])


def test_kolmogorov_tail_at_tabulated_points(apply):
    points = [(0,), (0.019,), (0.021,), (1.3581**2,), (1.6276**2,), (1000,)]
    assert apply(distributions.kolmogorov_tail, *points) == approx(
        [1, 1, 1, 0.05, 0.01, 0], abs=1e-5
    )


def test_movement_risk_levels(apply):
    levels = apply(
        movements.movement_risk_level, (0.29,), (0.3,), (0.6,), (0.85,), (0.9,)
    )
    assert levels == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "CRITICAL"]


def test_csv_fields_and_unclosed_quotes(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",c\\': ["a,b", 'say "hi"', "c\\"],
        '"two\nlines",""': ["two\nlines", ""],
        '5" bolt,x': ['5" bolt', "x"],
        'a,"open,b': ["a", "open,b"],
    }
    rows = [(line,) for line in cases]
    record = F.col("record")
    assert evaluate(
        spark, "record string", rows, text.parse_csv_fields(record)
    ) == list(cases.values())
    assert evaluate(spark, "record string", rows, text.has_unclosed_quote(record)) == [
        False
    ] * 4 + [True]


def test_format_snapshot_id_ignores_dst_gap(spark):
    dst_gap_rows = [(datetime(2024, 3, 10, 2, 30, 5, 999_999),)]
    with session_options(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert evaluate(
            spark, "at timestamp_ntz", dst_gap_rows, text.snapshot_id(F.col("at"))
        ) == ["20240310T023005Z"]


def test_json_parsing_requires_exactly_one_valid_value(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, 2',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "",
        None,
    ]
    bodies_df = make_df(
        spark,
        "body string",
        [(body,) for body in [' {"a": 1}\n', '{"a": 0, "a": 1}', *malformed]],
    )
    parsed_df = variants.with_parsed_json(bodies_df, "body").select(
        F.to_json("document")
    )
    assert [row[0] for row in parsed_df.collect()] == ['{"a":1}'] * 2 + [None] * len(
        malformed
    )
