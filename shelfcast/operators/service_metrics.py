"""Service request rates and latency over sliding windows.

Both counting functions accept batch or streaming DataFrames. The counts are additive, so they can be updated
incrementally across any number of batches; rates and quantiles are then derived from the totals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import is_finite

WINDOW_SECONDS = 300
SLIDE_SECONDS = 60

# Known service routes. All other paths map to 'other' to bound metric cardinality.
KNOWN_PATHS = (
    "/health",
    "/metrics",
    "/v1/inventory/status",
    "/v1/ingest/inventory",
    "/v1/data/summary",
)

# Inclusive upper bounds of the latency buckets, in seconds. Slower requests go to an overflow bucket.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

_ROUTE = "window_start, method, endpoint"


def _window_counts(requests: DataFrame, dimension: Column) -> DataFrame:
    endpoint_cases = " ".join(
        f"when '{path}' then '{path[1:].replace('/', '_')}'" for path in KNOWN_PATHS
    )
    labelled_df = requests.select(
        "requested_at",
        F.upper("http_method").alias("method"),
        F.expr(f"case url_path {endpoint_cases} else 'other' end as endpoint"),
        dimension,
    )
    keys = labelled_df.columns[1:]
    window = F.window(
        "requested_at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    if requests.isStreaming:
        partial_counts_df = labelled_df.withColumn("count", F.lit(1))
    else:
        # Each request falls in five windows. Pre-aggregate by slide interval to reduce the rows being expanded.
        slide_start = F.window("requested_at", f"{SLIDE_SECONDS} seconds")[
            "start"
        ].alias("requested_at")
        partial_counts_df = (
            labelled_df.select(slide_start, *keys)
            .groupBy("requested_at", *keys)
            .count()
        )
    counts_df = partial_counts_df.groupBy(window, *keys).agg(
        F.sum("count").alias("request_count")
    )
    return counts_df.selectExpr("window.start as window_start", *keys, "request_count")


def status_counts(requests: DataFrame) -> DataFrame:
    """Count requests per window, method, endpoint and status code."""
    return _window_counts(requests, F.col("status_code"))


def latency_counts(requests: DataFrame) -> DataFrame:
    """Count requests with a valid duration per window, method, endpoint and zero-based latency ``bucket``."""
    valid_df = requests.filter(
        is_finite("duration_seconds") & (F.col("duration_seconds") >= 0)
    )
    bucket_sql = " + ".join(
        f"int(duration_seconds > {bound}d)" for bound in LATENCY_BOUNDS
    )
    return _window_counts(valid_df, F.expr(f"{bucket_sql} as bucket"))


def compute_request_rates(counts: DataFrame) -> DataFrame:
    """Compute requests per second from status counts, along with the total rates per endpoint and per status code."""
    return counts.selectExpr(
        "*",
        f"request_count / {WINDOW_SECONDS} as rate",
        f"sum(request_count) over (partition by {_ROUTE}) / {WINDOW_SECONDS} as endpoint_rate",
        f"sum(request_count) over (partition by window_start, status_code) / {WINDOW_SECONDS} as status_rate",
    )


def compute_latency_quantile(counts: DataFrame, level: float = 0.95) -> DataFrame:
    """Estimate a latency quantile by interpolating within its histogram bucket, capped at the highest bucket bound."""
    edges = f"array({', '.join(f'{bound}d' for bound in (0.0, *LATENCY_BOUNDS, LATENCY_BOUNDS[-1]))})"
    target_rank = f"{Decimal(str(level)):f} * total"
    fraction = f"double({target_rank} - faster) / request_count"
    return (
        counts.selectExpr(
            "*",
            f"sum(request_count) over (partition by {_ROUTE} order by bucket) - request_count as faster",
            f"sum(request_count) over (partition by {_ROUTE}) as total",
        )
        .filter(f"faster < {target_rank} and {target_rank} <= faster + request_count")
        .selectExpr(
            *_ROUTE.split(", "),
            "total as request_count",
            f"{edges}[bucket] + ({edges}[bucket + 1] - {edges}[bucket]) * {fraction} as `p{100 * level:g}_seconds`",
        )
    )
