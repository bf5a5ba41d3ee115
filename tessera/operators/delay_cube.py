"""Delays and distinct routes by any mix of carrier, month and origin city, from a summary that grows.

The summary has one row per carrier, month and origin, with sketches for the
quantiles of the delays and for the number of distinct routes.  Sketches of
more flights are merged with the old ones, so earlier flights are never read again, and
the cube is computed from the summary alone.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["carrier", "month", "origincityname"]
#: Size of the quantile sketch: ranks are off by about 0.3 % of the delays.
QUANTILE_SIZE = 1000
#: Size (as a power of two) of the distinct-count sketch: counts are off by about 0.6 %.
ROUTES_SIZE = 14


def summarise_delays(flights: DataFrame) -> DataFrame:
    """One summary row per carrier, month and origin; a delay counts if it is a finite number."""
    finite = F.col("depdelay").isNotNull() & ~F.isnan("depdelay") & (F.abs("depdelay") != float("inf"))
    delay = F.when(finite, F.col("depdelay"))
    # the length keeps apart pairs of names that read the same when joined
    route = F.concat(F.length("origincityname").cast("string"), F.lit(":"), "origincityname", "destcityname")
    return flights.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count(delay).alias("n_delays"), F.sum(delay).alias("sum_delay"),
        F.kll_sketch_agg_double(delay, QUANTILE_SIZE).alias("delays"), F.hll_sketch_agg(route, ROUTES_SIZE).alias("routes"))


def delay_cube(summary: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Figures for each combination of values in each subset of the dimensions, the empty one included.

    ``grouped_by`` names the subset's columns; the others are NULL.  ``summary`` may hold
    several rows of one carrier, month and origin, as after adding flights.
    """
    cells = summary.cube(*DIMENSIONS).agg(
        *[F.grouping(c).alias(f"_all_{c}") for c in DIMENSIONS],
        F.sum("n_flights").alias("n_flights"), F.sum("n_delays").alias("n_delays"), F.sum("sum_delay").alias("sum_delay"),
        F.kll_merge_agg_double("delays", QUANTILE_SIZE).alias("delays"), F.hll_union_agg("routes").alias("routes"))
    names = F.concat_ws(",", *[F.when(F.col(f"_all_{c}") == 0, c) for c in DIMENSIONS])
    has_delays = F.col("n_delays") > 0
    return cells.select(
        names.alias("grouped_by"), *DIMENSIONS, "n_flights", "n_delays",
        F.when(has_delays, F.col("sum_delay") / F.col("n_delays")).alias("avg_delay"),
        F.when(has_delays, F.kll_sketch_get_quantile_double("delays", F.lit(quantile))).alias(f"p{round(100 * quantile)}_delay"),
        F.hll_sketch_estimate("routes").alias("approx_routes"))
