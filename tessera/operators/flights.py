"""Flight-feed analytics: destinations, monthly departures, connectivity, delays and routes.

The feed is the largest table and is skewed (one origin holds about a tenth of
all rows), so every summary aggregates with Spark's map-side partial aggregation:
distinct (origin, destination) pairs are reduced per task before any shuffle,
and a hot origin never reaches one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components, reachable, visit_shares
from tessera.operators.networks import core_numbers, shortest_paths, triangles
from tessera.session import Materializer

SEATTLE = "Seattle, WA"


def delay_preview(flights: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` departure delays (NULLs kept); which rows is left to the scan order."""
    return flights.select("depdelay").limit(n)


def destinations(flights: DataFrame, origin: str = SEATTLE) -> DataFrame:
    """Distinct destinations of flights leaving ``origin`` (exact name; cancelled flights count)."""
    return flights.where(F.col("origincityname") == origin).select("destcityname").distinct()


def monthly_departures(flights: DataFrame) -> DataFrame:
    """Non-cancelled flights per origin and month, years pooled; NULL month is its own group."""
    return (flights.where(F.col("cancelled") == 0)
            .groupBy("origincityname", "month").agg(F.count(F.lit(1)).alias("n_flights"))
            .orderBy(F.col("origincityname"), F.col("month").asc_nulls_first()))


def route_degree(flights: DataFrame) -> DataFrame:
    """Distinct destinations per origin; a NULL destination counts as one value."""
    pairs = flights.select("origincityname", "destcityname").distinct()
    return pairs.groupBy("origincityname").agg(F.count(F.lit(1)).alias("n_destinations"))


def best_connected(flights: DataFrame) -> DataFrame:
    """The origin with the most distinct destinations; ties go to the smallest name."""
    return route_degree(flights).orderBy(F.col("n_destinations").desc(), F.col("origincityname")).limit(1)


def avg_delay(flights: DataFrame) -> DataFrame:
    """Mean non-NULL departure delay per origin; an origin with only NULL delays is absent."""
    return (flights.where(F.col("depdelay").isNotNull())
            .groupBy("origincityname").agg(F.avg("depdelay").alias("avg_delay")))


def route_delays(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Mean departure delay of each origin and destination pair with enough flights that report one."""
    return (flights.where(F.col("depdelay").isNotNull() & F.col("destcityname").isNotNull())
            .groupBy("origincityname", "destcityname")
            .agg(F.count(F.lit(1)).alias("n_flights"), F.avg("depdelay").alias("avg_delay"))
            .where(F.col("n_flights") >= min_flights))


def origin_summary(flights: DataFrame) -> DataFrame:
    """Rows, departures, distinct destinations (NULL counts once) and mean delay per origin."""
    return flights.groupBy("origincityname").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("cancelled") == 0).alias("n_departures"),
        (F.count_distinct("destcityname")
         + F.max(F.when(F.col("destcityname").isNull(), 1).otherwise(0))).cast("bigint")
        .alias("n_destinations"),
        F.avg("depdelay").alias("avg_delay"))


def destinations_approx(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL destinations per origin.

    The sketch is merged map-side, so the cost does not depend on how many
    rows an origin has.  ``rsd`` is the relative standard deviation.
    """
    return flights.groupBy("origincityname").agg(
        F.approx_count_distinct("destcityname", rsd).cast("double").alias("approx_destinations"))


def delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of non-NULL departure delay per origin."""
    return (flights.where(F.col("depdelay").isNotNull()).groupBy("origincityname").agg(
        F.count(F.lit(1)).alias("n_delays"),
        F.percentile_approx("depdelay", 0.5, accuracy).alias("p50_delay"),
        F.percentile_approx("depdelay", 0.9, accuracy).alias("p90_delay")))


def is_valid_row() -> F.Column:
    return (F.col("cancelled").isin(0, 1) & F.col("month").between(1, 12)).eqNullSafe(True)


def is_negative_zero(name: str) -> F.Column:
    """Whether a floating-point value is -0.0, which Spark's grouping takes for 0.0."""
    # only zeros are formatted to tell -0.0 apart; other values never reach the cast
    return F.when(F.col(name) == 0, F.col(name).cast("string").startswith("-")).otherwise(F.lit(False))


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows with exact repeats removed, floating-point values returned unchanged.

    Spark's grouping folds -0.0 into 0.0, and a grouping column is returned
    in that folded form.  So each floating-point column is grouped through a
    derived key plus a negative-zero flag, and the stored value itself rides
    along as a non-key column.
    """
    floats = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    keyed = df
    keys = [c for c in df.columns if c not in floats]
    for c in floats:
        # ``c + 0.0`` is not the column itself (it turns -0.0 into 0.0), so the
        # optimizer cannot hand back the folded key in place of the stored value
        keyed = keyed.withColumn(f"_key_{c}", F.col(c) + F.lit(0.0)).withColumn(f"_negzero_{c}", is_negative_zero(c))
        keys += [f"_key_{c}", f"_negzero_{c}"]
    return keyed.dropDuplicates(keys).select(*df.columns)


def clean_feed(flights: DataFrame) -> DataFrame:
    """Valid rows (flag 0/1, month 1-12) with exact repeats removed, values unchanged.

    Hardly any row repeats, so a table of the rows seen so far would fill a task's
    memory with its whole file split.  Rows are dealt out once and sorted instead,
    which puts equal rows side by side, and each row meets only its neighbour.
    """
    valid = flights.where(is_valid_row())
    floats = [f.name for f in valid.schema.fields if f.dataType.typeName() in ("double", "float")]
    exact = [c for c in valid.columns if c not in floats]
    same = Window.partitionBy(*exact, *floats, *map(is_negative_zero, floats)).orderBy(exact[0])
    return valid.repartition(*exact).withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


def invalid_rows(flights: DataFrame) -> DataFrame:
    """Rows with an impossible or missing cancelled flag or month."""
    return flights.where(~is_valid_row())


def reachable_cities(flights: DataFrame, origin: str = SEATTLE, max_hops: int | None = None) -> DataFrame:
    """Cities reachable from ``origin`` by chains of routes, with the fewest flights needed."""
    found = reachable(flights, origin, "origincityname", "destcityname", max_hops)
    return found.select(F.col("node").alias("city"), F.col("hops").cast("int").alias("hops"))


def route_components(flights: DataFrame) -> DataFrame:
    """Each city with the smallest city name of its undirected route network."""
    pairs = Materializer(flights.sparkSession, "routes").save(
        flights.select(F.col("origincityname").alias("a"), F.col("destcityname").alias("b")).distinct())
    groups = connected_components(pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull()), "a", "b")
    cities = (pairs.select(F.col("a").alias("city")).unionByName(pairs.select(F.col("b").alias("city")))
              .where(F.col("city").isNotNull()).distinct())
    return cities.join(groups.withColumnRenamed("node", "city"), "city", "left").select(
        "city", F.coalesce("component", "city").alias("component"))


def city_links(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All cities, and every two different ones that a flight connects, once and as ``u < v``."""
    pairs = Materializer(flights.sparkSession, "routes").save(
        flights.select(F.col("origincityname").alias("a"), F.col("destcityname").alias("b")).distinct())
    cities = pairs.select(F.col("a").alias("city")).unionByName(pairs.select(F.col("b").alias("city"))).where("city is not null").distinct()
    return cities, pairs.where("a != b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()


def route_triangles(flights: DataFrame) -> DataFrame:
    """How many of each city's neighbours are linked with each other, and their share of all pairs of neighbours."""
    cities, links = city_links(flights)
    counted = cities.join(triangles(links), cities["city"] == F.col("node"), "left").select(
        "city", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_neighbours", "n_triangles")])
    n = F.col("n_neighbours")
    return counted.withColumn("closeness", F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2)))


def core_network(flights: DataFrame) -> DataFrame:
    """The innermost core of the network that each city belongs to; 0 without links."""
    cities, links = city_links(flights)
    return cities.join(core_numbers(links), cities["city"] == F.col("node"), "left").select(
        "city", F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def shortest_routes(flights: DataFrame, origin: str = SEATTLE) -> DataFrame:
    """Fewest miles from ``origin`` to every city it reaches, and the cities on the way."""
    routes = flights.where("destcityname is not null and distance >= 0").select(
        F.col("origincityname").alias("src"), F.col("destcityname").alias("dst"), F.col("distance").alias("length"))
    return shortest_paths(routes, origin).select(F.col("node").alias("city"), F.col("total").alias("miles"), "path")


def city_importance(flights: DataFrame, follow: float = 0.85) -> DataFrame:
    """Share of a random traveller's stops made in each city, following flights with probability ``follow``."""
    shares = visit_shares(flights, "origincityname", "destcityname", follow)
    return shares.select(F.col("node").alias("city"), F.col("share").alias("importance"))


def carrier_delays(flights: DataFrame) -> DataFrame:
    """Per carrier and month (years pooled): flights, cancellations, cancellation rate and mean delays.

    Rows with a NULL cancelled flag count as flights but neither as cancelled
    nor as flown; means use non-NULL delays only.
    """
    return flights.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        (F.count_if(F.col("cancelled") == 1) / F.count(F.lit(1))).alias("cancel_rate"),
        F.avg("depdelay").alias("avg_depdelay"),
        F.avg("arrdelay").alias("avg_arrdelay"))
