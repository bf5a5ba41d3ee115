"""Days on which a city's usual delay changed.

A city's days are cut into runs so that delays vary as little as possible
around the mean of their run, while every further run has its price.  The best
cut up to each day follows from the best cuts up to the days before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import Materializer


def delay_shifts(flights: DataFrame, penalty: float = 20) -> DataFrame:
    """First day of every run but a city's first, with the mean delay of the run before and of this one.

    Only finite delays count.  A further run costs ``penalty`` times the variance of
    the city's delays.  Flights are summed up by day first, so a city is one row of as
    many days as the calendar had, however many flights left it.
    """
    finite = F.col("depdelay").isNotNull() & ~F.isnan("depdelay") & (F.abs("depdelay") != float("inf"))
    delays = flights.where(finite)
    # distances from the city's mean keep the sums of squares exact; means of means would not weigh flights
    means = delays.groupBy("origincityname").agg(F.avg("depdelay").alias("mean"))
    by_day = delays.groupBy("origincityname", "fl_date").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("depdelay").alias("day_mean"), F.var_pop("depdelay").alias("day_variance"))
    d = F.col("day_mean") - F.col("mean")
    days = by_day.join(means, "origincityname").select(
        "origincityname", "mean", "fl_date", "n", (F.col("n") * d).alias("s"), (F.col("n") * (F.col("day_variance") + d * d)).alias("q"))
    cities = days.groupBy("origincityname", "mean").agg(F.sort_array(F.collect_list(F.struct("fl_date", "n", "s", "q"))).alias("days"))

    # running sums, with a zero in front: entry i holds the days before day i
    zero = F.array(F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("s"), F.lit(0.0).alias("q")))
    add = lambda sums, day: F.array_append(sums, F.struct(*[(F.element_at(sums, -1)[c] + day[c]).alias(c) for c in "nsq"]))
    summed = cities.select("origincityname", "mean", F.transform("days", lambda x: x["fl_date"]).alias("dates"),
                           F.aggregate("days", zero, add).alias("sums"))
    whole = F.element_at("sums", -1)
    # stored, so that the steps below read the running sums instead of adding them up again for every day
    tables = Materializer(flights.sparkSession, "delay-shifts")
    priced = tables.save(summed).withColumn("price", F.lit(float(penalty)) * (whole["q"] - whole["s"] * whole["s"] / whole["n"]) / whole["n"])

    def spread(i, j):
        """Squared distances from their mean of the delays from day i to the day before j."""
        a, b = F.get("sums", i), F.get("sums", j)
        return b["q"] - a["q"] - (b["s"] - a["s"]) * (b["s"] - a["s"]) / (b["n"] - a["n"])

    start = F.array(F.struct((-F.col("price")).alias("cost"), F.lit(0).alias("runs"), F.lit(-1).alias("begins")))
    # for each end j: cheapest, then fewest runs, then the last run's first day
    best = F.aggregate(F.sequence(F.lit(1), F.size("dates")), start, lambda found, j: F.array_append(found, F.array_min(
        F.transform(found, lambda x, i: F.struct((x["cost"] + F.col("price") + spread(i, j)).alias("cost"),
                                                 (x["runs"] + 1).alias("runs"), i.alias("begins"))))))
    back = F.aggregate(F.sequence(F.size("dates"), F.lit(1), F.lit(-1)), F.array(F.size("dates")), lambda cuts, j: F.when(
        F.element_at(cuts, -1) == j, F.array_append(cuts, F.get("best", j)["begins"])).otherwise(cuts))
    # few and small rows, but much work for each: spread over all cores
    spread_out = tables.save(priced).repartition(4 * flights.sparkSession.sparkContext.defaultParallelism, "origincityname")
    cut = tables.save(tables.save(spread_out.withColumn("best", best)).withColumn("cuts", F.reverse(back)))
    average = lambda i, j: F.col("mean") + (F.get("sums", j)["s"] - F.get("sums", i)["s"]) / (F.get("sums", j)["n"] - F.get("sums", i)["n"])
    shifts = F.transform(F.sequence(F.lit(1), F.size("cuts") - 2), lambda k: F.struct(
        F.get("dates", F.get("cuts", k)).alias("shift_date"),
        average(F.get("cuts", k - 1), F.get("cuts", k)).alias("avg_before"), average(F.get("cuts", k), F.get("cuts", k + 1)).alias("avg_after")))
    return cut.where(F.size("cuts") > 2).select("origincityname", F.explode(shifts).alias("x")).select("origincityname", "x.*")
