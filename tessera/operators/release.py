"""Customer figures that can be given away: nobody stands out by birth date and income.

Customers are cut into ever smaller groups at a birth date or an income, as long
as both sides keep ``k`` customers, and each group shows only its limits.  A
group that any cut could divide can also be cut at its median value or just
below it, so only these two places are tried.  Large groups are cut in parallel
with aggregates; once a group is small, one task finishes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import money_sum
from tessera.session import Materializer

#: Customers in a group that one task finishes.
LOCAL_ROWS = 50_000
SIDES = ["birth", "cents"]
LIMITS = "customer_id long, birth_from long, birth_to long, cents_from long, cents_to long"


def _cut_large_groups(rows: DataFrame, k: int, local_rows: int) -> DataFrame:
    """Cut groups until each has at most ``local_rows`` customers or is ``done``: no cut leaves ``k`` on both sides."""
    store = Materializer(rows.sparkSession, "release")
    rows = store.save(rows.withColumn("done", F.lit(False)))
    while True:
        middle = rows.where(~F.col("done")).groupBy("part").agg(
            F.count(F.lit(1)).alias("n"), *[F.percentile_approx(s, 0.5).alias(f"middle_{s}") for s in SIDES]
        ).where(F.col("n") > local_rows)
        # (side, last value of the lower group) of the cuts tried
        places = [(s, F.col(f"middle_{s}") - below) for s in SIDES for below in (0, 1)]
        lower = [F.count_if(F.col(s) <= last) for s, last in places]
        options = [F.struct(F.least(count, F.col("n") - count).alias("smaller"), F.lit(s).alias("side"), last.alias("last"))
                   for (s, last), count in zip(places, [F.col(f"lower_{i}") for i in range(len(places))])]
        cuts = store.save(
            rows.join(middle, "part").groupBy("part", "n", *[f"middle_{s}" for s in SIDES])
            .agg(*[count.alias(f"lower_{i}") for i, count in enumerate(lower)])
            .select("part", F.greatest(*options).alias("cut")))
        if cuts.isEmpty():
            return rows
        possible = F.col("cut.smaller") >= k
        value = F.when(F.col("cut.side") == "birth", F.col("birth")).otherwise(F.col("cents"))
        side = F.when(possible, F.when(value <= F.col("cut.last"), "0").otherwise("1")).otherwise("")
        rows = store.save(rows.join(cuts, "part", "left").select(
            "customer_id", F.concat("part", side).alias("part"), *SIDES,
            (F.col("done") | F.coalesce(~possible, F.lit(False))).alias("done")))
        store.drop_before_last()


def _groups(values: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Row numbers of each final group; ``values`` has one column per side."""
    waiting = [np.arange(len(values))]
    while waiting:
        group = waiting.pop()
        best, lower = k - 1, None
        for column in values[group].T if len(group) >= 2 * k else ():
            middle = np.partition(column, len(group) // 2)[len(group) // 2]
            for chosen in (column <= middle, column < middle):
                smaller = min(chosen.sum(), (~chosen).sum())
                if smaller > best:
                    best, lower = smaller, chosen
        if lower is None:
            yield group
        else:
            waiting += [group[lower], group[~lower]]


def group_limits(customer: DataFrame, k: int = 20, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Each customer with the smallest and largest birth date and income of the group.

    Customers are parted first by which of the two is NULL, and the limits of
    such a side are NULL; a part of fewer than ``k`` customers is left out.
    """
    part = F.concat(*[F.when(F.col(c).isNull(), "-").otherwise("+") for c in ("birth_date", "income")])
    # a side that is NULL in the whole part is one value, which cannot be cut
    rows = customer.select("customer_id", part.alias("part"),
                           F.coalesce(F.unix_date("birth_date"), F.lit(0)).cast("long").alias("birth"),
                           F.coalesce(F.col("income") * 100, F.lit(0)).cast("long").alias("cents"))
    rows = _cut_large_groups(rows, k, local_rows)

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        values, limits = group[SIDES].to_numpy(), np.zeros((len(group), 4), np.int64)
        for chosen in _groups(values, k):
            limits[chosen] = np.stack([values[chosen].min(0), values[chosen].max(0)], 1).ravel()
        out = pd.DataFrame(limits, columns=["birth_from", "birth_to", "cents_from", "cents_to"])
        out.insert(0, "customer_id", group["customer_id"].to_numpy())
        return out if len(group) >= k else out[:0]

    small = rows.where(~F.col("done")).groupBy("part").applyInPandas(
        lambda key, group: finish(group).assign(kind=key[0][:2]), f"{LIMITS}, kind string")
    whole = rows.where("done").groupBy("part").agg(
        *[f(s).alias(f"{s}_{end}") for s in SIDES for end, f in (("from", F.min), ("to", F.max))])
    large = rows.where("done").select("customer_id", "part").join(whole, "part").withColumn("kind", F.left("part", F.lit(2))).drop("part")

    has = lambda place: F.substring("kind", place, 1) == "+"
    date = lambda c: F.when(has(1), F.date_from_unix_date(F.col(c).cast("int")))
    money = lambda c: F.when(has(2), (F.col(c).cast("decimal(18,0)") / 100).cast("decimal(18,2)"))
    return small.unionByName(large).select(
        "customer_id", date("birth_from").alias("birth_from"), date("birth_to").alias("birth_to"),
        money("cents_from").alias("income_from"), money("cents_to").alias("income_to"))


def customer_release(customer: DataFrame, owns: DataFrame, account: DataFrame, k: int = 20,
                     local_rows: int = LOCAL_ROWS) -> DataFrame:
    """One row per customer without id or name: limits that at least ``k`` customers share, accounts and balance.

    A joint account counts in full for each owner.
    """
    held = owns.select("customer_id", "acc_number").join(account.select("acc_number", "balance"), "acc_number") \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_accounts"), money_sum("balance").alias("total_balance"))
    return group_limits(customer, k, local_rows).join(held, "customer_id", "left").select(
        "birth_from", "birth_to", "income_from", "income_to",
        F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"), "total_balance")
