"""Branches that customers often use together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUNDLES = "branches array<bigint>, n_customers bigint, share double"


def branch_bundles(owns: DataFrame, account: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Sets of two or more branches that at least ``min_share`` of all customers, and at least one, use all of.

    A customer is one list of different branches, however many accounts they
    have; the frequent sets grow from prefix trees of these lists.
    """
    used = owns.join(account, "acc_number").where("customer_id is not null and branch_number is not null") \
        .select("customer_id", "branch_number").distinct()
    customers = used.groupBy("customer_id").agg(F.collect_list("branch_number").alias("items")).select("items").persist()
    n = customers.count()
    if n == 0:
        return owns.sparkSession.createDataFrame([], BUNDLES)
    # a share halfway between two counts, as the exact one may round to the wrong side
    least = max(1, math.ceil(Fraction(str(min_share)) * n))
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(customers).freqItemsets
    return sets.where(F.size("items") > 1).select(
        F.sort_array("items").alias("branches"), F.col("freq").alias("n_customers"), (F.col("freq") / n).alias("share"))
