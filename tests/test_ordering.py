"""Global positions without a global window: dense, ordered and stable under skewed keys."""

from pyspark.sql import functions as F

from tessera.operators.ordering import global_positions


def test_positions_follow_the_total_order_with_a_hot_key(spark):
    # a third of the rows share one sort key; the id breaks the ties
    rows = [(i, "same" if i % 3 == 0 else f"k{i % 97:03d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k string")
    order = [F.col("k").asc_nulls_first(), F.col("id").asc()]
    got = [(r.position, r.id) for r in global_positions(df, order, num_partitions=7).orderBy("position").collect()]
    expected = [r.id for r in df.orderBy(*order).collect()]
    assert [p for p, _ in got] == list(range(3000))
    assert [i for _, i in got] == expected


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "id long, k string")
    assert global_positions(df, [F.col("k"), F.col("id")]).count() == 0
