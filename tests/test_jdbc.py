"""Books round trip through an embedded, in-memory Derby database inside the test's own JVM.

Derby runs as a library here: no server is started and no port is opened.
"""

import math
import uuid

from tessera.sources.jdbc import books_from_jdbc, books_to_jdbc
from tessera.sources.tables import read_table

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def canon(rows):
    return sorted((tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows),
                  key=repr)


def test_books_round_trip(spark, sf0001):
    url = f"jdbc:derby:memory:books{uuid.uuid4().hex[:8]};create=true"
    books = read_table(spark, sf0001, "books")
    books_to_jdbc(books, url, "books", mode="overwrite", properties=DRIVER)
    back = books_from_jdbc(spark, url, "books", num_partitions=4, properties=DRIVER)
    assert back.rdd.getNumPartitions() == 4
    assert canon(back.collect()) == canon(books.collect())


def test_sync_jobs_copy_both_ways(spark, sf0001, scratch):
    from tessera.plans.catalog import run_books_from_database, run_books_to_database
    url = f"jdbc:derby:memory:sync{uuid.uuid4().hex[:8]};create=true"
    run_books_to_database(spark, f"{sf0001}/books.parquet", url, "books", mode="overwrite", properties=DRIVER)
    back = run_books_from_database(spark, url, f"{scratch}/from-db", "books", 3, properties=DRIVER)
    assert canon(back.collect()) == canon(read_table(spark, sf0001, "books").collect())
