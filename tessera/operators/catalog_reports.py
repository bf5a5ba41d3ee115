"""Whole-catalog products: merged duplicates, misspelt titles, a word index and weekly charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import star_value, trimmed_lower
from tessera.operators.similar_text import similar_texts
from tessera.schemas import BOOK_COLUMNS
from tessera.session import Materializer

WORD = r"[\p{L}\p{M}\p{N}]+"


def entry_keys() -> list[Column]:
    """Title and author as compared between entries, and the book's own id where one of them is missing."""
    title, author = (F.nullif(trimmed_lower(c), F.lit("")) for c in ("title", "author"))
    return [title.alias("title_key"), author.alias("author_key"),
            F.when(title.isNull() | author.isNull(), F.col("id")).alias("own_id")]


def merge_duplicates(books: DataFrame) -> DataFrame:
    """The books table with all entries of one title and author merged under their smallest id.

    Each column takes its first non-NULL value in ascending id order.  Books without title or author
    are duplicates of none.
    """
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in BOOK_COLUMNS if c != "id"]
    return books.groupBy(*entry_keys()).agg(F.min("id").alias("id"), *first).select(*BOOK_COLUMNS)


def merged_ids(books: DataFrame) -> DataFrame:
    """Each id that :func:`merge_duplicates` removes, with the id kept in its place."""
    keyed = books.select("id", *entry_keys()).where(F.col("own_id").isNull()).drop("own_id")
    kept = keyed.groupBy("title_key", "author_key").agg(
        F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return keyed.join(kept, ["title_key", "author_key"]).where(F.col("id") != F.col("kept_id")).select("id", "kept_id")


def search_index(books: DataFrame) -> DataFrame:
    """One row per word and book, weighted by how often the book uses it and how few others do.

    Words are runs of letters, marks and digits in title, author and description, in lower case.
    """
    # Texts are much smaller than their counted words, so the texts are shuffled to bring rows of one id together.
    # The number of partitions is given because Spark would merge them by the size of the texts, not of the words.
    n = int(books.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = books.select("id", F.concat_ws("\n", "title", "author", "description").alias("text")).repartition(n, "id")
    words = texts.select("id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counted = words.groupBy(F.lower("word").alias("word"), "id").agg(F.count(F.lit(1)).alias("n_occurrences"))
    spread = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    n_all = books.agg(F.count(F.lit(1))).scalar()
    return counted.join(spread, "word").select(
        "word", "id", "n_occurrences", "n_books",
        (F.col("n_occurrences") * F.ln(n_all / F.col("n_books"))).alias("weight"))


def week_start(time: str) -> Column:
    """The Monday, in UTC whatever the session's time zone, of the week that holds ``time``."""
    day = F.floor(F.unix_seconds(time) / F.lit(86400))
    # day 0, the first of January 1970, was a Thursday
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_chart(books: DataFrame, votes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` books of each week by number of star votes, then mean vote, then id."""
    stars = votes.select("id", week_start("voted_at").alias("week_start"), star_value("rating").alias("star"))
    tally = stars.where(F.col("star").isNotNull()).groupBy("week_start", "id").agg(
        F.count(F.lit(1)).alias("n_votes"), F.avg("star").alias("mean_rating"))
    order = Window.partitionBy("week_start").orderBy(F.desc("n_votes"), F.desc("mean_rating"), "id")
    ranked = tally.join(books.select("id"), "id", "left_semi").withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= top).join(books.select("id", "title"), "id").select(
        "week_start", "position", "id", "title", "n_votes", "mean_rating")


def similar_titles(books: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different titles within ``max_edits`` typing errors, ignoring case and outer white space.

    Each title is compared once, however many books have it.
    """
    titles = Materializer(books.sparkSession, "titles").save(
        books.select("id", trimmed_lower("title").alias("title")).where("title != ''")
        .groupBy("title").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_books")))
    pairs = similar_texts(titles.select("id", F.col("title").alias("text")), max_edits)
    side = lambda s: titles.select(F.col("id").alias(f"id_{s}"), F.struct("title", "n_books").alias(s))
    both = pairs.join(side("a"), "id_a").join(side("b"), "id_b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "edits")
    return both.select(F.col("a.title").alias("title_a"), F.col("b.title").alias("title_b"), "edits",
                       F.col("a.n_books").alias("n_books_a"), F.col("b.n_books").alias("n_books_b"))
