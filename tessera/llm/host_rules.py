"""Quality rules judged per host: documents of hosts that mostly fail the rules go too.

Each document is measured and checked against simple rules.  Failures are
counted per host, and each host's failure rate is drawn towards the rate of all
hosts by a beta prior fitted to their spread, so that a host with few documents
is not condemned by one or two of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import Materializer

WORDS = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: The rules' measures, in the order in which ``measure`` adds them.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
#: A table of host verdicts up to this many rows is sent to every task.
BROADCAST_HOSTS = 100_000
#: The prior of all hosts weighs no more than so many documents of a host.
MAX_PRIOR_DOCS = 20.0


def _repeated_words(words: Column) -> Column:
    """Number of words covered by three-word windows that occur more than once in ``words``.

    Windows are sorted by their hash, so equal ones are neighbours; those with
    an equal neighbour cover three words each, less what they share with the
    next covered window.
    """
    windows = F.sort_array(F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.struct(F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"),
                           i.alias("i"))))

    def repeats(sorted_windows: Column) -> Column:
        same = lambda w, j: F.get(sorted_windows, j)["h"].eqNullSafe(w["h"])
        kept = F.filter(sorted_windows, lambda w, j: same(w, j - 1) | same(w, j + 1))
        return F.sort_array(F.transform(kept, lambda w: w["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # one-element arrays bind an intermediate array to a name, so that it is computed once
    bound = F.transform(F.transform(F.array(windows), repeats), covered)
    return F.when(F.size(words) >= 4, F.get(bound, F.lit(0))).otherwise(F.lit(0)).cast("long")


def measure(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Add the measures of each text and ``base_failed``; columns of the same names are replaced.

    A NULL text is measured like an empty one and fails for its few words.
    """
    text = F.coalesce("text", F.lit(""))
    removed = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    words = F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))
    of_words = F.get(F.transform(F.array(words), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated"))), F.lit(0))
    of_lines = F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0))
    others = [c for c in docs.columns if c.lower() not in MEASURES and c != "_words"]
    measured = docs.select(
        *others, of_words.alias("_words"), F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        removed(SYMBOLS).cast("long").alias("n_symbols"), of_lines.cast("long").alias("n_dup_lines"))
    n, repeated = F.col("_words.n"), F.col("_words.repeated")
    return measured.select(
        *others, n.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        ((n < min_words) | (repeated > max_repeated * n)).alias("base_failed"))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and ``failure_rate`` shrunk by the beta prior of all hosts.

    Small hosts differ by chance alone, so the prior is fitted to the counts
    (beta-binomial moments): only what the rates vary beyond chance counts as
    a difference between hosts.  It weighs at most as much as ``MAX_PRIOR_DOCS``
    documents, so that a host with many of its own is judged by them; as much as ten where
    the counts cannot tell, as with a single host.
    """
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")))
    n, failed = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    sums = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(failed).alias("failed"),
                     F.sum(n * n).alias("squares"), F.sum(failed * failed / n).alias("spread")).first()
    docs, mean = sums["n"] or 0.0, (sums["failed"] or 0.0) / (sums["n"] or 1.0)
    by_chance = sums["hosts"] - 1
    room = docs - (sums["squares"] or 0.0) / (docs or 1.0) - by_chance
    weight = 10.0
    if room > 1e-9 and 0 < mean < 1:
        excess = ((sums["spread"] - docs * mean * mean) / (mean * (1 - mean)) - by_chance) / room
        weight = min(max(1 / excess - 1, 1.0), MAX_PRIOR_DOCS) if excess > 0 else MAX_PRIOR_DOCS
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge_hosts(measured: DataFrame, max_host_rate: float = 0.5, host: str = "source") -> DataFrame:
    """Add ``kept``: false for documents that fail the base rules or come from a rejected host.

    ``measured`` is read twice, so pass a stored table.  A host is rejected
    when its shrunk failure rate exceeds ``max_host_rate``; documents without a
    host are judged by the base rules alone.
    """
    rejected = host_rates(measured, host).where(F.col("failure_rate") > max_host_rate) \
        .select(F.col(host).alias("_host"), F.lit(True).alias("_rejected"))
    if rejected.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS:
        rejected = F.broadcast(rejected)
    others = [c for c in measured.columns if c.lower() != "kept"]
    return (measured.select(*others).join(rejected, F.col(host) == F.col("_host"), "left")
            .select(*others, (~F.col("base_failed") & F.col("_rejected").isNull()).alias("kept")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and whose host is not rejected."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "text", "source")
    measured = measure(rows).drop("text")
    return judge_hosts(Materializer(docs.sparkSession, "good-documents").save(measured)).where("kept").select("_row.*")


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document; its ``source`` is taken as the host."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    measured = measure(docs).select("doc_id", "source", *MEASURES)
    return judge_hosts(Materializer(spark, "host-quality").save(measured)).drop("source")
