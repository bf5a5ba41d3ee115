r"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  Replacing them is not enough if a rare name keeps appearing beside an
address: whoever knows the name knows the address.  So the corpus is asked
how much each word of a text with a protected value tells about it.  A word discloses the
value if, among all different texts with the word and ``unseen`` more that are assumed to
hold the word alone, at least ``min_share`` hold the value too.  The share is
the chance of the value given the word; as values are rare, it amounts to many
bits of information.  By default a word must stand beside the same value in two different
texts at least, as most words of a corpus occur once and say nothing; with ``unseen=1`` one
text is enough for a word that occurs nowhere else.  Disclosing words are removed wherever they occur.

Words are compared without case and without the signs around them.
Everything is expressed with Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import Materializer

#: Patterns in the order in which spans are listed.  A match starts at the end of the last match or
#: where no character of its first part precedes, and gives nothing back: this finds the same
#: matches as the plain patterns, in one pass over long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A quick test that a text without any match fails.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: A word without the signs around it: from the first letter or digit before white space to the last.
_SIGN = r"\p{L}\p{M}\p{N}"
WORDS = rf"[{_SIGN}](?:[^\x20\x09-\x0D]*[{_SIGN}])?"
#: What stands around such a word: signs, then white space or the end.
BEFORE_WORD = rf"(?<=(?:^|[\x20\x09-\x0D])[^{_SIGN}\x20\x09-\x0D]{{0,100}})"
AFTER_WORD = rf"(?=[^{_SIGN}\x20\x09-\x0D]*+(?:[\x20\x09-\x0D]|\z))"
#: A table of words or hashes up to this many rows is sent to every task.
BROADCAST_ROWS = 100_000
#: The words of all such texts together are sent to every task up to this many.
BROADCAST_WORDS = 2_000_000

_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of ``pattern`` in ``text`` with their places (code points, end exclusive).

    The places follow from the lengths of the matches and of the gaps between them.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    return F.aggregate(parts, start, add, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string's check sum holds: every second digit from the right counts double."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _is_byte(part: Column) -> Column:
    short = F.ltrim(part, F.lit("0"))
    return (F.length(short) < 3) | ((F.length(short) == 3) & (short <= "255"))


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), _is_byte),
    "card": lambda value: F.length(_digits(value)).between(16, 19) & _luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _has_valid_value(kind: str):
    return lambda span: VALID[kind](span["value"])


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``found``: the personal data of each text, by kind and place; a NULL text has none."""
    text = F.coalesce("text", F.lit(""))
    spans = []
    for kind, pattern in PATTERNS.items():
        maybe = F.contains(text, F.lit(HINTS[kind])) & F.regexp_like(text, F.lit("[0-9]" if kind != "email" else "@"))
        matches = F.when(maybe, find_spans(text, F.lit(pattern), kind)).otherwise(F.array().cast(_SPAN))
        spans.append(F.filter(matches, _has_valid_value(kind)))
    return docs.withColumn("found", F.concat(*spans))


def _small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if its rows are few."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def disclosing_words(found: DataFrame, min_share: float = 0.5, unseen: int = 2) -> tuple[DataFrame, DataFrame]:
    """Words that give personal data away, and the texts in which they occur.

    ``found`` has ``text`` and ``found``.  Returns ``(word)`` and
    ``(text_hash, words)``.  Copies of a text count once.
    """
    save = Materializer(found.sparkSession, "disclosing-words").save
    text_hash = F.xxhash64("text").alias("text_hash")
    each_word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORDS), F.lit(0)))).alias("word")
    holds = F.size("found") > 0
    copies = save(found.groupBy(text_hash).agg(F.count(F.lit(1)).alias("copies")))

    def discloses(together: Column) -> Column:
        return together >= min_share * (F.col("texts") + unseen)

    # each of n copies adds 1/n, so a text adds one without being moved
    part = 1 / F.coalesce("copies", F.lit(1))
    counted = (found.select("text", holds.alias("holds"), text_hash)
               .join(_small(copies.where(F.col("copies") > 1)), "text_hash", "left")
               .select(part.alias("part"), F.when(F.col("holds"), part).otherwise(0.0).alias("held"), each_word)
               .groupBy("word").agg(F.round(F.sum("part")).alias("texts"), F.round(F.sum("held")).alias("holding")))
    # no value occurs with a word in more texts than hold any value
    candidates = save(counted.where((F.col("holding") > 0) & discloses(F.col("holding"))))

    # values that occur in the same texts count as one, and those of a single text need no counting
    values = save(found.where(holds).select(text_hash, F.explode("found").alias("span"))
                  .select("text_hash", F.xxhash64("span.kind", "span.value").alias("value")).distinct())
    repeated = save(values.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("text_hash")).alias("same"))
                    .where(F.col("n") > 1))
    groups = save(values.join(_small(repeated), "value").select("text_hash", "n", "same").distinct())
    words = found.where(holds).select(text_hash, each_word)
    one_is_enough = discloses(F.lit(1))
    counted_together = (words.join(_small(candidates.where(~one_is_enough)), "word").join(_small(groups), "text_hash")
                        .where(discloses(F.col("n"))).groupBy("word", "texts", "holding", "n", "same")
                        .agg(F.count_distinct("text_hash").alias("together")).where(discloses(F.col("together")))
                        .select("word", "texts", "holding").distinct())
    chosen = save(candidates.where(one_is_enough).unionByName(counted_together))

    # most disclosing words occur only in texts with values; the other texts are searched for the rest
    elsewhere = chosen.where(F.col("texts") > F.col("holding")).select("word")
    uses = (words.join(_small(chosen.select("word")), "word")
            .unionByName(found.where(~holds).select(text_hash, each_word).join(_small(elsewhere), "word").select("word", "text_hash")))
    return chosen.select("word"), save(uses.groupBy("text_hash").agg(F.sort_array(F.collect_set("word")).alias("words")))


def protect(docs: DataFrame, min_share: float = 0.5, unseen: int = 2) -> DataFrame:
    """Add ``found`` (personal data) and ``terms`` (words that disclose some), with their places.

    Columns of these names are replaced.  A word that overlaps personal data is
    not listed again.
    """
    others = [c for c in docs.columns if c.lower() not in ("found", "terms", "_hash", "text_hash", "words")]
    found = find_personal_data(docs.select(*others))
    _, in_texts = disclosing_words(found.select("text", "found"), min_share, unseen)
    if (in_texts.agg(F.sum(F.size("words"))).first()[0] or 0) <= BROADCAST_WORDS:
        in_texts = F.broadcast(in_texts)
    joined = found.withColumn("_hash", F.xxhash64("text")).join(in_texts, F.col("_hash") == F.col("text_hash"), "left")
    quoted = F.transform("words", lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(f"(?iu){BEFORE_WORD}(?:"), F.array_join(quoted, "|"), F.lit(f"){AFTER_WORD}"))
    terms = F.when(F.col("words").isNotNull(), find_spans(F.col("text"), pattern, "term")).otherwise(F.array().cast(_SPAN))
    apart = lambda term: ~F.exists("found", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))
    return joined.select(*others, "found", F.filter(terms, apart).alias("terms"))


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    in_order = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["start"] < state["at"], state).otherwise(F.struct(
            span["end"].alias("at"), F.concat(state["parts"], F.array(gap, mark)).alias("parts")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        in_order, start, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1))))


def sanitise(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with personal data and disclosing words replaced in ``text``."""
    protected = protect(docs.select(F.struct(*docs.columns).alias("_row"), "text"), **thresholds)
    clean = replace_spans(F.col("text"), F.concat("found", "terms"))
    return protected.select(F.col("_row").withField("text", clean).alias("_row")).select("_row.*")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of its places, and all places."""
    found = protect(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("found", _is_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
                        listed(F.concat("found", "terms")).alias("spans"))
