"""People who filled in a form more than once, found without labelled examples.

Forms are compared in pairs that share something rare: a phone, an email
address, or a name together with a birth date or home.  Every pair is described by how well each field
agrees, and the pairs are counted per description.  From these counts alone, expectation
maximisation learns three kinds of pairs: one person twice, two people of one household,
and strangers who happen to look alike.  The household kind keeps families from passing as one person:
they share surname, phone and home, but neither first name nor birth date.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import trimmed_lower
from tessera.session import Materializer

#: How well a field of two forms may agree, worst first; NULL where a form lacks it.
LEVELS = {"first": 4, "last": 3, "birth": 3, "phone": 2, "email": 2, "home": 2}
#: Where learning starts: how often each level occurs among pairs of one person, of one household and of strangers.
START = {
    "first": [(0.02, 0.03, 0.25, 0.70), (0.90, 0.01, 0.05, 0.04), (0.50, 0.01, 0.20, 0.29)],
    "last": [(0.08, 0.07, 0.85), (0.05, 0.02, 0.93), (0.30, 0.02, 0.68)],
    "birth": [(0.03, 0.07, 0.90), (0.90, 0.05, 0.05), (0.50, 0.05, 0.45)],
    "phone": [(0.30, 0.70), (0.05, 0.95), (0.95, 0.05)],
    "email": [(0.50, 0.50), (0.98, 0.02), (0.995, 0.005)],
    "home": [(0.35, 0.65), (0.05, 0.95), (0.98, 0.02)],
}
START_SHARES = (0.5, 0.4, 0.1)
#: The starting values count like this many pairs of each kind, which steadies small tables.
START_WEIGHT = 20.0
#: What more forms than this share says nothing about two of them.
MAX_SHARED = 50

_COMPARED = ["first", "last", "birth", "phone", "email", "street", "city"]


def _filled(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def comparable_forms(signups: DataFrame) -> DataFrame:
    """Forms with their fields as compared: no case, no outer blanks, none at all in phones, and no kind of street.

    Empty fields become NULL.
    """
    name = lambda c: _filled(trimmed_lower(c))
    return signups.select(
        F.col("signup_id").alias("id"), name("first_name").alias("first"), name("last_name").alias("last"),
        F.col("birth_date").alias("birth"), _filled(F.regexp_replace("phone", r"(?U)\s+", "")).alias("phone"),
        name("email").alias("email"), _filled(F.regexp_replace(trimmed_lower("street"), r"(?U)\s+\S+\z", "")).alias("street"),
        name("city").alias("city"))


def _keys() -> Column:
    """What two forms must have in common to be compared: any one of these."""
    initial = F.substring("first", 1, 1)
    parts = [["phone"], ["email"], ["birth", "last", initial], ["birth", "first", "last"],
             ["birth", F.array_join(F.array_sort(F.array("first", "last")), " ")], ["street", "last", initial]]
    keys = []
    for number, part in enumerate(parts):
        known = reduce(lambda a, b: a & b, [(F.col(c) if isinstance(c, str) else c).isNotNull() for c in part])
        keys.append(F.when(known, F.concat_ws("\x1f", F.lit(number), *part)))
    return F.array_compact(F.array(*keys))


def _level(a: str, b: str, *steps: Column) -> Column:
    """Level of the best step that holds (steps are listed best first), 0 if none does, NULL if a side is."""
    level = F.lit(0)
    for number, step in enumerate(reversed(steps), start=1):
        level = F.when(step, number).otherwise(level)
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), level)


def _agreement() -> list[Column]:
    """Levels of all fields for a pair of forms ``a`` and ``b``."""
    same = lambda c, d=None: F.col(f"a.{c}") == F.col(f"b.{d or c}")
    near = lambda c, n: F.levenshtein(F.col(f"a.{c}").cast("string"), F.col(f"b.{c}").cast("string"), n) >= 0
    starts_alike = F.substring("a.first", 1, 1) == F.substring("b.first", 1, 1)
    swapped = same("first", "last") & same("last", "first") & ~same("first")
    one_letter = F.least(F.length(F.rtrim(F.col("a.first"), F.lit("."))), F.length(F.rtrim(F.col("b.first"), F.lit(".")))) == 1
    home = same("street") & F.coalesce(same("city"), F.lit(True))
    return [
        _level("a.first", "b.first", same("first"), starts_alike & (one_letter | near("first", 2)), F.coalesce(swapped, F.lit(False))).alias("first"),
        F.when(~F.coalesce(swapped, F.lit(False)), _level("a.last", "b.last", same("last"), near("last", 2))).alias("last"),
        _level("a.birth", "b.birth", same("birth"), near("birth", 2)).alias("birth"),
        _level("a.phone", "b.phone", same("phone")).alias("phone"),
        _level("a.email", "b.email", same("email")).alias("email"),
        _level("a.street", "b.street", home).alias("home"),
    ]


def learn_kinds(counts: list[tuple[tuple, int]], rounds: int = 200) -> tuple[list[float], dict[str, list[list[float]]]]:
    """Shares of the three kinds of pairs, and how often each level of each field occurs in them.

    ``counts`` lists the different descriptions of pairs (levels in the order
    of ``LEVELS``) with their number of pairs.
    """
    shares, odds = list(START_SHARES), {f: [list(kind) for kind in START[f]] for f in LEVELS}
    for _ in range(rounds):
        pairs = [START_WEIGHT * s for s in START_SHARES]
        seen = {f: [[START_WEIGHT * p for p in kind] for kind in START[f]] for f in LEVELS}
        for levels, n in counts:
            likely = [share * math.prod(odds[f][k][v] for f, v in zip(LEVELS, levels) if v is not None)
                      for k, share in enumerate(shares)]
            for k, part in enumerate(likely):
                part *= n / sum(likely)
                pairs[k] += part
                for f, v in zip(LEVELS, levels):
                    if v is not None:
                        seen[f][k][v] += part
        before, shares = shares, [p / sum(pairs) for p in pairs]
        odds = {f: [[v / sum(kind) for v in kind] for kind in kinds] for f, kinds in seen.items()}
        if max(abs(a - b) for a, b in zip(before, shares)) < 1e-9:
            break
    return shares, odds


def duplicate_people(signups: DataFrame, max_shared: int = MAX_SHARED) -> DataFrame:
    """Pairs of forms that are more likely than not one person's: ``(id_a, id_b, match_probability)``.

    A phone or email that more than ``max_shared`` different forms give is
    nobody's own and ignored, and so is any other common feature as a reason to compare two forms.
    Forms alike in every field are compared as one and listed in pairs at the end.
    Sharing a rare surname makes strangers less likely than sharing a common one.
    """
    tables = Materializer(signups.sparkSession, "duplicate-people")
    forms = comparable_forms(signups)
    alike = tables.save(forms.groupBy(*_COMPARED).agg(F.min("id").alias("form"), F.count(F.lit(1)).alias("copies")))
    surnames = forms.where("last is not null").groupBy("last").agg(F.count(F.lit(1)).alias("namesakes"))
    known = alike.join(surnames, "last", "left")
    for field in ("phone", "email"):
        common = alike.groupBy(field).count().where(f"count > {int(max_shared)}").select(field, F.lit(True).alias("common"))
        known = known.join(common, field, "left").withColumn(field, F.when(F.col("common").isNull(), F.col(field))).drop("common")
    known = tables.save(known.withColumn("keys", _keys()))

    keyed = known.select("form", F.explode("keys").alias("key"))
    rare = keyed.groupBy("key").count().where(f"count between 2 and {int(max_shared)}").select("key")
    shared = keyed.join(rare, "key").groupBy("form").agg(F.sort_array(F.collect_set("key")).alias("shared"))
    side = tables.save(known.drop("keys").join(shared, "form")).withColumn("key", F.explode("shared"))
    # two forms that meet through several keys are compared at the first of them
    met = side.alias("a").join(side.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.form") < F.col("b.form"))) \
        .where(F.array_intersect("a.shared", "b.shared")[0] == F.col("a.key"))
    ends = [F.col("a.form").alias("form_a"), F.col("b.form").alias("form_b"), F.col("a.namesakes").alias("namesakes")]
    copies = known.where("copies > 1 and size(keys) > 0").select(
        F.col("form").alias("form_a"), F.col("form").alias("form_b"), "namesakes",
        *[F.when(F.col("street" if f == "home" else f).isNotNull(), n - 1).alias(f) for f, n in LEVELS.items()])
    pairs = tables.save(met.select(*ends, *_agreement()).unionByName(copies))

    # no more rows than descriptions: the product of the numbers of levels, NULL included
    counts = [(tuple(row)[:-1], row["n"]) for row in pairs.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n")).collect()]
    shares, odds = learn_kinds(sorted(counts, key=str))
    same_surname = F.col("last") == LEVELS["last"] - 1
    usual = pairs.where(same_surname).agg(F.avg("namesakes")).scalar()

    def likely(kind: int) -> Column:
        fields = [F.coalesce(F.get(F.array(*map(F.lit, odds[f][kind])), F.col(f)), F.lit(1.0)) for f in LEVELS]
        return reduce(lambda a, b: a * b, fields, F.lit(shares[kind]))

    person, household, strangers = map(likely, range(3))
    chance = F.when(same_surname, F.col("namesakes") / usual).otherwise(1.0)
    found = pairs.select("form_a", "form_b", (person / (person + household + strangers * chance)).alias("match_probability")) \
        .where("match_probability > 0.5")
    members = forms.join(alike, reduce(lambda a, b: a & b, [forms[c].eqNullSafe(alike[c]) for c in _COMPARED])).select("id", "form")
    return (found.join(members.select(F.col("form").alias("form_a"), F.col("id").alias("a")), "form_a")
            .join(members.select(F.col("form").alias("form_b"), F.col("id").alias("b")), "form_b")
            .where((F.col("form_a") != F.col("form_b")) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "match_probability"))
