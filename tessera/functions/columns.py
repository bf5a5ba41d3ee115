"""Column expressions shared by the jobs.

All helpers return :class:`pyspark.sql.Column` objects made of built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.schemas import TOTAL_MONEY


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum, widened to decimal(38,2); NULL when every input is NULL."""
    return F.sum(col(c)).cast(TOTAL_MONEY)


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as ``double(exact sum) / count``; NULL if there are none.

    Summing exactly first and dividing once keeps the result independent of
    how rows are split across tasks.
    """
    c = col(c)
    n = F.count(c)
    return F.when(n > 0, F.sum(c).cast("double") / n)


def mean_from_parts(total: str | Column, count: str | Column) -> Column:
    """Mean from a pre-aggregated exact sum and count."""
    total, count = col(total), col(count)
    return F.when(count > 0, total.cast("double") / count)


# Word labels for ratings 1 to 5, as the book page shows them (the top label keeps
# its historical spelling).
RATING_LABELS: tuple[str, ...] = ("Terrible", "Not Good", "Average", "Good", "Excelent")
UNRATED_LABEL = "Not rated yet"


def rating_label(rating: str | Column, labels: Sequence[str] = RATING_LABELS,
                 unrated: str = UNRATED_LABEL) -> Column:
    """Label for an exact rating 1..len(labels); anything else, NULL included, is unrated."""
    rating = col(rating)
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = rating == F.lit(float(i))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(unrated))


UNKNOWN_AUTHOR = "Unknown"


def display_author(author: str | Column, default: str = UNKNOWN_AUTHOR) -> Column:
    """Author as displayed: NULL or empty becomes ``default``; anything else is kept as is."""
    author = col(author)
    return F.coalesce(F.nullif(author, F.lit("")), F.lit(default))


def trimmed_lower(text: str | Column) -> Column:
    """Text in lower case without leading and trailing white space (Unicode white space included)."""
    return F.lower(F.regexp_replace(col(text), r"(?U)^\s+|\s+\z", ""))


def like_pattern_contains(text: str) -> str:
    """A LIKE pattern matching strings that contain ``text``.

    ``%`` and ``_`` inside ``text`` keep their wildcard meaning; a backslash is
    an ordinary character, so it is doubled to escape it.
    """
    return "%" + text.replace("\\", "\\\\") + "%"


# Form field names of the book form and the columns they set.
FORM_FIELDS: dict[str, str] = {
    "title": "title",
    "author": "author",
    "publishedDate": "published_date",
    "imageUrl": "image_url",
    "description": "description",
}


def form_field_present(fields: str | Column, name: str) -> Column:
    """True when the submitted form carries a field called ``name``."""
    return F.exists(col(fields), lambda x: x["name"] == F.lit(name))


def form_field_value(fields: str | Column, name: str) -> Column:
    """Value of the last form element called ``name`` (NULL if absent or NULL)."""
    matches = F.filter(col(fields), lambda x: x["name"] == F.lit(name))
    return F.when(F.size(matches) > 0, F.element_at(matches, -1)["value"])


VOTE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def vote_number(rating: str | Column) -> Column:
    """Numeric value of a vote string, or NULL when the vote is not valid.

    A valid vote, once leading and trailing blanks are removed, is ASCII digits
    with an optional ``.`` followed by more digits.
    """
    trimmed = F.trim(col(rating))
    return F.when(trimmed.rlike(VOTE_PATTERN), trimmed.cast("double"))


def star_value(rating: str | Column) -> Column:
    """Star value 1-5 when the trimmed vote is exactly one of '1'..'5', else NULL."""
    trimmed = F.trim(col(rating))
    return F.when(trimmed.isin("1", "2", "3", "4", "5"), trimmed.cast("int"))
