"""Count coercion and the posting measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scraped count parses when it is only ASCII digits, optionally followed by
# ".0". ``\z`` anchors at the very end, so a trailing newline does not parse.
COUNT_TEXT_PATTERN = r"^[0-9]+(\.0)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_parses(text: str | Column) -> Column:
    """True when the text is a whole-number count; null when the text is null."""
    return _col(text).rlike(COUNT_TEXT_PATTERN)


def parse_count(text: str | Column) -> Column:
    """Count text to bigint; anything that is not a plain whole number gives null.

    No trimming is applied. Digit strings beyond the bigint range give null.
    """
    t = _col(text)
    return F.when(count_parses(t), F.regexp_replace(t, r"\.0\z", "").try_cast("bigint"))


def count_unparsed(text: str | Column) -> Column:
    """True when the text is present but is not a count."""
    t = _col(text)
    return t.isNotNull() & ~count_parses(t)


def apply_rate(applies: str | Column = "applies", views: str | Column = "views") -> Column:
    """Applications per 100 views; null when either count is null or views is 0."""
    return F.try_divide(_col(applies), _col(views)) * F.lit(100.0)


def salary_variation(
    max_salary: str | Column = "max_salary", min_salary: str | Column = "min_salary"
) -> Column:
    """Width of the salary range; negative when the range is swapped."""
    return _col(max_salary) - _col(min_salary)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast("bigint"))


def pooled_rate(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator * 100, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator), _col(denominator)) * F.lit(100.0)
