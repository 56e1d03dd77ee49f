"""Text and number normalisation used across the catalogue jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of an optional sign, digits and an optional '.' fraction, with at
# least one digit: the shape a lenient integer cast accepts.
_NUMBER_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Word characters for search and similarity: Unicode letters and numbers.
_WORD = r"[\p{L}\p{N}]+"

# English month names, in calendar order, for parsing written dates.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def strip_ws(c) -> Column:
    """Remove surrounding white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def match_key(c) -> Column:
    """Case-insensitive matching key of a title: trimmed of spaces, lower-cased."""
    return F.lower(trim_spaces(c))


def lenient_int(c, to: str = "int") -> Column:
    """Integer value of text the way a non-ANSI cast reads it.

    Surrounding white space is ignored. Text made of an optional sign,
    digits and an optional '.' fraction gives its integer part, truncated
    toward zero ('2010.7' is 2010, '.5' is 0, '-3.9' is -3). Anything else,
    and values outside the range of ``to``, give NULL.
    """
    text = strip_ws(c)
    sign_and_digits = F.regexp_extract(text, r"^([+-]?)(\d*)", 0)
    digits = F.regexp_extract(text, r"^[+-]?(\d*)", 1)
    whole = F.when(digits == "", F.concat(sign_and_digits, F.lit("0"))).otherwise(sign_and_digits)
    return F.when(text.rlike(_NUMBER_SHAPE), whole.try_cast(to))


def blank(c) -> Column:
    """True when the value is present but empty or only U+0020 spaces."""
    return _col(c).isNotNull() & (F.trim(_col(c)) == "")


def split_list(c, drop: tuple[str, ...] = ()) -> Column:
    """Split a comma-separated list, trim each part, drop empty parts and
    any part equal to one of ``drop``. Order and repeats are kept."""
    parts = F.transform(F.split(_col(c), ","), strip_ws)
    return F.filter(parts, lambda p: (p != "") & ~p.isin(*drop) if drop else p != "")


def words(c) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased, in text order."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(_WORD), 0), F.lower)


def word_ngrams(c, n: int) -> Column:
    """Distinct word n-grams of an array of words (see ``words``), each
    n-gram the words joined by a space. The array is joined with itself,
    shifted by one word at a time: Spark may put the expression that made the
    array in its place, and inside a lambda would run it for every word."""
    w = _col(c)
    grams = w
    for shift in range(1, n):
        grams = F.zip_with(grams, F.slice(w, shift + 1, F.size(w)), lambda gram, word: F.concat_ws(" ", gram, word))
    return F.when(F.size(w) >= n, F.array_distinct(F.slice(grams, 1, F.size(w) - (n - 1)))).otherwise(
        F.array().cast("array<string>"))


def _count_with_unit(c, unit_pattern: str) -> Column:
    text = F.lower(strip_ws(c))
    pattern = rf"^(\d+) {unit_pattern}$"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast("int"))


def parse_minutes(c) -> Column:
    """'90 min' -> 90 (case and surrounding white space ignored); else NULL."""
    return _count_with_unit(c, "min")


def parse_seasons(c) -> Column:
    """'3 Seasons' or '1 season' -> the number; else NULL."""
    return _count_with_unit(c, "seasons?")


def month_added(c) -> Column:
    """First day of the month of a written date such as 'March 5, 2021'.

    The month name is English and case-insensitive; the day must exist in
    that month. Text of any other shape gives NULL.
    """
    text = F.lower(strip_ws(c))
    pattern = r"^([a-z]+) (\d{1,2}), (\d{4})$"
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(text, pattern, 1))
    iso = F.format_string(
        "%s-%02d-%02d",
        F.regexp_extract(text, pattern, 3),
        month_no.cast("int"),
        F.regexp_extract(text, pattern, 2).try_cast("int"),
    )
    day = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd"))
    ok = text.rlike(pattern) & (month_no > 0)
    return F.when(ok & day.isNotNull(), F.trunc(F.to_date(day), "month"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
