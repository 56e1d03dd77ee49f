"""Scalar column functions: all built from Spark SQL expressions, so they
stay inside whole-stage code generation."""

from reelhouse.functions.text import (
    blank,
    lenient_int,
    match_key,
    month_added,
    parse_minutes,
    parse_seasons,
    split_list,
    strip_ws,
    trim_spaces,
    utc_date,
    words,
    word_ngrams,
)
