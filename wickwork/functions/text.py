"""Text tokenisation and normalisation for the news tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    trim,
    when,
)

TOKEN_PATTERN = r"\p{L}+"


def tokens(text: Column | str) -> Column:
    """Tokenise the text into lowercase runs of letters, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def extract_host(url: str) -> Column:
    """Return the lowercase host of a URL, or null if it has no scheme."""
    return when(
        col(url).contains("://"), lower(regexp_extract(url, r"://([^/:?#]*)", 1))
    )


def normalize_tag(tag: Column | str) -> Column:
    """Trim and lowercase a topic tag, returning null if the result is empty."""
    return nullif(lower(trim(tag)), lit(""))
