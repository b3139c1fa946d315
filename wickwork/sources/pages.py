"""Extract article fields from the HTML of crawled web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

from wickwork.functions.text import extract_host
from wickwork.operators.rows import first_per_key
from wickwork.sources.tables import ARTICLE_TEXT_LENGTH

# HTML entities decoded in titles. The ampersand comes last to avoid double decoding.
HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}

# Matches the attributes of a start tag; quoted values may contain ">".
_ATTRIBUTES_PATTERN = r"""(?:\s(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)?"""
_TITLE_PATTERN = rf"(?is)<title{_ATTRIBUTES_PATTERN}>(?:(.*?)</title\s*>)?"
_TIME_TAG_PATTERN = rf"(?i)<time({_ATTRIBUTES_PATTERN})>"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)"
_DATETIME_ATTR_PATTERN = (
    rf"""\s(?i:datetime)\s*=\s*(["']?)({_TIMESTAMP_PATTERN})\1(?![^\s/])"""
)
_VIEWS_PATTERN = r'(?s)<(?i:span class)="views">(?:(.*?)</(?i:span)\s*>)?'


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Return one row of article fields per page; ``title`` is null if the page has none."""
    parsed_df = pages_df.select(
        "page_id",
        "url",
        "fetched_at",
        extract_host("url").alias("source"),
        _extract_title().alias("title"),
        coalesce(_extract_published_time(), "fetched_at").alias("created_date"),
        _extract_views().alias("view_number"),
    )
    return first_per_key(parsed_df, ["page_id"]).withColumn(
        "title", nullif("title", lit(""))
    )


def rejection_reason() -> Column:
    """Return the reason a parsed page cannot be loaded into the article table, or null if valid."""
    return (
        when(isnull("title"), "no_title")
        .when(length("title") > ARTICLE_TEXT_LENGTH, "long_title")
        .when(length("url") > ARTICLE_TEXT_LENGTH, "long_url")
    )


def _extract_title() -> Column:
    title = regexp_extract("html", _TITLE_PATTERN, 1)
    for entity, character in HTML_ENTITIES.items():
        title = replace(title, lit(entity), lit(character))
    return trim(regexp_replace(title, r"\s+", " "))


def _extract_published_time() -> Column:
    attributes = regexp_extract("html", _TIME_TAG_PATTERN, 1)
    return regexp_extract(attributes, _DATETIME_ATTR_PATTERN, 2).try_cast(
        "timestamp_ltz"
    )


def _extract_views() -> Column:
    views_text = translate(regexp_extract("html", _VIEWS_PATTERN, 1), ",", "")
    return regexp_extract(views_text, r"\A([0-9]+)\z", 1).try_cast("int")
