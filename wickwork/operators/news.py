"""Sentiment scoring, topic tagging and coin matching for news titles, using curated dictionaries.

Titles are tokenized and joined with the dictionaries, so the dictionaries can be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
)

from wickwork.functions.text import tokens


def dictionary(
    terms: DataFrame, kind: str, term_column: str, weight_column: str
) -> DataFrame:
    """Return the latest weight for each lowercased term of the given kind, dropping nulls."""
    return (
        terms.filter(col("kind") == kind)
        .groupBy(lower("term").alias(term_column))
        .agg(max_by("weight", "term_id").alias(weight_column))
        .dropna()
    )


def score_titles(
    articles: DataFrame, terms: DataFrame, key: str = "news_id"
) -> DataFrame:
    """Return each article's lexicon match count and mean polarity (0 if no token matches)."""
    return (
        articles.select(key, explode_outer(tokens("title")).alias("token"))
        .join(dictionary(terms, "polarity", "token", "polarity"), "token", "left")
        .groupBy(key)
        .agg(
            count("polarity").cast("int").alias("matched"),
            coalesce(avg("polarity"), lit(0.0)).alias("lexicon_score"),
        )
    )


def tag_titles(
    articles: DataFrame, terms: DataFrame, key: str = "news_id"
) -> DataFrame:
    """Tag each article with the topic that has the most keyword ``hits``, breaking ties by name."""
    keywords = (
        terms.filter((col("kind") == "keyword") & isnotnull("tag_name"))
        .select(lower("term").alias("token"), lower("tag_name").alias("tag_name"))
        .distinct()
    )
    return (
        articles.select(key, explode_outer(tokens("title")).alias("token"))
        .join(keywords, "token", "left")
        .groupBy(key, "tag_name")
        .agg(count("tag_name").cast("int").alias("hits"))
        .groupBy(key)
        .agg(
            F.min(struct((-col("hits")).alias("rank"), "tag_name", "hits")).alias(
                "best"
            )
        )
        .select(key, "best.tag_name", "best.hits")
    )


def aliases(symbols: DataFrame) -> DataFrame:
    """Return the lowercased alias tokens of each trading pair. Null relevance defaults to 1."""
    return symbols.select("symbol_id", explode("aliases").alias("alias")).select(
        "symbol_id",
        lower("alias.token").alias("token"),
        coalesce("alias.relevance", lit(1.0)).alias("relevance"),
    )


def map_coins(articles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per article and trading pair mentioned in its title.

    ``confidence`` is the highest relevance among the matching aliases.
    """
    return (
        articles.select("news_id", explode(tokens("title")).alias("token"))
        .join(aliases(symbols), "token")
        .groupBy("news_id", "symbol_id")
        .agg(F.max("relevance").alias("confidence"))
    )
