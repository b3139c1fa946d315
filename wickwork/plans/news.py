"""Parse crawled pages into articles with sentiment scores and topic tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from wickwork.operators import news
from wickwork.operators.rows import first_per_key
from wickwork.plans.common import read_articles
from wickwork.sources import pages, tables
from wickwork.sources.folders import materialize, scratch_scope
from wickwork.sources.warehouse import Warehouse


def extract_articles(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Extract the title, publish time, views and source of every crawled page that has a title."""
    parsed = pages.parse_pages(Warehouse(spark, source, warehouse).read(tables.PAGES))
    return parsed.filter(isnotnull("title")).drop("fetched_at")


def load_news(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Append the first fetch of each new URL to the article table and return the added articles.

    Articles are scored and tagged using the dictionaries. Invalid pages are quarantined.
    """
    store = Warehouse(spark, source, warehouse)
    load_pages(store)
    new_articles = store.table(tables.ARTICLES).added()
    return new_articles.select(
        "id",
        "url",
        "title",
        "created_date",
        "view_number",
        "sentiment_score",
        "tag_name",
    )


def score_titles(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Score the sentiment of each article's title using the lexicon."""
    store = Warehouse(spark, source, warehouse)
    return news.score_titles(read_articles(store), store.read(tables.TERMS))


def tag_articles(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Assign at most one topic to each article based on the keywords in its title."""
    store = Warehouse(spark, source, warehouse)
    return news.tag_titles(read_articles(store), store.read(tables.TERMS))


def load_pages(store: Warehouse) -> None:
    articles_table = store.table(tables.ARTICLES)
    terms = store.read(tables.TERMS)
    with scratch_scope():
        parsed = pages.parse_pages(store.read(tables.PAGES))
        parsed = materialize(parsed.withColumn("reason", pages.rejection_reason()))
        store.table(tables.PAGE_QUARANTINE).append_new(
            parsed.filter(isnotnull("reason"))
        )

        deduplicated = first_per_key(
            parsed.filter(isnull("reason")), ["url"], "fetched_at", "page_id"
        )
        articles_table.append_new(
            deduplicated.join(news.score_titles(deduplicated, terms, key="url"), "url")
            .join(news.tag_titles(deduplicated, terms, key="url"), "url")
            .withColumnRenamed("lexicon_score", "sentiment_score")
        )
