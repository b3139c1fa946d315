from __future__ import annotations

from datetime import UTC, datetime

import pytest

from tests.support import (
    START,
    make_article,
    assert_same_rows,
    make_candle,
    column,
    failing_write,
    collect_records,
    create_session,
    run_reference_query,
    write_source,
)
from wickwork.functions.text import tokens
from wickwork.plans import news, sentiment
from wickwork.sources import tables
from wickwork.sources.literal import create_literal_df
from wickwork.sources.warehouse import Warehouse


@pytest.fixture
def three_articles(tmp_path):
    return write_source(
        tmp_path / "source",
        dim_symbol=[{"symbol_name": "AAA", "aliases": [("alpha", 1.0), ("a", 0.5)]}],
        news_terms=[{"kind": "tag", "term": "Policy", "weight": 1.5}],
        news_fact=[
            make_article("Alpha up", 0.25, 0.8, tag_name="policy"),
            make_article("A down", 1.99, -0.4),
            make_article("Alpha flat", 2, 0.2, tag_name="policy"),
        ],
        fact_kline=[make_candle(slot, 1) for slot in range(6)],
    )


def test_html_parsing_matches_browser_behavior(spark, tmp_path):
    # Synthetic test page.
    html = """<TITLE data-x="a>b">1 &lt; 2 &amp;amp;\n more</title ><timeline>
        <time data-datetime="2020-01-01T00:00:00Z" DATETIME='2024-03-09T17:05:00-03:30'>
        <span class="views">2,147,483,647</span>"""
    pages = [{"url": "https://Wire.Example:8/x", "html": html, "fetched_at": START}]
    (row,) = collect_records(
        news.extract_articles(spark, write_source(tmp_path, news_pages=pages))
    )
    assert (row["source"], row["title"]) == ("wire.example", "1 < 2 &amp; more")
    assert row["created_date"] == datetime(2024, 3, 9, 20, 35, tzinfo=UTC)
    assert row["view_number"] == 2**31 - 1


def test_load_news_is_idempotent(spark, awkward_source, warehouse):
    first_run_df = news.load_news(spark, awkward_source, warehouse)
    assert_same_rows(
        first_run_df.drop("id"), run_reference_query(awkward_source, "new_articles")
    )
    assert_same_rows(news.load_news(spark, awkward_source, warehouse), first_run_df)

    store = Warehouse(spark, awkward_source, warehouse)
    ids = column(store.read(tables.ARTICLES), "id")
    assert len(set(ids)) == len(ids)
    reasons = column(store.read(tables.PAGE_QUARANTINE), "reason", "page_id")
    assert reasons == ["no_title"] * 4 + ["long_title", "long_url"]


def test_load_news_matches_reference_query_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.1")
    assert_same_rows(
        news.load_news(spark, source).drop("id"),
        run_reference_query(source, "new_articles"),
    )


def test_candles_join_only_latest_closed_sentiment_window(spark, three_articles):
    enriched_df = sentiment.candles_with_sentiment(spark, three_articles)
    assert column(enriched_df, "news_count", "open_time") == [0, 2, 2, 1, 1, 0]
    expected = [None, 0.4, 0.4, 0.3, 0.3, None]
    assert column(enriched_df, "sentiment_weighted", "open_time") == pytest.approx(
        expected
    )


def test_reweight_topics_is_idempotent(spark, three_articles, warehouse):
    for _ in range(2):
        windows_df = sentiment.reweight_topics(
            spark,
            three_articles,
            warehouse,
            weights={"policy": 0.5},
            since="2024-08-01 02:00",
        )
    assert column(windows_df, "reweighted", "window_start") == [0, 1]
    assert column(windows_df, "sentiment_weighted", "window_start") == pytest.approx(
        [0.4, 0.1]
    )
    weighted_df = Warehouse(spark, three_articles, warehouse).read(
        tables.WEIGHTED_SENTIMENT
    )
    assert column(weighted_df, "tag_weight", "news_id") == [1.5, 1, 0.5]


def test_sentiment_aggregation_resumes_after_failed_write(
    spark, awkward_source, warehouse
):
    with failing_write("news_sentiment_weighted_fact"):
        sentiment.aggregate_news_sentiment(spark, awkward_source, warehouse)
    windows_df = sentiment.aggregate_news_sentiment(spark, awkward_source, warehouse)
    assert_same_rows(
        windows_df, run_reference_query(awkward_source, "aggregate_news_sentiment")
    )


@pytest.mark.parametrize("with_icu", ["true", "false"])
def test_tokens_match_with_and_without_icu_case_mappings(spark, with_icu):
    session = create_session(spark, {"spark.sql.icu.caseMappings.enabled": with_icu})
    title_df = create_literal_df(
        session, [("BITCOIN TĂNG, РОСТ: ΟΔΟΣ ẞ 上涨 İ",)], "title string"
    )
    assert column(
        title_df.select(tokens("title").alias("tokens"), "title"), "tokens", "title"
    ) == [["bitcoin", "tăng", "рост", "οδος", "ß", "上涨", "i"]]
