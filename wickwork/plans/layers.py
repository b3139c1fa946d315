"""Keep the stored sentiment layers in sync with the articles and dictionaries.

Each layer records its input table versions and keeps a snapshot of the dictionary entries it used.
Incremental updates then process only new articles and those affected by a dictionary change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, lower, struct, to_json

from wickwork.functions.text import normalize_tag, extract_host, tokens
from wickwork.functions.times import add_seconds
from wickwork.operators import news, sentiment
from wickwork.operators.rows import union_all
from wickwork.plans.common import read_articles
from wickwork.sources import tables
from wickwork.sources.folders import materialize, scratch_scope
from wickwork.sources.spans import Scope, Spans
from wickwork.sources.tables import TableSpec
from wickwork.sources.warehouse import Table, Warehouse


def update_coins(store: Warehouse) -> None:
    """Update the layer that maps each article to the coins it mentions."""
    table = store.table(tables.ARTICLE_COINS)

    def apply_updates(articles: DataFrame | None) -> None:
        symbols = store.read(tables.SYMBOLS)
        if articles is None:
            table.reconcile(news.map_coins(read_articles(store), symbols))
        else:
            table.reconcile(news.map_coins(articles, symbols), _article_scope(articles))

    _refresh_layer(table, [tables.SYMBOLS], apply_updates)


def update_sentiment(store: Warehouse) -> None:
    """Update all three layers: coins, weighted sentiment and windows."""
    update_coins(store)
    coins_table = store.table(tables.ARTICLE_COINS)
    weighted_table = store.table(tables.WEIGHTED_SENTIMENT)
    windows_table = store.table(tables.SENTIMENT_WINDOWS)

    def apply_updates(articles: DataFrame | None) -> None:
        if articles is None:
            weighted_table.reconcile(
                weigh(store, read_articles(store), coins_table.read())
            )
            windows_table.reconcile(sentiment.aggregate(weighted_table.read()))
            return
        scope = _article_scope(articles)
        new_rows = materialize(weigh(store, articles, coins_table.read(scope)))
        old_rows = weighted_table.read(scope)
        weighted_table.reconcile(new_rows, scope)
        recompute_windows(store, new_rows.unionByName(old_rows))

    _refresh_layer(
        windows_table,
        [tables.SYMBOLS, tables.TERMS, tables.TOPIC_WEIGHTS],
        apply_updates,
    )


def recompute_windows(store: Warehouse, changed_rows: DataFrame) -> None:
    """Re-aggregate the windows affected by ``changed_rows`` from the weighted sentiment table."""
    affected_keys = materialize(
        sentiment.with_window(changed_rows).select(sentiment.WINDOW_KEY).distinct()
    )
    spans = Spans(
        affected_keys,
        "window_start",
        add_seconds("window_start", sentiment.WINDOW_SECONDS),
    )

    def filter_affected_windows(df: DataFrame) -> DataFrame:
        return spans.of("window_start")(df).join(
            affected_keys, sentiment.WINDOW_KEY, "left_semi"
        )

    candidate_rows = store.read(tables.WEIGHTED_SENTIMENT, spans.of("event_time"))
    updated_windows = sentiment.aggregate(candidate_rows).join(
        affected_keys, sentiment.WINDOW_KEY, "left_semi"
    )
    store.table(tables.SENTIMENT_WINDOWS).reconcile(
        updated_windows, filter_affected_windows
    )


def weigh(store: Warehouse, articles: DataFrame, coins: DataFrame) -> DataFrame:
    """Compute weighted sentiment from the stored dictionaries and effective-dated topic weights."""
    return sentiment.weigh(
        articles, coins, store.read(tables.TERMS), store.read(tables.TOPIC_WEIGHTS)
    )


def get_or_create_windows_table(store: Warehouse) -> Table:
    """Return the stored windows table as is, building all layers first if it is missing."""
    windows_table = store.table(tables.SENTIMENT_WINDOWS)
    if windows_table.is_blank():
        update_sentiment(store)
    return windows_table


def get_weighted_sentiment(store: Warehouse) -> DataFrame:
    """Return the stored weighted sentiment for reports, or compute it on the fly if missing."""
    if not (table := store.table(tables.WEIGHTED_SENTIMENT)).is_blank():
        return table.read()
    articles = read_articles(store)
    return weigh(store, articles, news.map_coins(articles, store.read(tables.SYMBOLS)))


def get_sentiment_windows(store: Warehouse) -> DataFrame:
    """Return the stored sentiment windows, or compute them on the fly if missing."""
    table = store.table(tables.SENTIMENT_WINDOWS)
    return (
        sentiment.aggregate(get_weighted_sentiment(store))
        if table.is_blank()
        else table.read()
    )


def _refresh_layer(
    table: Table,
    dictionaries: Sequence[TableSpec],
    apply_updates: Callable[[DataFrame | None], None],
) -> None:
    """Call ``apply_updates`` with the articles that are stale in ``table``, or None for a full refresh."""
    store = table.warehouse
    checkpoint = table.note("inputs")
    articles_table = store.table(tables.ARTICLES)
    snapshot_table = store.table(table.spec.companion(tables.DICTIONARY_ENTRIES))
    current_versions = {
        "articles": articles_table.version,
        "entries": [store.table(spec).version for spec in dictionaries],
    }
    if checkpoint == current_versions:
        return

    # Clear the checkpoint so that, if this run is interrupted, the next one reconciles all articles.
    table.set_note("inputs")
    new_articles = articles_table.since(checkpoint.get("articles"))
    dictionaries_changed = checkpoint.get("entries") != current_versions["entries"]
    with scratch_scope():
        if new_articles is None or (dictionaries_changed and snapshot_table.is_blank()):
            apply_updates(None)
        elif dictionaries_changed:
            entries = _read_dictionary_entries(store, dictionaries)
            old_entries = snapshot_table.read()
            changed_entries = materialize(
                entries.subtract(old_entries).union(old_entries.subtract(entries))
            )
            affected_ids = (
                _find_affected_articles(articles_table.read(), changed_entries)
                .union(new_articles.select("id"))
                .toDF("news_id")
            )
            apply_updates(
                materialize(
                    read_articles(store).join(affected_ids, "news_id", "left_semi")
                )
            )
        else:
            apply_updates(
                materialize(new_articles.withColumnRenamed("id", "news_id").distinct())
            )
    if dictionaries_changed and store.is_kept:
        snapshot_table.overwrite(_read_dictionary_entries(store, dictionaries))
    table.set_note("inputs", **current_versions)


def _read_dictionary_entries(
    store: Warehouse, dictionaries: Sequence[TableSpec]
) -> DataFrame:
    """Return the kind and term of every dictionary entry, with the full entry serialized as JSON."""

    def read_entries(spec: TableSpec) -> DataFrame:
        df = store.read(spec)
        if spec == tables.SYMBOLS:
            df = news.aliases(df).withColumns(
                {"kind": lit("alias"), "term": col("token")}
            )
        elif spec == tables.TOPIC_WEIGHTS:
            df = df.withColumns({"kind": lit("tag"), "term": col("tag")})
        entry_json = to_json(struct("*"), {"timeZone": "UTC"})
        return df.select(
            "kind", lower("term").alias("term"), entry_json.alias("meaning")
        )

    return union_all(map(read_entries, dictionaries)).dropna().distinct()


def _find_affected_articles(
    articles: DataFrame, changed_entries: DataFrame
) -> DataFrame:
    """Return the ids of the articles that match any changed dictionary entry."""
    term_by_kind = {
        "alias": explode(tokens("title")),
        "source": extract_host("url"),
        "tag": normalize_tag("tag_name"),
    }
    return union_all(
        articles.select("id", term.alias("term"))
        .join(changed_entries.filter(col("kind") == kind), "term", "left_semi")
        .select("id")
        for kind, term in term_by_kind.items()
    )


def _article_scope(articles: DataFrame) -> Scope:
    in_range = col("news_id").between(
        *articles.agg(F.min("news_id"), F.max("news_id")).first()
    )
    return lambda df: df.filter(in_range).join(articles, "news_id", "left_semi")
