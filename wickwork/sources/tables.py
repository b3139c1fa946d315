"""Warehouse table definitions: schema, grain and load settings."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from wickwork.keys import CANDLE_KEY, SERIES_KEY, SIGNAL_TIME_KEY


@dataclass(frozen=True)
class TableSpec:
    """The definition of one table.

    Attributes:
        schema: DDL string. A comma followed by whitespace separates columns and must not appear
            inside a type.
        key: Primary key that loads match rows on; the table holds one row per key.
        is_input: Whether the table is seeded from the file of the same name in the source folder.
        surrogate: Surrogate key column, generated on append if the new rows lack it.
        grows_by: Timestamp or ID column in which each load covers a narrow range, so that the
            lookup for existing keys can skip most of the table.
        dated_by: Timestamp column whose month is added as a partition. Files are sorted by it.
        natural_key: Columns that must also be unique when ``key`` is only a numeric ID.
        rewinds_by: Timestamp column used to roll back a series from a given time onward.
        stepping: ID and timestamp columns that are delta-encoded because they mostly increase by
            a constant amount from row to row.
    """

    name: str
    schema: str
    key: Sequence[str]
    is_input: bool = False
    surrogate: str | None = None
    grows_by: str | None = None
    partition_by: Sequence[str] = ()
    dated_by: str | None = None
    natural_key: Sequence[str] = ()
    rewinds_by: str = "open_time"
    stepping: Sequence[str] = ()

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in re.split(r",\s+", self.schema))

    def companion(self, kind: TableSpec) -> TableSpec:
        """Return the spec of this table's auxiliary metadata table, using ``kind`` as a template."""
        return replace(kind, name=f"{self.name}_{kind.name}")


SYMBOL_NAME_LENGTH = 20
ARTICLE_TEXT_LENGTH = 500

# Indicators that have their own column in wide tables.
MAIN_INDICATORS = (
    """sma14 ema9 ema20 ema21 ema50 ema200 rsi14 macd_hist stoch_rsi atr14 bb_up14
    bb_down14 adx14 plus_di14 minus_di14 obv""".split()
)

_SERIES_DDL = "symbol_id bigint, interval_id bigint"
_SPAN_DDL = "open_time timestamp, close_time timestamp"
_AMOUNTS_DDL = """open_price decimal(20,10), high_price decimal(20,10), low_price decimal(20,10),
    close_price decimal(20,10), volume decimal(38,18)"""
_LEVELS_DDL = "entry_price double, take_profit_price double, stop_loss_price double"
_MAIN_INDICATORS_DDL = ", ".join(f"{name} double" for name in MAIN_INDICATORS)

# Dimensions

SYMBOLS = TableSpec(
    "dim_symbol",
    "symbol_id bigint, symbol_name string, aliases array<struct<token:string,relevance:double>>",
    key=["symbol_name"],
    is_input=True,
    surrogate="symbol_id",
)
INTERVALS = TableSpec(
    "dim_interval",
    "interval_id bigint, interval_name string, interval_seconds int",
    key=["interval_name"],
    is_input=True,
    surrogate="interval_id",
)
RULES = TableSpec(
    "dim_metric",
    """metric_id bigint, metric_code string, metric_name string, description string,
    indicator_name string, compare_name string, window_size int, window_unit string,
    threshold_start decimal(10,4), threshold_end decimal(10,4), direction string, inclusive boolean,
    side string, category string, metric_weight decimal(6,2), is_active boolean, symbol_id bigint,
    interval_id bigint, trial_weights array<decimal(6,2)>, created_at timestamp""",
    key=["metric_code"],
    is_input=True,
    surrogate="metric_id",
)
INDICATOR_TYPES = TableSpec(
    "dim_indicator_type",
    "type_id bigint, type_name string, family string",
    key=["type_name"],
    surrogate="type_id",
)
TAGS = TableSpec(
    "dim_tag", "tag_id bigint, tag_name string", key=["tag_name"], surrogate="tag_id"
)

# Candles

FEED = TableSpec(
    "kline_feed",
    "msg_id bigint, msg_key string, payload string, received_at timestamp",
    key=["msg_id"],
    is_input=True,
)
FEED_QUARANTINE = TableSpec(
    "kline_feed_quarantine",
    f"{FEED.schema}, verdict string, symbol string",
    key=["msg_id"],
    grows_by="msg_id",
)
FEED_VERDICTS = TableSpec(
    "kline_feed_verdicts",
    "hour_start timestamp, verdict string, messages bigint",
    key=["hour_start", "verdict"],
)
CANDLES = TableSpec(
    "fact_kline",
    f"kline_id bigint, {_SERIES_DDL}, {_AMOUNTS_DDL}, {_SPAN_DDL}",
    key=CANDLE_KEY,
    is_input=True,
    surrogate="kline_id",
    grows_by="open_time",
    partition_by=["interval_id"],
    dated_by="open_time",
)
# ``was_current`` flags candles that were archived into this table. Source files lack the column.
CANDLE_HISTORY = replace(
    CANDLES, name="fact_kline_history", schema=f"{CANDLES.schema}, was_current boolean"
)
LATEST_CANDLES = TableSpec(
    "live_kline",
    f"{_SERIES_DDL}, open_time timestamp, {_AMOUNTS_DDL}, closed boolean, msg_id bigint",
    key=SERIES_KEY,
)
STREAMED_CANDLES = TableSpec(
    "streamed_kline",
    f"{_SERIES_DDL}, {_SPAN_DDL}, {_AMOUNTS_DDL}",
    key=CANDLE_KEY,
    grows_by="open_time",
    dated_by="open_time",
)
RESAMPLE_PARTS = replace(STREAMED_CANDLES, name="resampled_kline_part")
REPLAYED_MESSAGES = TableSpec(
    "replayed_kline_message",
    f"msg_id bigint, {_SERIES_DDL}, open_time timestamp, {_AMOUNTS_DDL}",
    key=[*CANDLE_KEY, "msg_id"],
    grows_by="open_time",
    dated_by="open_time",
)
FEED_RECONCILIATION = TableSpec(
    "kline_feed_reconciliation",
    f"""{_SERIES_DDL}, open_time timestamp, messages bigint, last_msg_id bigint, corrected boolean,
    state string""",
    key=CANDLE_KEY,
)
RESAMPLED_CANDLES = TableSpec(
    "resampled_kline",
    f"symbol_id bigint, {_SPAN_DDL}, {_AMOUNTS_DDL}",
    key=["symbol_id", "open_time", "close_time"],
    grows_by="open_time",
)

# Indicators

INDICATORS = TableSpec(
    "fact_indicator",
    f"{_SERIES_DDL}, {_SPAN_DDL}, indicator string, indicator_value double",
    key=[*CANDLE_KEY, "indicator"],
)
LIVE_INDICATORS = TableSpec(
    "live_indicator",
    f"{_SERIES_DDL}, open_time timestamp, {_MAIN_INDICATORS_DDL}",
    key=CANDLE_KEY,
)
FEATURES = TableSpec(
    "candle_features",
    f"""{_SERIES_DDL}, {_SPAN_DDL}, close_price decimal(20,10), volume decimal(38,18), {_MAIN_INDICATORS_DDL},
    fired_codes string, news_count bigint, sentiment_weighted double""",
    key=CANDLE_KEY,
    partition_by=["interval_id"],
    dated_by="open_time",
)
INDICATOR_EXPORT = TableSpec(
    "indicator_export",
    f"{_SERIES_DDL}, {_SPAN_DDL}, indicator string, indicator_value decimal(18,8), family string",
    key=[*CANDLE_KEY, "indicator"],
    partition_by=["family"],
)
INDICATOR_OVERFLOW = TableSpec(
    "indicator_export_quarantine",
    f"{INDICATORS.schema}, family string",
    key=INDICATORS.key,
)

# Signal history, read by the backtest, analytics and pattern mining jobs

PREDICTIONS = TableSpec(
    "fact_prediction",
    f"""id bigint, {_SERIES_DDL}, signal_time timestamp, signal_type string, {_LEVELS_DDL},
    market_score double, market_bias string, status string, created_at timestamp""",
    key=["id"],
    is_input=True,
    partition_by=["interval_id"],
    dated_by="signal_time",
    natural_key=[*SIGNAL_TIME_KEY, "signal_type"],
)
RESULTS = TableSpec(
    "fact_prediction_result",
    """id bigint, prediction_id bigint, result_status string, exit_price double, pnl_pct double,
    confirmed_at timestamp, created_at timestamp""",
    key=["prediction_id"],
    is_input=True,
    surrogate="id",
    grows_by="prediction_id",
)
LOGGED_METRIC_VALUES = TableSpec(
    "fact_metric_value",
    f"""id bigint, {_SERIES_DDL}, calculating_at timestamp, metric_id bigint,
    metric_value decimal(8,4), created_at timestamp""",
    key=[*SERIES_KEY, "calculating_at", "metric_id"],
    is_input=True,
    grows_by="calculating_at",
    partition_by=["interval_id"],
    dated_by="calculating_at",
)

# Output of the active rules, stored separately from the signal history

METRIC_VALUES = TableSpec(
    "active_metric_value",
    f"""{_SERIES_DDL}, open_time timestamp, calculating_at timestamp, metric_id bigint,
    metric_value decimal(8,4)""",
    key=[*CANDLE_KEY, "metric_id"],
    stepping=["open_time", "calculating_at"],
)
SIGNALS = TableSpec(
    "active_prediction",
    f"""id bigint, {_SERIES_DDL}, open_time timestamp, signal_time timestamp, signal_type string,
    guard string, {_LEVELS_DDL}, market_score decimal(18,2), market_bias string, status string,
    created_at timestamp""",
    key=CANDLE_KEY,
    stepping=["id", "open_time", "signal_time"],
)
LIVE_SIGNALS = replace(SIGNALS, name="live_prediction")
SIGNAL_RESULTS = TableSpec(
    "active_prediction_result",
    f"{RESULTS.schema}, {_SERIES_DDL}, signal_time timestamp",
    key=["prediction_id"],
    rewinds_by="signal_time",
    stepping=["id", "prediction_id"],
)
NEWS_SIGNALS = TableSpec(
    "news_prediction",
    f"""id bigint, {_SERIES_DDL}, open_time timestamp, signal_time timestamp, signal_type string,
    technical_type string, guard string, {_LEVELS_DDL}, sentiment double, market_score double,
    status string, created_at timestamp""",
    key=CANDLE_KEY,
)
NEWS_SIGNAL_RESULTS = replace(SIGNAL_RESULTS, name="news_prediction_result")
OPEN_SIGNALS = TableSpec(
    "open_prediction",
    f"""prediction_id bigint, {_SERIES_DDL}, signal_time timestamp, signal_type string, {_LEVELS_DDL},
    last_price double""",
    key=["prediction_id"],
)

# News

PAGES = TableSpec(
    "news_pages",
    "page_id bigint, url string, html string, fetched_at timestamp",
    key=["page_id"],
    is_input=True,
)
PAGE_QUARANTINE = TableSpec(
    "news_pages_quarantine",
    "page_id bigint, url string, fetched_at timestamp, reason string",
    key=["page_id"],
    grows_by="page_id",
)
TERMS = TableSpec(
    "news_terms",
    "term_id bigint, kind string, term string, tag_name string, weight double",
    key=["term_id"],
    is_input=True,
)
ARTICLES = TableSpec(
    "news_fact",
    """id bigint, title string, url string, sentiment_score double, created_date timestamp,
    view_number int, tag_name string""",
    key=["url"],
    is_input=True,
    surrogate="id",
)
ARTICLE_COINS = TableSpec(
    "news_coin_fact",
    "news_id bigint, symbol_id bigint, confidence double",
    key=["news_id", "symbol_id"],
    grows_by="news_id",
)
WEIGHTED_SENTIMENT = TableSpec(
    "news_sentiment_weighted_fact",
    """news_id bigint, symbol_id bigint, event_time timestamp, raw_sentiment double,
    sentiment_label string, confidence double, tag_weight double, weighted_score double,
    final_score double, tag string""",
    key=["news_id", "symbol_id"],
    grows_by="news_id",
    dated_by="event_time",
)
TOPIC_WEIGHTS = TableSpec(
    "news_topic_weight",
    "tag string, since timestamp, tag_weight double",
    key=["tag", "since"],
)
SENTIMENT_WINDOWS = TableSpec(
    "news_sentiment_agg_fact",
    """symbol_id bigint, window_start timestamp, window_end timestamp, news_count bigint,
    sentiment_weighted double""",
    key=["symbol_id", "window_start"],
)

# Research and audit

WIN_PATTERNS = TableSpec(
    "win_patterns",
    "items string, items_hash string, freq bigint, pattern_size int, created_at timestamp",
    key=["items_hash"],
)
WIN_RULES = TableSpec(
    "win_rules",
    """antecedent string, consequent string, antecedent_hash string, consequent_hash string,
    confidence double, lift double, support double, created_at timestamp""",
    key=["antecedent_hash", "consequent_hash"],
)
REGIME_CENTRES = TableSpec(
    "regime_centres",
    "regime int, trend_strength double, momentum double, volatility double",
    key=["regime"],
)
MODEL_RUNS = TableSpec(
    "model_runs",
    """model string, path string, training_rows bigint, held_out_rows bigint, measure string,
    value double, created_at timestamp""",
    key=["model", "created_at"],
)
VIOLATIONS = TableSpec(
    "constraint_violations",
    "table_name string, row_id bigint, rule string",
    key=["table_name", "row_id", "rule"],
)
ORPHANS = TableSpec(
    "orphan_rows",
    "table_name string, column_name string, row_key string, value string",
    key=["table_name", "column_name", "row_key"],
)

ALL_TABLES = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
INPUT_TABLES = [spec for spec in ALL_TABLES.values() if spec.is_input]

# Auxiliary table templates, used with ``TableSpec.companion``

SAVEPOINTS = TableSpec(
    "savepoint",
    f"{_SERIES_DDL}, position bigint, open_time timestamp, state array<double>",
    key=[*SERIES_KEY, "position"],
)
SERIES_TIME_RANGES = TableSpec(
    "extent",
    f"{_SERIES_DDL}, first_time timestamp, resumed_at timestamp, last_time timestamp",
    key=SERIES_KEY,
)
SERIES_END_TIMES = TableSpec(
    "end", f"{_SERIES_DDL}, candles_until timestamp", key=SERIES_KEY
)
DICTIONARY_ENTRIES = TableSpec(
    "entry", "kind string, term string, meaning string", key=["kind", "term", "meaning"]
)

AUXILIARY_TABLES = [
    *(spec.companion(SAVEPOINTS) for spec in (CANDLES, STREAMED_CANDLES)),
    *(spec.companion(SERIES_TIME_RANGES) for spec in (CANDLES, STREAMED_CANDLES)),
    *(
        spec.companion(SERIES_END_TIMES)
        for spec in (SIGNAL_RESULTS, NEWS_SIGNAL_RESULTS)
    ),
    *(
        spec.companion(DICTIONARY_ENTRIES)
        for spec in (ARTICLE_COINS, SENTIMENT_WINDOWS)
    ),
]
