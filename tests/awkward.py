"""Small warehouse tables covering edge cases that are rare in real data. All rows are synthetic."""

from __future__ import annotations

import random
from decimal import Decimal

from tests.support import (
    HOUR,
    INTERVAL_IDS,
    START,
    make_article,
    make_candle,
    make_feed_message,
    result,
    rule,
    signal,
)

UNKNOWN_ID = 99
RETIRED_RULES = 70


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    candles, rules = _candles(rng), _rules()
    signals = _signals(rng, candles)
    return {
        "dim_symbol": _symbols(),
        "dim_metric": rules,
        "kline_feed": _feed(rng),
        "fact_kline": candles,
        "fact_kline_history": _history(rng, candles),
        "fact_prediction": signals,
        "fact_prediction_result": _results(rng, signals),
        "fact_metric_value": _metric_values(rng, signals),
        "news_pages": _pages(),
        "news_fact": _articles(rng),
        "news_terms": _terms(),
    }


def generate_random_walk(
    rng: random.Random, slots, start_price: str, tick_size: str, **candle_kwargs
) -> list[dict]:
    """Generate candles whose close is a random walk from ``start_price`` in ``tick_size`` multiples."""
    close = Decimal(start_price)
    tick = Decimal(tick_size)
    candles = []
    for slot in slots:
        open_price = close
        close = close + tick * rng.randint(-9, 9)
        high = max(open_price, close) + tick * rng.randint(0, 4)
        low = min(open_price, close) - tick * rng.randint(0, 4)
        integer_part = rng.randrange(10 ** rng.choice([2, 2, 12]))
        volume = f"{integer_part}.{rng.randrange(10**18):018}"
        candles.append(
            make_candle(
                slot, close, high, low, volume, open_price=open_price, **candle_kwargs
            )
        )
    return candles


def _candles(rng: random.Random) -> list[dict]:
    slots_with_gaps = [
        slot for slot in range(480) if slot % 97 != 50 and not 300 <= slot < 330
    ]
    main_series = generate_random_walk(rng, slots_with_gaps, "100", "0.13")
    main_series[120] |= {
        "high_price": main_series[120]["low_price"],
        "low_price": main_series[120]["high_price"],
    }
    main_series[400] |= {
        f"{name}_price": Decimal(0) for name in ("open", "high", "low", "close")
    }
    for flat_candle in main_series[200:225]:
        flat_candle |= {
            f"{name}_price": Decimal(100) for name in ("open", "high", "low", "close")
        }
        flat_candle["volume"] = Decimal(0)

    epoch_offset_days = -(START - START.replace(year=1970, month=1)).days
    candles = [
        *main_series,
        *generate_random_walk(
            rng, range(230), "0.0000012345", "0.0000000007", symbol_id=2, interval="2h"
        ),
        *generate_random_walk(rng, range(90), "31000", "7", interval="15m"),
        *generate_random_walk(rng, range(44), "31000", "7", interval="30m"),
        *generate_random_walk(
            rng, [*range(60), *range(900, 930)], "5", "0.001", interval="1s"
        ),
        *generate_random_walk(
            rng,
            range(epoch_offset_days - 20, epoch_offset_days + 20),
            "7",
            "0.01",
            interval="1d",
        ),
        *generate_random_walk(rng, range(60), "50", "0.1", symbol_id=UNKNOWN_ID),
        *generate_random_walk(
            rng, range(60), "50", "0.1", symbol_id=2, interval_id=UNKNOWN_ID
        ),
        *(make_candle(slot, "0.1", volume=0, symbol_id=3) for slot in range(70)),
        make_candle(0.5, "4", volume=-1, symbol_id=4),
    ]
    rng.shuffle(candles)
    return candles


def _history(rng: random.Random, current_candles: list[dict]) -> list[dict]:
    corrected = [row | {"volume": row["volume"] + 1} for row in current_candles[5:10]]
    return [
        *generate_random_walk(rng, range(-70, -3), "100", "0.13"),
        *current_candles[:5],
        *corrected,
    ]


def _symbols() -> list[dict]:
    def make_alias(token: str | None, relevance: float | None) -> dict:
        return {"token": token, "relevance": relevance}

    return [
        {
            "symbol_name": "AAA",
            "aliases": [make_alias("Alpha", 0.4), make_alias("ALPHA", 0.9), None],
        },
        {
            "symbol_name": "BBB",
            "aliases": [make_alias("bêta", None), make_alias("alpha", 0.1)],
        },
        {
            "symbol_name": "CCC",
            "aliases": [make_alias(None, 1.0), make_alias("two words", 1.0)],
        },
        {"symbol_name": "DDD", "aliases": []},
        {"symbol_name": "EEE", "aliases": None},
    ]


def _rules() -> list[dict]:
    retired_rules = [
        rule(
            ["old", "Old", 'öld "x"'][i % 3] + str(i),
            weight=["1.25", "0.95", "-0.40", "1.10"][i % 4],
            side=["BUY", "SELL", "BUY", "SELL", None][i % 5],
            is_active=False,
            trial_weights=[None, [], [Decimal(2), None, Decimal("0.5")]][i % 3],
        )
        for i in range(1, RETIRED_RULES + 1)
    ]
    return [
        *retired_rules,
        rule(
            "band",
            threshold_start="50",
            threshold_end="80",
            weight="1.5",
            category="momentum",
        ),
        rule(
            "at_level",
            "PRICE",
            threshold_start="0.1",
            inclusive=True,
            weight="0.3",
            symbol_id=3,
        ),
        rule("over", "EMA9", compare_name="SMA14", weight="1.2", category=None),
        rule(
            "cross_level",
            "RSI14",
            "CROSS_UP",
            threshold_start="50",
            category="momentum",
        ),
        rule("flow", "OBV", "TREND_UP", window_size=3, category="volume"),
        rule("floor", "BB_DOWN14", "REJECT", side=None),
        rule("hot", "STOCH_RSI", threshold_start="0.9", weight="-0.5"),
        rule(
            "under",
            "PRICE",
            "BELOW",
            "1.4",
            "SELL",
            compare_name="EMA20",
            inclusive=True,
        ),
        rule(
            "rollover", "MACD", "CROSS_DOWN", "1.3", "SELL", compare_name="MACD_SIGNAL"
        ),
        rule("long_fall", "EMA21", "TREND_DOWN", "0.9", "SELL", window_size=101),
        rule(
            "swell",
            "ATR14",
            "EXPAND",
            "0.7",
            "SELL",
            window_size=7,
            category="volatility",
        ),
        rule(
            "ceiling",
            "BB_UP14",
            "REJECT",
            "0.6",
            "SELL",
            interval_id=INTERVAL_IDS["2h"],
        ),
        rule("no_level", weight="0"),
        rule("no_window", direction="TREND_UP", window_size=0, weight="0.01"),
        rule("lower_case", "rsi14", threshold_start="1", weight="0.01"),
        rule("no_partner", compare_name="VWAP", threshold_start="1", weight="0.01"),
        rule(
            "no_direction",
            direction="above",
            threshold_start="1",
            weight="0.01",
            side="buy",
        ),
    ]


def _feed(rng: random.Random) -> list[dict]:
    def generate_price() -> str:
        return f"{100 + rng.randint(-300, 300) / 100:.2f}"

    valid_payload = make_feed_message(600)["payload"]
    malformed_payloads = [
        None,
        "",
        "[]",
        "null",
        "7",
        valid_payload[:-9],
        f"{valid_payload} and more",
        valid_payload.replace('"', "'"),
    ]
    rows = [
        *(
            make_feed_message(slot, generate_price())
            for slot in [*range(478, 500), 147, 310, 490, 491]
        ),
        *(
            make_feed_message(slot, generate_price(), " bbb ", "15m")
            for slot in [*range(21), 3, 4]
        ),
        *(
            make_feed_message(slot, generate_price(), closed=False)
            for slot in (499, 500, 500)
        ),
        *({"payload": payload, "received_at": START} for payload in malformed_payloads),
        make_feed_message(601, close=None),
        make_feed_message(601, close=10),
        make_feed_message(601, "1e1"),
        make_feed_message(601, "10.00000000001"),
        make_feed_message(601, "12345678901"),
        make_feed_message(601, closed="true"),
        make_feed_message(601, open_time=1_722_470_400),
        make_feed_message(601, low="11"),
        make_feed_message(601, interval="1H"),
        make_feed_message(601.5),
        make_feed_message(601, symbol="new"),
        make_feed_message(601, symbol="N" * 21),
        make_feed_message(
            2,
            "000000000007.500000000000",
            "DDD",
            volume="9" * 14 + "." + "9" * 18,
            note=[1],
        ),
    ]
    rng.shuffle(rows)
    rows_with_ids = [row | {"msg_id": msg_id} for msg_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::5]


def _signals(rng: random.Random, candles: list[dict]) -> list[dict]:
    signals = []
    for row in candles:
        for side, sign in (("BUY", 1), ("SELL", -1)):
            if rng.random() < 0.22:
                entry_price = float(row["close_price"])
                stop_offset = sign * entry_price * rng.choice([0.003, 0.01, 0.2])
                series_key = {name: row[name] for name in ("symbol_id", "interval_id")}
                hour = (row["close_time"] - START) / HOUR
                signals.append(
                    signal(
                        hour,
                        side,
                        entry_price,
                        entry_price + 2 * stop_offset,
                        entry_price - stop_offset,
                        **series_key,
                    )
                )
    return [
        *signals,
        signal(1.25, "buy"),
        signal(2.25, "SIDEWAY", None, None, None, status="EXPIRED"),
        signal(3.25, stop=None),
        signal(4.25, entry=0.0),
        signal(5.25, stop=100.0),
        signal(6.25, target=90.0, stop=110.0),
        signal(7.25, status="pending", market_bias="up"),
        signal(8.25, symbol_id=5),
        signal(302, target=1e6, stop=-1.0),
    ]


def _results(rng: random.Random, signals: list[dict]) -> list[dict]:
    results = []
    for prediction_id, row in enumerate(signals[:-9], start=1):
        hour = (row["signal_time"] - START) / HOUR
        # PnL drifts down over time; many results share a confirmation time or predate their signal.
        pnl = round(rng.gauss(0.4, 2) - (hour % 200 > 150) * (hour % 200 - 150) / 3, 4)
        confirmed_hour = rng.choice([hour + 3, hour + 3, hour + 30, hour - 1.0001, 400])
        if rng.random() < 0.8:
            results.append(result(prediction_id, pnl, confirmed_hour))
    overrides = [{"pnl_pct": None}, {"confirmed_at": None}, {"result_status": "win"}]
    for row, override in zip(
        results, [*overrides, {"created_at": None}, {"exit_price": None}]
    ):
        row |= override
    return [*results, result(10**6, 1.0, 0)]


def _metric_values(rng: random.Random, signals: list[dict]) -> list[dict]:
    bars = sorted(
        {(row["symbol_id"], row["interval_id"], row["signal_time"]) for row in signals}
    )
    metric_rows = []
    for symbol_id, interval_id, signal_time in bars[5:]:
        correlated_ids = rng.choice([(2, 5, 12, 65, 67), (1, 3, 8, 64, 66)])
        for metric_id in {*correlated_ids, 4, 6, RETIRED_RULES, 1_000}:
            if rng.random() < (0.8 if metric_id in correlated_ids else 0.4):
                value = Decimal(rng.choice(["1", "1", "1", "1", "0.5", "0", "-1"]))
                bar_key = {
                    "symbol_id": symbol_id,
                    "interval_id": interval_id,
                    "calculating_at": signal_time,
                }
                metric_rows.append(
                    bar_key | {"metric_id": metric_id, "metric_value": value}
                )
    return metric_rows


def _pages() -> list[dict]:
    html_bodies = [
        None,
        "",
        "<title>cut off",
        "<title> \n </title>",
        "<titles>no</titles><TITLE lang='en'>\tAlpha &amp;lt; soars\n&#39;up&#39; </TITLE>",
        '<title>a</title><svg><title>icon</title></svg><span class="views">1,234</span>',
        '<title>b</title><time datetime="2024-03-09T17:05:00+07:00">'
        '<span class="views">1.2K</span>',
        '<title>c</title><time datetime="2024-02-30T00:00:00Z">'
        '<span class="views">2147483648</span>',
        '<title>d</title><time>now</time><time datetime="2024-03-09T17:05:00Z">',
        '<title>hack ban</title><time class="x" datetime="2024-03-09 17:05:00Z">',
        f"<title>{'😀' * 500}</title>",
        f"<title>{'x' * 501}</title>",
    ]
    urls = ["HTTP://News.Example:80/a?", "no-scheme/", "https://x.example#"]
    pages = [
        *(
            {"url": f"{urls[n % 3]}{n}", "html": html}
            for n, html in enumerate(html_bodies)
        ),
        {
            "url": "https://again.example",
            "html": "<title>next</title>",
            "fetched_at": START + HOUR,
        },
        {"url": "https://again.example", "html": "<title>first sinks</title>"},
        {"url": "https://again.example", "html": "<title>same second</title>"},
        {"url": "https://stored.example", "html": "<title>known</title>"},
        {"url": "https://long.example/" + "u" * 500, "html": "<title>far</title>"},
    ]
    rows_with_ids = [
        {"page_id": page_id, "fetched_at": START} | row
        for page_id, row in enumerate(pages)
    ]
    return rows_with_ids + rows_with_ids[::4]


def _articles(rng: random.Random) -> list[dict]:
    coins = ["Alpha", "$ALPHA's", "BÊTA", "alpha/bêta", "alphabet", "two words", "市场"]
    words = ["soars", "sinks", "SOARS soars", "hack", "ban hack", "calm", ""]
    hosts = [
        "https://news.example/",
        "http://NEWS.example:8/",
        "https://www.news.example/",
        "x/",
    ]
    articles = [
        make_article(
            f"{rng.choice(coins)} {rng.choice(words)}",
            rng.choice([rng.randrange(0, 470, 2), rng.uniform(0, 470), 100.5]),
            rng.choice([0.05, -0.05, 1.7, round(rng.uniform(-1, 1), 3)]),
            url=f"{rng.choice(hosts)}{i}",
            tag_name=rng.choice([None, "", " Breach ", "POLICY", "other"]),
        )
        for i in range(300)
    ]
    return [
        *articles,
        make_article("", -5, url="https://stored.example"),
        make_article("alpha", -5, 0.3),
    ]


def _terms() -> list[dict]:
    rows = [
        ("polarity", "soars", None, 0.2),
        ("polarity", "Soars", None, 0.8),
        ("polarity", "sinks", None, -0.7),
        ("polarity", "calm", None, 0.1),
        ("polarity", "CALM", None, None),
        ("polarity", None, None, 1.0),
        ("Polarity", "hack", None, -1.0),
        ("keyword", "hack", "Breach", None),
        ("keyword", "HACK", "breach", None),
        ("keyword", "hack", "Alarm", None),
        ("keyword", "ban", "Policy", None),
        ("keyword", "ban", "Breach", None),
        ("keyword", "soars", None, None),
        ("tag", "Breach", None, 1.9),
        ("tag", "policy", None, None),
        ("tag", None, None, 0.25),
        ("source", "NEWS.example", None, 0.5),
        (None, "alpha", None, 0.5),
    ]
    return [dict(zip(("kind", "term", "tag_name", "weight"), row)) for row in rows]
