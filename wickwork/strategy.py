"""Strategy settings for converting scores into trades. Scoring rules are in ``dim_metric``."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

BUY, SELL, SIDEWAY = "BUY", "SELL", "SIDEWAY"
BULLISH, BEARISH = "BULLISH", "BEARISH"
PENDING = "PENDING"
WIN = "WIN"
LOSS = "LOSS"
EXPIRED = "EXPIRED"


@dataclass(frozen=True)
class Strategy:
    """Entry guards, exit levels and holding period.

    Attributes:
        bias_score: Market score threshold for classifying the market as bullish or bearish.
        conflict_score: Skip the trade if both the buy and sell scores reach this threshold.
        least_edge: Minimum difference between the buy and sell scores required to trade.
        confidence_band: Skip the trade if the higher score, as a fraction of the maximum score, is
            outside these bounds. When nearly every rule agrees, the price move is usually over.
        take_profit_atr: Take-profit distance from the entry price, in average true ranges (ATR).
        stop_loss_atr: Stop-loss distance from the entry price, in ATR.
        horizon: Number of intervals after which an unresolved signal expires.
    """

    bias_score: Decimal = Decimal(1)
    conflict_score: Decimal = Decimal(2)
    least_edge: Decimal = Decimal(1)
    confidence_band: tuple[Fraction, Fraction] = (Fraction("0.30"), Fraction("0.95"))
    take_profit_atr: float = 2
    stop_loss_atr: float = 1
    horizon: int = 12

    @classmethod
    def from_json(cls, text: str) -> Strategy:
        """Build a strategy from JSON overrides, such as ``{"confidence_band": [0.4, 0.9]}``."""
        parsers = {
            "confidence_band": lambda band: tuple(map(Fraction, band)),
            "take_profit_atr": float,
            "stop_loss_atr": float,
            "horizon": int,
        }
        overrides = json.loads(text, parse_float=Decimal)
        return cls(
            **{
                name: parsers.get(name, Decimal)(value)
                for name, value in overrides.items()
            }
        )


DEFAULT_STRATEGY = Strategy()
