"""Trading-signal and sentiment labels.

Threshold comparisons on moving averages use exact decimal sums rather than
floating-point means, so that a flat price series compares equal to itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RSI bands: oversold below, overbought above.
RSI_OVERSOLD = 30
RSI_OVERBOUGHT = 70

SIGNAL_VALUES = ("oversold", "overbought", "neutral")
TREND_VALUES = ("uptrend", "downtrend", "neutral")
RECOMMENDATION_VALUES = ("strong_buy", "strong_sell", "hold")

def rsi_value(avg_gain: Column, avg_loss: Column) -> Column:
    """Relative strength index from mean gain and loss; 100 when there is no loss."""
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss))


def rsi_signal(gain_sum: Column, loss_sum: Column) -> Column:
    """``overbought`` when RSI > 70, ``oversold`` when RSI < 30, from exact gain and loss sums.

    RSI > 70 is G/L > 7/3, i.e. 3G > 7L (or no loss at all); RSI < 30 is 7G < 3L.
    """
    gain_sum = gain_sum.cast("decimal(28,8)")
    loss_sum = loss_sum.cast("decimal(28,8)")
    return (F.when((loss_sum == 0) | (gain_sum * 3 > loss_sum * 7), F.lit("overbought"))
            .when(gain_sum * 7 < loss_sum * 3, F.lit("oversold"))
            .otherwise(F.lit("neutral")))


def trend_direction(sum_short: Column, n_short: Column, sum_long: Column, n_long: Column) -> Column:
    """``uptrend`` when the short mean exceeds the long one, compared as S5*n20 against S20*n5."""
    left = sum_short.cast("decimal(28,8)") * n_long.cast("decimal(3,0)")
    right = sum_long.cast("decimal(28,8)") * n_short.cast("decimal(3,0)")
    return (F.when(left > right, F.lit("uptrend"))
            .when(left < right, F.lit("downtrend"))
            .otherwise(F.lit("neutral")))


def trade_recommendation(trend: Column, signal: Column) -> Column:
    """``strong_buy`` on an oversold uptrend, ``strong_sell`` on an overbought downtrend, else ``hold``."""
    return (F.when((trend == "uptrend") & (signal == "oversold"), F.lit("strong_buy"))
            .when((trend == "downtrend") & (signal == "overbought"), F.lit("strong_sell"))
            .otherwise(F.lit("hold")))


def market_sentiment(avg_rsi: Column, digits: int = 9) -> Column:
    """Sentiment label of the mean market RSI, rounded before the bands are tested."""
    rounded = F.round(avg_rsi, digits)
    return (F.when(rounded > 70, F.lit("Extreme Greed"))
            .when(rounded > 60, F.lit("Greed"))
            .when(rounded < 30, F.lit("Extreme Fear"))
            .when(rounded < 40, F.lit("Fear"))
            .otherwise(F.lit("Neutral")))


def intraday_volatility(high: Column, low: Column) -> Column:
    """(high - low) / low when low > 0, otherwise 0."""
    return F.when(low > 0, (high - low) / low).otherwise(F.lit(0.0))
