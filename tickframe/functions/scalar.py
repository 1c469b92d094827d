"""Row-wise expressions: receive-time buckets, safe ratios and row features."""

from __future__ import annotations

import math

MINUTE_MS = 60_000
BASIS_POINTS = 10_000


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return f"`{name}`"


def safe_div(num: str, den: str) -> str:
    """num / den, null when den is 0 or either side is null."""
    return f"try_divide({num}, {den})"


def receive_ms(recv_unix: str = "recv_unix") -> str:
    """Receive time in epoch milliseconds: ``recv_unix * 1000`` truncated."""
    return f"CAST({recv_unix} * 1000D AS BIGINT)"


def bucket_start(ts_ms: str = "ts_ms", width_ms: int = MINUTE_MS) -> str:
    """Start of the ``width_ms`` bucket holding ``ts_ms`` (floor division)."""
    return f"({ts_ms} - pmod({ts_ms}, {width_ms}L))"


def flag_from_text(c: str) -> str:
    """Staged flags are the text ``True`` / ``False``; anything else is null."""
    return f"CASE WHEN {c} = 'True' THEN TRUE WHEN {c} = 'False' THEN FALSE END"


def positive(c: str) -> str:
    """``c > 0`` where null fails and NaN never passes."""
    return f"({c} > 0 AND NOT isnan({c}))"


def direction(later: str, earlier: str) -> str:
    """Sign of ``later - earlier`` as -1, 0 or 1."""
    return f"CAST(signum({later} - {earlier}) AS TINYINT)"


def spread_bp(spread: str = "spread", mid: str = "mid") -> str:
    return f"{BASIS_POINTS}D * {safe_div(spread, mid)}"


def quote_staleness_ms(bucket_ms: str = "bucket_ms", src_ts_ms: str = "src_ts_ms", width_ms: int = MINUTE_MS) -> str:
    """Milliseconds from the minute's chosen quote to the end of the minute."""
    return f"({bucket_ms} + {width_ms}L - {src_ts_ms})"


def taker_imbalance(buy: str = "taker_buy_qty", sell: str = "taker_sell_qty") -> str:
    return safe_div(f"({buy} - {sell})", f"({buy} + {sell})")


def taker_total(buy: str = "taker_buy_qty", sell: str = "taker_sell_qty") -> str:
    """Taker volume with a missing side counted as 0, so it is never null."""
    return f"(coalesce({buy}, 0D) + coalesce({sell}, 0D))"


def size_imbalance(bid_qty: str = "bid_qty", ask_qty: str = "ask_qty") -> str:
    return safe_div(f"({bid_qty} - {ask_qty})", f"({bid_qty} + {ask_qty})")


def microprice_premium_bp(mid: str = "mid", spread: str = "spread", bid_qty: str = "bid_qty", ask_qty: str = "ask_qty") -> str:
    """Size-weighted microprice over the mid, in basis points.

    Bid and ask are rebuilt from mid and spread; the microprice weights the
    ask by the bid size and the bid by the ask size."""
    bid = f"({mid} - {spread} / 2D)"
    ask = f"({mid} + {spread} / 2D)"
    micro = safe_div(f"({ask} * {bid_qty} + {bid} * {ask_qty})", f"({bid_qty} + {ask_qty})")
    return f"{BASIS_POINTS}D * {safe_div(f'({micro} - {mid})', mid)}"


def premium_bp(price: str = "vwap", mid: str = "mid") -> str:
    return f"{BASIS_POINTS}D * {safe_div(f'({price} - {mid})', mid)}"


def cyclic_time(bucket_ms: str = "bucket_ms") -> dict[str, str]:
    """Minute-of-hour and hour-of-day (UTC, from the epoch value) as sine and cosine."""
    minute = f"CAST(pmod(floor({bucket_ms} / 60000), 60) AS DOUBLE)"
    hour = f"CAST(pmod(floor({bucket_ms} / 3600000), 24) AS DOUBLE)"
    two_pi = repr(2.0 * math.pi) + "D"
    return {
        "min_sin": f"sin({two_pi} * {minute} / 60D)",
        "min_cos": f"cos({two_pi} * {minute} / 60D)",
        "hour_sin": f"sin({two_pi} * {hour} / 24D)",
        "hour_cos": f"cos({two_pi} * {hour} / 24D)",
    }
