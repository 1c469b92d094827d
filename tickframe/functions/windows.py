"""Window expressions over one symbol's rows ordered by minute.

All frames count rows, not minutes: a gap of several minutes between two
rows is spanned by a single lag. The per-symbol partition holds at most one
row per minute, so its size is bounded by the time span, not by tick volume.
"""

from __future__ import annotations

from tickframe.functions.scalar import safe_div

BY_SYMBOL = "PARTITION BY symbol ORDER BY bucket_ms"


def frame(rows: int, spec: str = BY_SYMBOL) -> str:
    """This row and the ``rows - 1`` before it."""
    return f"({spec} ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)"


def lag(c: str, n: int = 1, spec: str = BY_SYMBOL) -> str:
    return f"lag({c}, {n}) OVER ({spec})"


def simple_return(c: str, spec: str = BY_SYMBOL) -> str:
    """``c / previous c - 1``; null on the first row."""
    return f"({safe_div(c, lag(c, 1, spec))} - 1D)"


def trailing_mean_abs(c: str, rows: int = 5, spec: str = BY_SYMBOL) -> str:
    """Mean of |c| over this row and the ``rows - 1`` before; nulls skipped."""
    return f"avg(abs({c})) OVER {frame(rows, spec)}"


def first_difference(c: str, spec: str = BY_SYMBOL) -> str:
    return f"({c} - {lag(c, 1, spec)})"


def log_return(c: str, n: int, spec: str = BY_SYMBOL) -> str:
    """``ln(c / c n rows earlier)``; null when undefined."""
    return f"ln({safe_div(c, lag(c, n, spec))})"


def rolling_std(c: str, rows: int, min_count: int, spec: str = BY_SYMBOL) -> str:
    """Population standard deviation over this row and ``rows - 1`` before,
    null unless the frame holds at least ``min_count`` non-null values."""
    f = frame(rows, spec)
    return f"CASE WHEN count({c}) OVER {f} >= {min_count} THEN stddev_pop({c}) OVER {f} END"


def rolling_zscore(c: str, rows: int = 30, min_count: int = 5, spec: str = BY_SYMBOL) -> str:
    """``(c - mean) / population std`` over this row and ``rows - 1`` before.

    Null when ``c`` is null, the frame has fewer than ``min(rows, min_count)``
    non-null values, or the deviation is 0."""
    f = frame(rows, spec)
    sd = f"stddev_pop({c}) OVER {f}"
    enough = f"count({c}) OVER {f} >= {min(rows, min_count)}"
    return f"CASE WHEN {c} IS NOT NULL AND {enough} AND {sd} <> 0 THEN ({c} - avg({c}) OVER {f}) / {sd} END"


def forward_fill(c: str, spec: str = BY_SYMBOL) -> str:
    """The latest non-null value of ``c`` up to this row, without limit."""
    return f"last({c}, TRUE) OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
