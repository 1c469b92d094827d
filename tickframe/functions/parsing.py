"""Lenient number parsing for decoded JSON fields.

Exchange payloads carry numbers either as JSON numbers or as numeric strings.
Fields are first taken as text; these expressions turn text into typed
values, giving null for absent, non-numeric or NaN input instead of failing."""

from __future__ import annotations


_DECIMAL = r"^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def text_to_double(text: str) -> str:
    """A double from decimal text; a cast alone would also take ``12d`` or ``0x1p3``."""
    return f"CASE WHEN {text} RLIKE '{_DECIMAL}' THEN try_cast({text} AS DOUBLE) END"


def text_to_long(text: str) -> str:
    """A long from integral text: ``17``, ``"17"`` and ``17.0`` give 17; ``1.5`` gives null."""
    d = text_to_double(text)
    integral = f"(NOT isnan({d}) AND {d} = floor({d}) AND abs({d}) < 9.0E18)"
    return (
        f"coalesce(try_cast({text} AS BIGINT), "
        f"CASE WHEN {integral} THEN try_cast(try_cast({text} AS DECIMAL(38,10)) AS BIGINT) END)"
    )
