"""As-of joins over time slices.

Rows and ticks of a symbol are put in order within slices of time. Each slice
also gets the last tick of the slices before it, however old, so a symbol that
holds most rows is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a symbol are put in order by tasks that cover this much time each.
SLICE_MS = 600_000


def with_latest(rows: DataFrame, ticks: DataFrame, at: str, name: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Adds ``name``: the latest of ``ticks(symbol, ts_ms, tick)`` of the same
    symbol whose ``ts_ms`` is at most the row's time ``at`` (an expression), as a
    struct of ``ts_ms`` and ``tick``; null if there is none.

    A symbol must have one tick per ``ts_ms`` at most."""
    return rows.sparkSession.sql(
        f"""
        WITH events AS (
            SELECT symbol, ts_ms AS at_ms, FALSE AS is_row, named_struct('ts_ms', ts_ms, 'tick', tick) AS latest, NULL AS row FROM {{ticks}}
            UNION ALL SELECT symbol, {at}, TRUE, NULL, struct(*) FROM {{rows}}
        ), sliced AS (SELECT *, floor(at_ms / {slice_ms}) AS slice FROM events),
        handed_on AS (
            SELECT symbol, slice, max(max(latest)) OVER (PARTITION BY symbol ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
            FROM (SELECT symbol, slice, named_struct('ts_ms', latest.ts_ms, 'tick', latest.tick) AS latest FROM sliced WHERE latest IS NOT NULL
                  UNION ALL SELECT symbol, slice, NULL FROM sliced WHERE is_row)
            GROUP BY symbol, slice
        ), ordered AS (
            SELECT symbol, slice, is_row, row, last(latest, TRUE) OVER (PARTITION BY symbol, slice ORDER BY at_ms, is_row ROWS UNBOUNDED PRECEDING) AS latest
            FROM sliced
        )
        SELECT row.*, coalesce(latest, earlier) AS {name} FROM ordered LEFT JOIN handed_on USING (symbol, slice) WHERE is_row
        """,
        rows=rows,
        ticks=ticks,
    )
