"""How far each day's feature values lie from those of all earlier days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Size of the quantile sketches; the share of values below a number is off by about 0.0014 at most.
SKETCH_SIZE = 2000
#: A distribution is compared through this many values, each standing for an equal share.
N_QUANTILES = 1000


def daily_drift(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature and UTC day but the first: the day's rows and nulls,
    and ``ks``, the greatest distance between the cumulative distributions of the
    day's values and of all earlier ones. It is null if either has no value.

    Each day is reduced to one sketch per feature where its rows are read, and a
    day's history is the merged sketches of the days before it. So the values
    are read once, however many days are compared."""
    sketches = ", ".join(
        f"named_struct('feature', '{c}', 'n_null', count_if(`{c}` IS NULL), 'values', kll_sketch_agg_double(CAST(`{c}` AS DOUBLE), {SKETCH_SIZE}))" for c in features
    )
    quantiles = f"array({', '.join(f'{(i + 0.5) / N_QUANTILES}D' for i in range(N_QUANTILES))})"
    return rows.sparkSession.sql(
        f"""
        WITH days AS (
            SELECT date_from_unix_date(CAST(floor(bucket_ms / 86400000) AS INT)) AS day, count(1) AS n_rows, array({sketches}) AS sketches FROM {{rows}} GROUP BY 1
        ), by_feature AS (SELECT day, n_rows, inline(sketches) FROM days),
        with_history AS (
            SELECT *, lag(day) OVER (PARTITION BY feature ORDER BY day) AS previous,
                   kll_merge_agg_double(values) OVER (PARTITION BY feature ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
            FROM by_feature
        ), points AS (
            SELECT feature, day, n_rows, n_null, explode_outer(CASE WHEN kll_sketch_get_n_double(values) > 0 AND kll_sketch_get_n_double(earlier) > 0 THEN concat(
                transform(kll_sketch_get_quantile_double(values, {quantiles}), x -> named_struct('x', x, 'step', 1)),
                transform(kll_sketch_get_quantile_double(earlier, {quantiles}), x -> named_struct('x', x, 'step', -1))
            ) END) AS point
            FROM with_history WHERE previous IS NOT NULL
        ), distances AS (SELECT *, sum(point.step) OVER (PARTITION BY feature, day ORDER BY point.x) AS distance FROM points)
        SELECT feature, day, n_rows, n_null, max(abs(distance)) / {N_QUANTILES}D AS ks FROM distances GROUP BY feature, day, n_rows, n_null
        """,
        rows=rows,
    )
