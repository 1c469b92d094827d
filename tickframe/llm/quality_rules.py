"""Quality rules: text statistics and robust multivariate outliers.

Fixed rules reject texts of under 50 words and texts of which over half lies in
repeated three-word windows. The remaining texts are compared with those of
their own language and source: a minimum-covariance-determinant estimate gives
the location and scatter of the usual texts there, whatever a minority looks
like, and a text whose squared Mahalanobis distance is beyond ``MAX_DISTANCE``
is rejected. The fewer texts a source has, the more its estimate is drawn to
that of its language.

Everything here is a DataFrame expression. Null texts are empty; a null
language or source counts as the empty one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Squared distance that one usual text in 10,000 exceeds (chi-square, 4 degrees of freedom).
MAX_DISTANCE = 23.5
#: Share of a group that its estimates are taken from.
CORE_SHARE = 0.75
CORE_STEPS = 3
#: With so many texts, a source's own estimate weighs as much as its language's.
LANGUAGE_ROWS = 50
#: Estimates are broadcast up to this many groups.
MAX_BROADCAST_GROUPS = 20_000
#: Median of a chi-square variable with 4 degrees of freedom.
CHI_SQUARE_MEDIAN = 3.357

#: The statistics compared, and for each the least standard deviation that is
#: assumed: most texts have no symbols or repetitions at all, and a few of
#: them are no reason to reject a text. Short texts are drawn to the middle.
FEATURES = {
    "word_length": ("(word_chars + 600) / (n_words + 100)", 0.25),
    "symbols": ("sqrt(n_symbols / (word_chars + 200))", 0.06),
    "repetition": ("n_repeat_words / (n_words + 50)", 0.08),
    "same_lines": ("n_dup_lines / (n_lines + 10)", 0.10),
}
_P = len(FEATURES)
_BLANK = r"\\x20\\x09-\\x0D"


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents(text, lang, source, ...)`` as ``row`` (all its columns) with
    the statistics of each text."""
    text = documents.selectExpr("struct(*) AS row", "coalesce(text, '') AS text", "coalesce(lang, '') AS lang", "coalesce(source, '') AS source")
    split = text.selectExpr(
        "row", "lang", "source",
        f"filter(split(text, '[{_BLANK}]+'), w -> w <> '') AS words",
        f"filter(split(text, '\\n'), l -> l RLIKE '[^{_BLANK}]') AS lines",
        "cast(regexp_count(text, '[#*$%&|<>]') AS long) AS n_symbols",
    )
    # The hash and place of each three-word window; equal windows are neighbours once sorted.
    hashed = split.selectExpr(
        "row", "lang", "source", "n_symbols", "cast(size(words) AS long) AS n_words",
        "cast(length(array_join(words, '')) AS long) AS word_chars",
        "cast(size(lines) AS long) AS n_lines", "cast(size(lines) - size(array_distinct(lines)) AS long) AS n_dup_lines",
        """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
             struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) AS hash, cast(i AS long) AS place))) AS windows""",
    )
    repeated = hashed.withColumn(
        "places",
        F.expr("""sort_array(transform(
            filter(windows, (x, i) -> x.hash <=> get(windows, i - 1).hash OR x.hash <=> get(windows, i + 1).hash),
            x -> x.place))"""),
    )
    covered = "aggregate(places, (0L AS n, -3L AS last), (a, p) -> (a.n + least(3L, p - a.last) AS n, p AS last), a -> a.n)"
    counted = repeated.withColumn("n_repeat_words", F.expr(covered)).drop("windows", "places")
    return counted.withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    )


def _features(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({f"x{i}": F.expr(formula) for i, (formula, _) in enumerate(FEATURES.values())})


def _factored(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``l{i}{j}`` of the covariance ``c{i}{j}`` and its log determinant."""
    least = [sd for _, sd in FEATURES.values()]
    for j in range(_P):
        inner = "".join(f" - l{j}{k} * l{j}{k}" for k in range(j))
        moments = moments.withColumn(f"l{j}{j}", F.expr(f"sqrt(greatest(c{j}{j} + {least[j] ** 2}{inner}, {least[j] ** 2 / 100}))"))
        moments = moments.withColumns(
            {f"l{i}{j}": F.expr(f"(c{i}{j}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j)) + f") / l{j}{j}") for i in range(j + 1, _P)}
        )
    return moments.withColumn("log_determinant", F.expr(" + ".join(f"2 * ln(l{i}{i})" for i in range(_P))))


def _with_distance(rows: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance, solving for one coordinate after the other."""
    for i in range(_P):
        known = "".join(f" - l{i}{k} * y{k}" for k in range(i))
        rows = rows.withColumn(f"y{i}", F.expr(f"(x{i} - m{i}{known}) / l{i}{i}"))
    return rows.withColumn("distance", F.expr(" + ".join(f"y{i} * y{i}" for i in range(_P))))


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    pairs = [(i, j) for i in range(_P) for j in range(i + 1)]
    return rows.groupBy(*keys).agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(_P)), *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs)
    )


def _near(rows: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Joins a table with one row per group."""
    return rows.join(F.broadcast(small) if small.count() <= MAX_BROADCAST_GROUPS else small, keys, "left")


def _mixed(groups: DataFrame) -> DataFrame:
    """The estimate of each group of ``n`` texts mixed with the ``common`` one of
    its language: the moments of a mixture of both, so that the distance between
    their locations widens the scatter."""
    weighted = groups.withColumn("w", F.expr(f"n / (n + {LANGUAGE_ROWS})"))
    pairs = [(i, j) for i in range(_P) for j in range(i + 1)]
    mix = "w * {0} + (1 - w) * common.{0}"
    apart = "w * (1 - w) * (m{0} - common.m{0}) * (m{1} - common.m{1})"
    moments = weighted.selectExpr(
        "lang", "source", *(f"{mix.format(c)} AS {c}" for c in ("widen", *(f"m{i}" for i in range(_P)))),
        *(f"{mix.format(f'c{i}{j}')} + {apart.format(i, j)} AS c{i}{j}" for i, j in pairs),
    )
    return _factored(moments).drop("log_determinant", *(f"c{i}{j}" for i, j in pairs))


def fit_groups(statistics: DataFrame) -> DataFrame:
    """Location and scatter per language and source, from all texts that pass
    the fixed rules.

    Concentration steps run from two starts, the medians with the median
    deviations and the plain moments; each step keeps the nearest
    ``CORE_SHARE`` of a group and estimates anew. The start that ends with the
    smaller determinant wins. The same is done per language, and both estimates
    are mixed by the source's number of texts."""
    usual = materialize(_features(statistics.where("NOT base_failed")).select("lang", "source", *(f"x{i}" for i in range(_P))))
    names = usual.groupBy("lang", "source").agg(F.count("*").alias("n"))
    keys = ["start", "lang", "pool_key"]
    # The empty key is the whole language.
    pooled = usual.selectExpr("lang", "explode(array(concat('=', source), '')) AS pool_key", *(f"x{i}" for i in range(_P)))
    pooled = pooled.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))

    middles = pooled.groupBy(*keys).agg(*(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(_P)))
    spread = _near(pooled, middles, keys).groupBy(*keys).agg(
        *(F.first(f"m{i}").alias(f"m{i}") for i in range(_P)),
        *(F.expr(f"power(1.4826 * percentile_approx(abs(x{i} - m{i}), 0.5, 1000), 2)").alias(f"c{i}{i}") for i in range(_P)),
        *(F.lit(0.0).alias(f"c{i}{j}") for i in range(_P) for j in range(i)),
    )
    plain = _moments(pooled, keys)
    estimates = materialize(_factored(spread.where("start = 0").unionByName(plain.where("start = 1"))))
    for _ in range(CORE_STEPS):
        measured = _with_distance(_near(pooled, estimates, keys)).select(*keys, "distance", *(f"x{i}" for i in range(_P)))
        edges = materialize(measured.groupBy(*keys).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("edge")))
        estimates = materialize(_factored(_moments(_near(measured, edges, keys).where("distance <= edge"), keys)))
    best = estimates.groupBy("lang", "pool_key").agg(F.min(F.struct("log_determinant", "start")).getField("start").alias("start"))
    estimates = estimates.join(best, keys)
    # The core is narrower than its group: widen it until half of the group lies where half of a normal one would.
    halves = _with_distance(_near(pooled, estimates, keys).where("m0 IS NOT NULL")).groupBy(*keys).agg(
        F.expr(f"greatest(1D, percentile_approx(distance, 0.5, 1000) / {CHI_SQUARE_MEDIAN})").alias("widen")
    )
    fitted = materialize(estimates.join(halves, keys))
    own = names.withColumn("pool_key", F.expr("concat('=', source)")).join(fitted, ["lang", "pool_key"])
    return materialize(_mixed(own.join(fitted.where("pool_key = ''").selectExpr("lang", "struct(*) AS common"), "lang")))


def with_verdict(statistics: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds ``distance`` and ``kept``."""
    judged = _with_distance(_near(_features(statistics), groups, ["lang", "source"]))
    # One expression over both sides of the join: were it split, Spark would move the first part below and compute the statistics twice.
    kept = f"if(base_failed, false, coalesce(distance <= {MAX_DISTANCE}, true))"
    return judged.withColumn("distance", F.expr("distance / widen")).withColumn("kept", F.expr(kept))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``documents(doc_id, text, lang, source)``."""
    statistics = materialize(with_statistics(documents).withColumn("doc_id", F.col("row.doc_id")).drop("row"))
    return with_verdict(statistics, fit_groups(statistics))


def keep_usual_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with their columns as they were.

    They are stored with their statistics in between, so that these are
    computed once for the estimates and the verdicts."""
    statistics = materialize(with_statistics(documents))
    return with_verdict(statistics, fit_groups(statistics.drop("row"))).where("kept").select("row.*")
