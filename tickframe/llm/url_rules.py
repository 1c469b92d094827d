"""Allow and block rules for URLs, applied by a sorted sweep.

A host's labels, reversed, make a key under which a domain and all its
subdomains are one interval; intervals of different rule hosts are nested or
apart. Pages and the ends of rule intervals are sorted together. Going through
them in order, the rules of all intervals that are open form a stack; a page
is judged by the longest rule on it whose path its own path begins with.

The sweep runs in every range partition at once: each begins with the stack
that the partitions before it leave open. Pages are spread by key, path and
row, so one host may hold any share of them.

Everything here is a DataFrame expression. A null URL, or one without
``://``, has an empty host and path and gets the default verdict, as does
every URL that no rule fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.workspace import materialize

DEFAULT_VERDICT = "allow"
RULE_SCHEMA = "host string, path string, verdict string"
EXAMPLE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Between reversed labels, so that no other character sorts between a domain and its subdomains; its end mark comes next.
_KEY = r"concat_ws('\u0001', reverse(split(host, '[.]')))"
_END = r"'\u0002'"


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (ASCII letters in lower case) and ``path``."""
    rest = "if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')"
    parts = pages.withColumn("host", F.expr(f"coalesce(regexp_extract({rest}, '^[^/?#]*', 0), '')"))
    return parts.withColumn("path", F.expr(f"coalesce(regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1), '')")).withColumn(
        "host", F.expr("translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")
    )


def interval_ends(rules: DataFrame) -> DataFrame:
    """``(key, stack)`` at the start and the end of each rule host's interval:
    the rules that apply from there on, the longest first."""
    hosts = rules.groupBy("host").agg(F.collect_set(F.struct("host", "path", "verdict")).alias("own"))
    around = hosts.selectExpr("host", "explode(transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', i - 1 - size(split(host, '[.]'))))) AS outer")
    nested = around.join(hosts.selectExpr("host AS outer", "own"), "outer").groupBy("host").agg(
        F.flatten(F.collect_list("own")).alias("inside"), F.flatten(F.expr("collect_list(own) FILTER (WHERE outer <> host)")).alias("outside")
    )
    longest_first = "array_sort({}, (a, b) -> CASE WHEN length(a.host) + length(a.path) > length(b.host) + length(b.path) THEN -1 WHEN length(a.host) + length(a.path) < length(b.host) + length(b.path) THEN 1 WHEN a < b THEN -1 WHEN a > b THEN 1 ELSE 0 END)"
    return nested.selectExpr(f"{_KEY} AS key", f"{longest_first.format('inside')} AS stack").union(
        nested.selectExpr(f"concat({_KEY}, {_END})", longest_first.format("outside"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default_verdict: str = DEFAULT_VERDICT) -> DataFrame:
    """Judges every row of ``pages(url, ...)`` by ``rules(host, path, verdict)``.

    Returns ``row`` (all columns of ``pages``) with ``host``, ``path``, the
    ``rule`` as host and path together, or null, and the ``verdict``. Ties
    between rules of one length go to the smaller host, then path."""
    urls = with_url_parts(pages.selectExpr("struct(*) AS row", "url")).drop("url")
    ends = interval_ends(rules)
    events = urls.selectExpr("row", "host", "path", f"{_KEY} AS key", "CAST(NULL AS array<struct<host: string, path: string, verdict: string>>) AS stack").unionByName(
        ends, allowMissingColumns=True
    )
    # Interval ends come before the pages of their key; the row number spreads equal URLs.
    order = ["key", "is_page", "path", "spread"]
    events = events.withColumns({"is_page": F.col("stack").isNull(), "spread": F.monotonically_increasing_id()})
    ranged = materialize(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    # One row per partition: the last stack set in it, carried on to those after it.
    left = ranged.groupBy("part").agg(F.max_by("stack", F.when(~F.col("is_page"), F.col("key"))).alias("stack"))
    carried = left.select("part", F.last("stack", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    in_order = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = ranged.withColumn("stack", F.last("stack", ignorenulls=True).over(in_order)).where("is_page").join(carried, "part")
    fits = "(host = r.host OR endswith(host, concat('.', r.host))) AND startswith(path, r.path)"
    judged = swept.withColumn("fit", F.expr(f"get(filter(coalesce(stack, carried), r -> {fits}), 0)"))
    return judged.selectExpr("row", "host", "path", "concat(fit.host, fit.path) AS rule", f"coalesce(fit.verdict, '{default_verdict}') AS verdict")


def example_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EXAMPLE_RULES, RULE_SCHEMA)
