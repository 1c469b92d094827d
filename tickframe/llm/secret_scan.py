"""Secrets in texts, told apart by who owns them.

Patterns find three kinds of candidates: assignments to names like
``password`` or ``api_key``, access key ids and long hexadecimal strings. How
many distinct owners (sources) have the same value, counted over the whole
corpus, tells widely copied examples from credentials of one owner, which look
live. Copies of a text count once, for one of their owners, as they say nothing
about its values; a value in very many different texts is an example even if
they have the same owner. Long mixed strings without such a context are candidates too; they are
reported (as ``owned``) only if a single owner has them.

Everything here is a DataFrame expression. Spans count code points, with the
end exclusive. Null texts have no spans; null owners count as one owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.workspace import materialize

#: Values that this many owners have are copied examples.
EXAMPLE_OWNERS = 3
#: So are values in this many different texts, whoever owns them.
EXAMPLE_TEXTS = 20
MASK = "[SECRET]"

_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGN = rf"""(?i:({_NAMES}))["\']?\\x20*[:=]\\x20*["\']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the secret, and its least length. A run that
#: is long enough is matched from its start, as the pattern for runs of any length would.
PATTERNS = (
    ("assign", _ASSIGN, 2, 8),
    ("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
    ("owned", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])(?=[a-z0-9_-]{0,40}[A-Z])(?=[A-Z0-9_-]{0,40}[a-z])[A-Za-z0-9_-]{24,}", 0, 24),
)


def _spans(rank: int, pattern: str, group: int, least: int) -> str:
    """SQL for the spans of a pattern in ``text``: its matches and the text
    between them alternate, so their lengths add up to the positions."""
    hits = f"regexp_extract_all(text, '{pattern}', 0)"
    step = f"""(a, h) -> (
        a.at + length(get(between, a.i)) + length(h) AS at, a.i + 1 AS i,
        concat(a.found, array((cast(a.at + length(get(between, a.i)) AS long) AS start, {rank} AS rank,
                               cast(a.at + length(get(between, a.i)) + length(h) AS long) AS end,
                               regexp_extract(h, '{pattern}', {group}) AS value))) AS found)"""
    none = "cast(array() AS array<struct<start: bigint, rank: int, end: bigint, value: string>>)"
    walk = f"transform(array(split(text, '{pattern}', -1)), between -> aggregate({hits}, (0 AS at, 0 AS i, {none} AS found), {step}, a -> a.found))[0]"
    return f"if(text RLIKE '{pattern}', filter({walk}, s -> length(s.value) >= {least}), {none})"


def with_candidates(documents: DataFrame) -> DataFrame:
    """``documents(text, source, ...)`` as ``row`` (all its columns) with the
    text's digest, its ``owner`` and its candidate ``spans`` in order."""
    texts = documents.selectExpr("struct(*) AS row", "coalesce(text, '') AS text", "coalesce(source, '') AS owner")
    every = ", ".join(_spans(rank, *rest) for rank, (_, *rest) in enumerate(PATTERNS))
    found = texts.selectExpr("row", "unhex(md5(text)) AS text_key", "owner", f"sort_array(concat({every})) AS spans")
    return found.withColumn(
        "spans", F.expr("transform(spans, s -> struct(s.start, s.rank, s.end, unhex(md5(s.value)) AS value))")
    )


def copied_values(candidates: DataFrame) -> DataFrame:
    """The values that are copied examples, as ``(text_key, copied)`` for the
    texts that hold them. Texts are counted per owner before the owners are, so
    a value found everywhere is no large group."""
    held = candidates.where("size(spans) > 0").select("text_key", "owner", F.explode("spans.value").alias("value"))
    # By hash, so that different texts with the same owners are spread over them.
    held = materialize(held.groupBy("text_key", "value").agg(F.expr("min(struct(xxhash64(text_key, owner), owner)).owner AS owner")))
    owners = held.groupBy("value", "owner").agg(F.count("*").alias("texts")).groupBy("value").agg(F.count("*").alias("owners"), F.sum("texts").alias("texts"))
    examples = owners.where(f"owners >= {EXAMPLE_OWNERS} OR texts >= {EXAMPLE_TEXTS}").select("value")
    texts = held.select("text_key", "value").join(examples, "value")
    return texts.groupBy("text_key").agg(F.collect_set("value").alias("copied"))


def with_ownership(candidates: DataFrame, copied: DataFrame) -> DataFrame:
    """Adds to each span whether its value is a copied example, and drops
    contextless candidates that are copied or lie in another span."""
    judged = candidates.join(copied, "text_key", "left").withColumn(
        "spans",
        F.expr("transform(spans, s -> struct(s.start, s.rank, s.end, coalesce(array_contains(copied, s.value), false) AS example))"),
    )
    inside = "exists(spans, b -> b.rank < 3 AND b.start < s.end AND s.start < b.end)"
    return judged.drop("copied").withColumn("spans", F.expr(f"filter(spans, s -> s.rank < 3 OR NOT s.example AND NOT {inside})"))


def scan_documents(documents: DataFrame) -> DataFrame:
    """The spans of every row of ``documents(doc_id, text, source)``:
    ``doc_id`` and ``spans`` with start, rank (place in ``PATTERNS``), end and
    whether the value is a copied example."""
    candidates = materialize(with_candidates(documents).withColumn("doc_id", F.col("row.doc_id")).drop("row"))
    return with_ownership(candidates, copied_values(candidates)).select("doc_id", "spans")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret that isn't a copied example masked."""
    candidates = with_candidates(documents)
    found = with_ownership(candidates, copied_values(candidates.drop("row")))
    live = "filter(spans, s -> NOT s.example)"
    masked = f"""aggregate({live}, ('' AS done, 0L AS at), (a, s) -> (
        if(s.end <= a.at, a.done, concat(a.done, substring(row.text, cast(a.at + 1 AS int), cast(greatest(s.start - a.at, 0) AS int)),
           if(s.start < a.at, '', '{MASK}'))) AS done, greatest(s.end, a.at) AS at),
        a -> concat(a.done, substring(row.text, cast(a.at + 1 AS int))))"""
    text = F.expr(f"if(size({live}) = 0, row.text, {masked})")
    return found.withColumn("text", text).select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))


def span_list(kinds: str, spans: str) -> str:
    """SQL for ``kind:start:end`` of the spans, comma-joined."""
    return f"array_join(transform({spans}, s -> concat_ws(':', {kinds}[s.rank], s.start, s.end)), ',')"


def span_digests(scanned: DataFrame) -> DataFrame:
    """Counts, a digest of the pattern spans and the list of all spans."""
    kinds = "array(" + ", ".join(f"'{kind}'" for kind, *_ in PATTERNS) + ")"
    counts = [f"cast(size(filter(spans, s -> s.rank = {rank})) AS long) AS n_{kind}" for rank, (kind, *_) in enumerate(PATTERNS)]
    return scanned.selectExpr(
        "doc_id", *counts[:3], f"sha2({span_list(kinds, 'filter(spans, s -> s.rank < 3)')}, 256) AS base_sha256",
        f"{span_list(kinds, 'spans')} AS spans", counts[3], "cast(size(filter(spans, s -> s.example)) AS long) AS n_examples",
    )
