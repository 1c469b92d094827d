"""Loading feeds into keyed tables without duplicates.

A feed holds re-imported chunks, exact repeats and replays of a key with
changed values. Per key the earliest-received copy wins: least
``recv_unix``, then ``recv_iso``, then the remaining columns ascending with
nulls first, so the choice is deterministic whatever the file order.

The choice is one ``min(struct(...))`` aggregate per key. Spark combines it
map-side before the shuffle, so a key repeated millions of times sends at
most one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECEIPT_ORDER = ("recv_unix", "recv_iso")


def keys_present(keys: Sequence[str]) -> str:
    return " AND ".join(f"`{k}` IS NOT NULL" for k in keys)


def earliest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the earliest-received copy. Rows with a null key part are dropped."""
    keys = list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in RECEIPT_ORDER]
    order = [c for c in RECEIPT_ORDER if c in columns] + rest
    winner = F.expr("min(struct(" + ", ".join(f"`{c}`" for c in order) + ")) AS _first")
    return (
        df.where(keys_present(keys))
        .groupBy(*keys)
        .agg(winner)
        .selectExpr(*[f"`{c}`" if c in keys else f"_first.`{c}` AS `{c}`" for c in columns])
    )


def insert_ignore(stored: DataFrame | None, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows to append when loading ``staged`` into ``stored``: the earliest
    copy of each key that isn't stored yet.

    A stored key always keeps its stored row, so loading the same rows twice
    appends nothing. Stored keys join the same aggregate as rows of nulls, which
    come before every staged copy, so each staged row is shuffled at most once."""
    if stored is None:
        return earliest_per_key(staged, keys)
    known = stored.select(*keys).selectExpr("*", "FALSE AS _new")
    both = staged.selectExpr("*", "TRUE AS _new").unionByName(known, allowMissingColumns=True)
    return earliest_per_key(both, keys).where("_new").drop("_new")
