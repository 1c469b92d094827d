"""Keyed tables and minute metrics maintained while a feed streams in.

Delivery is at least once and copies of a key can arrive in any order:
re-imports, replays with changed values, and backfilled rows received
earlier than rows already seen. The result must still be exactly the batch
result: per key the earliest-received copy counts, and every minute reflects
all rows that belong to it, however late they arrive.

Plain Parquet has no in-place update, so each sink keeps two append-only
logs under its folder and resolves them when read:

* ``winners``: rows that were the earliest copy of their key when their
  micro-batch ran. The keyed table is the earliest row per key over the log.
* ``minutes``: for every minute a micro-batch touched, its recomputed
  metric row (or a marker that it has none). The minute table is the row of
  the latest batch per minute.

Each micro-batch reads only the log rows of the keys and minutes it touches,
so its work follows the batch, not the history. Both logs are partitioned
(keys by a hash bucket, minutes by day) so those lookups prune files.
Replaying a batch appends rows that are already there, which changes
neither resolution, so the sink is idempotent under retries and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tickframe.operators.dedup import earliest_per_key
from tickframe.operators.ticks import flags_to_boolean, with_receive_bucket
from tickframe.schemas import MINUTE_KEY
from tickframe.workspace import path_exists

K = list(MINUTE_KEY)
KEY_BUCKETS = 64
MS_PER_DAY = 86_400_000
BOOKKEEPING = ("_kb", "_batch", "_bucket")


def _extended(schema: StructType, **columns) -> StructType:
    out = StructType(list(schema.fields))
    for name, kind in columns.items():
        out.add(name, kind)
    return out


class IncrementalMinuteSink:
    """``foreachBatch`` target keeping a keyed table and one minute metric table.

    ``schema`` is that of the streamed rows, so that the tables can be read
    before anything is stored.

    ``metric`` maps the keyed rows of some minutes to one row per minute
    keyed by ``(symbol, bucket_ms)``; it must only use rows of the minute
    itself, which holds for every minute metric of this library."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        metric: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.prepare = prepare
        self.metric = metric
        self.winners_path = f"{folder}/winners"
        self.minutes_path = f"{folder}/minutes"
        self.winners_schema = _extended(schema, _bucket=LongType(), _batch=LongType(), _kb=LongType())
        if metric is not None:
            minutes = metric(spark.createDataFrame([], schema)).schema
            self.minutes_schema = _extended(minutes, _present=BooleanType(), _batch=LongType(), _day=LongType())

    # Reading -----------------------------------------------------------------

    def _log(self, path: str, schema: StructType) -> DataFrame:
        """A log's rows; none if it has not been written, or a first write of it failed."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def keyed_table(self) -> DataFrame:
        """The keyed table: the earliest-received row per key over all batches."""
        log = self._log(self.winners_path, self.winners_schema)
        return flags_to_boolean(earliest_per_key(log.drop(*BOOKKEEPING), self.keys))

    def minute_table(self) -> DataFrame:
        """The minute table: for every minute, the row of the latest batch that touched it."""
        log = self._log(self.minutes_path, self.minutes_schema).drop("_day")
        cols = [c for c in log.columns if c not in K + ["_batch"]]
        latest = log.groupBy(*K).agg(
            F.expr("max_by(struct(" + ", ".join(f"`{c}`" for c in cols) + "), _batch) AS r")
        )
        return latest.selectExpr(*K, *[f"r.`{c}` AS `{c}`" for c in cols]).where("_present").drop("_present")

    # Writing -----------------------------------------------------------------

    def _key_bucket(self) -> str:
        return f"pmod(xxhash64({', '.join(f'`{k}`' for k in self.keys)}), {KEY_BUCKETS})"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch) if self.prepare else batch
        rows = earliest_per_key(rows, self.keys).persist()
        try:
            self._apply(rows, batch_id)
        finally:
            rows.unpersist()

    def _apply(self, rows: DataFrame, batch_id: int) -> None:
        columns = rows.columns
        first = not path_exists(self.spark, self.winners_path)
        keyed = rows.selectExpr("*", f"{self._key_bucket()} AS _kb")
        if first:
            changed, displaced = keyed, None
        else:
            # Earlier batches' candidates for this batch's keys; the key bucket prunes partitions.
            log = self._log(self.winners_path, self.winners_schema)
            seen = log.where(f"_batch < {batch_id}").join(keyed.select(*self.keys, "_kb"), self.keys + ["_kb"], "left_semi")
            previous = earliest_per_key(seen.select(*columns), self.keys)
            order = ["recv_unix", "recv_iso"] + [c for c in columns if c not in self.keys + ["recv_unix", "recv_iso"]]
            new_order = "struct(" + ", ".join(f"n.`{c}`" for c in order) + ")"
            old_order = "struct(" + ", ".join(f"p.`{c}`" for c in order) + ")"
            wins = keyed.alias("n").join(previous.alias("p"), self.keys, "left").where(
                f"p.recv_unix IS NULL OR {new_order} < {old_order}"
            )
            changed = wins.selectExpr(*[f"`{c}`" if c in self.keys else f"n.`{c}` AS `{c}`" for c in columns], "n._kb AS _kb")
            displaced = wins.where("p.recv_unix IS NOT NULL").selectExpr(
                *[f"`{c}`" if c in self.keys else f"p.`{c}` AS `{c}`" for c in columns]
            )
        stamped = with_receive_bucket(changed).drop("ts_ms").withColumnRenamed("bucket_ms", "_bucket")
        stamped.selectExpr("*", f"{batch_id}L AS _batch").write.mode("append").partitionBy("_kb").parquet(self.winners_path)
        if self.metric is None:
            return
        if first:
            # Nothing stored before this batch: its own rows are all there is.
            self._write_minutes(self.metric(rows), None, batch_id)
        else:
            self._refresh_minutes(batch_id, columns, displaced)

    def _write_minutes(self, metric: DataFrame, touched: DataFrame | None, batch_id: int) -> None:
        out = metric.selectExpr("*", "TRUE AS _present")
        if touched is not None:
            absent = touched.join(metric.select(*K), K, "left_anti")
            filler = [f"CAST(NULL AS {t}) AS `{c}`" for c, t in metric.dtypes if c not in K]
            out = out.unionByName(absent.selectExpr(*K, *filler, "FALSE AS _present"))
        out = out.selectExpr("*", f"{batch_id}L AS _batch", f"CAST(floor(bucket_ms / {MS_PER_DAY}) AS BIGINT) AS _day")
        out.write.mode("append").partitionBy("_day").parquet(self.minutes_path)

    def _refresh_minutes(self, batch_id: int, columns: list[str], displaced: DataFrame | None) -> None:
        log = self._log(self.winners_path, self.winners_schema)
        # This batch's candidates (including any left by an earlier attempt of
        # it) and the rows they displaced decide which minutes change.
        touched = log.where(f"_batch = {batch_id}").selectExpr("symbol", "_bucket AS bucket_ms")
        if displaced is not None:
            touched = touched.unionByName(with_receive_bucket(displaced).select(*K))
        touched = touched.distinct().persist()
        bounds = touched.agg(F.min("bucket_ms").alias("lo"), F.max("bucket_ms").alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            touched.unpersist()
            return
        in_range = log.where(f"_bucket BETWEEN {bounds['lo']}L AND {bounds['hi']}L")
        keys = in_range.join(touched.withColumnRenamed("bucket_ms", "_bucket"), ["symbol", "_bucket"], "left_semi")
        candidates = log.join(keys.select(*self.keys, "_kb").distinct(), self.keys + ["_kb"], "left_semi")
        winners = with_receive_bucket(earliest_per_key(candidates.select(*columns), self.keys)).join(touched, K, "left_semi")
        self._write_minutes(self.metric(winners.drop("ts_ms", "bucket_ms")), touched, batch_id)
        touched.unpersist()
