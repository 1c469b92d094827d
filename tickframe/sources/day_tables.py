"""Standing tables kept in one folder per day.

Every write adds a batch: a folder with one sub-folder for each day it holds
rows of. A version lists the batches of every day. It is one small file that
either exists or doesn't, so all days of a write appear together, a failed write
leaves nothing behind that is read, and readers keep the version they began with.
Days that a write doesn't touch keep their files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickframe.functions.scalar import receive_ms
from tickframe.workspace import child_names, read_text_file, write_text_file

DAY = "recv_day"


def receive_day(ts_ms: str | None = None) -> str:
    """The UTC day of a receive time in epoch milliseconds."""
    return f"date_from_unix_date(CAST({ts_ms or receive_ms()} div 86400000 AS INT))"


class Version(NamedTuple):
    """The number of a version, and the batches of each day."""

    number: int
    days: dict[str, list[str]]


class DayTable:
    """A table of the given columns, stored by ``recv_day`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def version(self) -> Version:
        """The newest version."""
        numbers = [int(name.removesuffix(".json")) for name in child_names(self.spark, f"{self.root}/versions") if name.endswith(".json")]
        for number in sorted(numbers, reverse=True):
            try:
                return Version(max(numbers), json.loads(read_text_file(self.spark, self._version_file(number))))
            except json.JSONDecodeError:  # its writer was lost halfway
                continue
        return Version(max(numbers, default=0), {})

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}.json"

    def _read_files(self, paths: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(DAY, T.DateType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows").parquet(*paths).select(*schema.names)

    def read(self, days: Iterable[str] | None = None, version: Version | None = None) -> DataFrame:
        """The rows of the given days, or of all; other days' files aren't opened."""
        batches = (version or self.version()).days
        wanted = sorted(batches if days is None else set(days) & set(batches))
        return self._read_files([f"{self.root}/rows/batch={b}/{DAY}={day}" for day in wanted for b in batches[day]])

    def add_batch(self, rows: DataFrame, rebalance: bool = True) -> tuple[str, list[str]]:
        """Writes ``rows`` (with ``recv_day``) aside; returns the batch and its days.

        Large days are split over files and small ones share a task, unless
        ``rebalance`` is off: then each task writes the rows it has."""
        batch = uuid.uuid4().hex
        dealt = rows.hint("rebalance", DAY) if rebalance else rows
        dealt.write.partitionBy(DAY).option("compression", "zstd").parquet(f"{self.root}/rows/batch={batch}")
        names = child_names(self.spark, f"{self.root}/rows/batch={batch}")
        return batch, sorted(name.partition("=")[2] for name in names if name.startswith(f"{DAY}="))

    def read_batch(self, batch: str, days: list[str]) -> DataFrame:
        return self._read_files([f"{self.root}/rows/batch={batch}/{DAY}={day}" for day in days])

    def publish(self, batch: str, written: list[str], seen: Version, replace: Iterable[str] = ()) -> list[str]:
        """Makes a batch part of the table in the version after ``seen``, and takes
        out what the days in ``replace`` held; returns the days that changed.

        Fails if another writer was faster: the batch was made without its rows."""
        replaced = set(replace) & set(seen.days)
        if not written and not replaced:
            return []
        days = {day: batches for day, batches in seen.days.items() if day not in replaced}
        for day in written:
            days[day] = [*days.get(day, []), batch]
        try:
            write_text_file(self.spark, self._version_file(seen.number + 1), json.dumps(days))
        except Py4JJavaError as error:
            raise RuntimeError(f"another writer changed {self.root}; write again") from error
        return sorted(replaced.union(written))

    def write(self, rows: DataFrame, replace: Iterable[str] = (), rebalance: bool = True) -> list[str]:
        """Adds ``rows`` in place of what the days in ``replace`` hold."""
        seen = self.version()
        return self.publish(*self.add_batch(rows, rebalance), seen, replace)
