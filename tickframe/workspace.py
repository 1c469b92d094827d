"""Where jobs write their tables.

Jobs write intermediate and output tables under the shared folder the
cluster names in ``spark.checkpoint.dir`` (or ``tickframe.work.dir`` when a
separate location is wanted). Each run takes a fresh sub-folder, so a job
never overwrites a path that another job may still be reading.

Only a local-mode session without any configured folder gets a private
temporary folder; on a cluster a missing setting is an error, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "tickframe.work.dir"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """The base folder for tables written by jobs."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if not checkpoint:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir (or tickframe.work.dir) to a folder shared by the cluster"
            )
        checkpoint = tempfile.mkdtemp(prefix="tickframe-")
        spark.sparkContext.setCheckpointDir(checkpoint)
        checkpoint = _checkpoint_dir(spark) or checkpoint
    return f"{checkpoint.rstrip('/')}/tickframe"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the checkpoint folder and cuts its lineage.

    Used where a result is read more than once, so it is computed once and
    survives the loss of an executor."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_and_reload(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in ``path``; none if it doesn't exist."""
    hadoop_path, fs = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes one small text file through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Identifies the current version of an input file or folder: its
    qualified path, total length and latest modification time."""
    hadoop_path, fs = _file_system(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    latest = status.getModificationTime()
    if status.isDirectory():
        for child in fs.listStatus(hadoop_path):
            latest = max(latest, child.getModificationTime())
    key = f"{fs.makeQualified(hadoop_path).toString()}|{summary.getLength()}|{summary.getFileCount()}|{latest}"
    return uuid.uuid5(uuid.NAMESPACE_URL, key).hex


def derived_path(spark: SparkSession, name: str, inputs: list[str], build) -> str:
    """Where the table derived from ``inputs`` is stored, writing it first if needed.

    The first call for a given version of the inputs computes ``build()`` and
    writes it to ``<work>/derived/<name>/<fingerprint>``; later calls (any job
    of any session sharing the work folder) find it there. A changed input
    gives a new fingerprint and a new copy. Writers race safely: each writes
    a fresh folder and the first to rename it into place wins."""
    fingerprint = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(input_fingerprint(spark, p) for p in inputs)).hex
    target = f"{work_dir(spark)}/derived/{name}/{fingerprint}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return target
    staging = f"{work_dir(spark)}/derived/{name}/_writing-{uuid.uuid4().hex}"
    build().write.parquet(staging)
    src, fs = _file_system(spark, staging)
    dst, _ = _file_system(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not path_exists(spark, f"{target}/_SUCCESS"):
        return staging
    return target


def derived_table(spark: SparkSession, name: str, inputs: list[str], build) -> DataFrame:
    """The table of ``derived_path``, read back."""
    return spark.read.parquet(derived_path(spark, name, inputs, build))
