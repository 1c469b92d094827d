"""Exporting the feature matrix: Parquet, header CSV and a JSON manifest."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickframe.sources.landing import LOSSLESS_READ, LOSSLESS_WRITE
from tickframe.schemas import FEATURE_COLS, FEATURE_MATRIX, INDEX_COLS, LABEL_COL
from tickframe.workspace import read_text_file, write_text_file

log = logging.getLogger(__name__)

MANIFEST_VERSION = 2
# Fixed output type names by Spark type, whatever the data holds.
DTYPE_NAMES = {
    "string": "string",
    "bigint": "int64",
    "tinyint": "int64",
    "int": "int64",
    "double": "float64",
    "boolean": "bool",
}
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("horizon_seconds", T.LongType()),
        T.StructField("index_cols", T.ArrayType(T.StringType())),
        T.StructField("feature_cols", T.ArrayType(T.StringType())),
        T.StructField("label_col", T.StringType()),
        T.StructField("dtypes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("row_count", T.LongType()),
    ]
)


def export_features(matrix: DataFrame, out_dir: str) -> dict[str, str | None]:
    """Writes the matrix sorted by (symbol, bucket_ms) as Parquet and as CSV with a header.

    The CSV is written even when the Parquet write fails; the failure is
    logged and reported as a missing Parquet path."""
    ordered = matrix.orderBy(*INDEX_COLS)
    parquet_path: str | None = f"{out_dir}/features.parquet"
    try:
        ordered.write.parquet(parquet_path)
    except Exception as err:
        log.error("Parquet export failed, writing CSV only: %s", err)
        parquet_path = None
    csv_path = f"{out_dir}/features.csv"
    ordered.write.options(**LOSSLESS_WRITE).csv(csv_path)
    return {"parquet": parquet_path, "csv": csv_path}


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exported CSV read back with the matrix's declared schema."""
    return spark.read.schema(FEATURE_MATRIX).options(**LOSSLESS_READ).option("enforceSchema", False).csv(path)


def manifest_for(matrix: DataFrame, horizon_seconds: int = 30) -> dict:
    """The manifest of ``matrix``: column roles, fixed dtypes and row count."""
    return {
        "version": MANIFEST_VERSION,
        "horizon_seconds": horizon_seconds,
        "index_cols": list(INDEX_COLS),
        "feature_cols": list(FEATURE_COLS),
        "label_col": LABEL_COL,
        "dtypes": {f.name: DTYPE_NAMES[f.dataType.simpleString()] for f in matrix.schema.fields},
        "row_count": matrix.count(),
    }


def write_manifest(spark: SparkSession, manifest: dict, path: str) -> None:
    write_text_file(spark, path, json.dumps(manifest, indent=2))


def manifest_frame(spark: SparkSession, manifest: dict) -> DataFrame:
    return spark.createDataFrame([manifest], MANIFEST_SCHEMA)
