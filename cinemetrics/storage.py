"""Where jobs put the tables they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(or, when that is unset, the SQL warehouse folder), under a fresh run folder,
so that no job ever overwrites or deletes data it did not make in the same run.
Callers may pass their own output folder instead.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """The shared root folder for job outputs, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/cinemetrics"


def new_run_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A folder path that no earlier run used: ``<base or root>/<name>/run-<uuid>``."""
    parent = (base or output_root(spark)).rstrip("/")
    return f"{parent}/{name}/run-{uuid.uuid4().hex}"


def write_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a fresh run folder and return it read back."""
    path = new_run_dir(spark, name, out_dir)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_parquet_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet data under ``path`` read with ``schema``, or None when the
    path does not exist yet (a table no batch has written)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return None
        raise
