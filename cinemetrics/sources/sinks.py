"""Writers for the outputs the service hands out: JSON text lines and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinemetrics.storage import new_run_dir

LISTING_PAGE = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("json_row", T.StringType()),
])


def write_json_rows(spark: SparkSession, rows: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a one-column ``json_row`` DataFrame as text lines to a fresh folder;
    return the lines read back as ``json_row``."""
    path = new_run_dir(spark, name, out_dir)
    rows.select("json_row").write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "json_row")


def write_listing_page(spark: SparkSession, page: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a numbered listing page as JSON lines to a fresh folder and read it back."""
    path = new_run_dir(spark, name, out_dir)
    page.write.json(path)
    return spark.read.schema(LISTING_PAGE).json(path)
