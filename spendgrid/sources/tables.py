"""Readers of the billing exports and the catalog tables in a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendgrid.schema import RAW_BILLING_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_billing_exports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw billing export rows with the declared export schema (no inference).

    ``fmt`` is ``parquet``, ``csv`` (with a header row) or ``xlsx``
    (workbooks, decoded in parallel); ``path`` may be a file or a folder of
    export files.
    """
    if fmt == "xlsx":
        from spendgrid.sources.workbooks import read_billing_workbooks

        return read_billing_workbooks(spark, path)
    reader = spark.read.schema(RAW_BILLING_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # Columns go by the header's names; every file must have the same header.
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in RAW_BILLING_SCHEMA.fields if f.name not in header]
        if missing:
            raise ValueError(f"the export lacks the columns {', '.join(missing)}")
        known = {f.name: f for f in RAW_BILLING_SCHEMA.fields}
        schema = T.StructType([known.get(c, T.StructField(c, T.StringType())) for c in header])
        rows = spark.read.schema(schema).options(header=True, mode="PERMISSIVE", enforceSchema=False).csv(path)
        return rows.select(*known)
    raise ValueError(f"unknown export format {fmt!r}")


def union_clouds(frames: Sequence[DataFrame]) -> DataFrame:
    """All clouds' rows as one frame (UNION ALL by column name; a column one cloud lacks is null)."""
    if not frames:
        raise ValueError("no frames to combine")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``billing_daily`` export table of a data folder."""
    return read_billing_exports(spark, table_path(data_dir, "billing_daily"))
