"""Intermediate tables on the cluster's shared storage, and this package on its executors."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import spendgrid
from spendgrid.session import work_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later jobs read the files instead of repeating the work, and a lost executor
    costs only the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored_alone(df: DataFrame, name: str) -> DataFrame:
    """``stored``, and the shuffle files that led to the table are removed as soon as it is written.

    Otherwise they stay until the driver's memory is next cleaned, which for a chain of
    large exchanges means that the disks hold several of them at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return stored(df.select("*"), name)  # the setting holds for frames made from now on
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the session's executors this package, as ``--py-files`` would; once per session."""
    sc, package = spark.sparkContext, Path(spendgrid.__file__).parent
    if sc.applicationId in _shipped or not package.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for f in sorted(package.rglob("*.py")):
            z.write(f, f.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)
