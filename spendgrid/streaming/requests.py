"""Lookup requests as a stream: validate each arriving request and route accepted and rejected apart.

Each micro-batch gets the same verdicts as the batch job. Accepted and
rejected requests go to two versioned tables, one partition per micro-batch,
committed under the micro-batch id: a replayed batch finds its commit and is
skipped, so there is one row per request however often the stream stops and
restarts. The services that have billing data are listed anew for each batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from spendgrid.operators import resolve as rs
from spendgrid.operators.costs import available_services
from spendgrid.plans.names import VERDICT_COLUMNS, checks_for, verdicts
from spendgrid.sources.curated import VersionedTable


def list_available(clean_billing: DataFrame, path: str) -> None:
    """Add the services that billing rows name to the listing at ``path``.

    A running stream sees them from its next batch on, so call this after billing rows arrive.
    """
    available_services(clean_billing).write.mode("append").parquet(path)


@dataclass
class RequestValidator:
    """Catalogs, and the path of the listing of services with billing data."""

    services: rs.Catalog
    instance_types: rs.Catalog
    available_path: str

    @classmethod
    def from_tables(cls, service_catalog: DataFrame, instance_catalog: DataFrame, concept_terms: DataFrame,
                    clean_billing: DataFrame, available_path: str) -> "RequestValidator":
        """A validator whose listing starts with the services in ``clean_billing``."""
        list_available(clean_billing, available_path)
        return cls(rs.Catalog.services(service_catalog, concept_terms),
                   rs.Catalog.instance_types(instance_catalog, concept_terms), available_path)

    def verdicts(self, requests: DataFrame) -> DataFrame:
        available = requests.sparkSession.read.parquet(self.available_path).distinct()
        return verdicts(checks_for(requests, self.services, self.instance_types, available))


VERDICT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("verdict", T.StringType()),
    T.StructField("provider", T.StringType()), T.StructField("service", T.StringType()),
    T.StructField("instance_type", T.StringType()), T.StructField("options", T.ArrayType(T.StringType())),
    T.StructField("batch", T.LongType()),
])


def verdict_tables(spark: SparkSession, out: str) -> dict[str, VersionedTable]:
    return {route: VersionedTable(spark, f"{out}/{route}", VERDICT_SCHEMA, partitions=["batch"])
            for route in ("accepted", "rejected")}


class VerdictWriter:
    """``foreachBatch`` handler: accepted and rejected requests of a batch to two outputs."""

    def __init__(self, spark: SparkSession, out: str, validator: RequestValidator):
        self.tables = verdict_tables(spark, out)
        self.validator = validator

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        v = self.validator.verdicts(batch).withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        try:
            for route, table in self.tables.items():
                rows = v.where((F.col("verdict") == "accepted") == (route == "accepted"))
                table.replace_partitions(rows, batch_id + 1)
        finally:
            v.unpersist()


def start_request_stream(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                         validator: RequestValidator, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Validate request files landing under ``source``; verdicts go to ``out``/accepted and ``out``/rejected."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source))
    query = stream.writeStream.foreachBatch(VerdictWriter(spark, out, validator)).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def read_verdicts(spark: SparkSession, out: str, route: str | None = None) -> DataFrame:
    """The request stream's verdicts (one row per request); ``route`` picks accepted or rejected only."""
    tables = verdict_tables(spark, out)
    parts = [tables[route].read()] if route else [t.read() for t in tables.values()]
    return parts[0].unionByName(parts[1]).select(*VERDICT_COLUMNS) if len(parts) == 2 else parts[0].select(*VERDICT_COLUMNS)
