"""Column names, declared schemas and rule constants shared by all operators."""

from pyspark.sql import types as T

# Raw export rows, as billing exports deliver them. Declared, never inferred.
RAW_BILLING_SCHEMA = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("provider", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("resource_name", T.StringType()),
    T.StructField("instance_type", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("business_unit", T.StringType()),
    T.StructField("application", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("cost_usd", T.DoubleType()),
    T.StructField("cpu_utilization_p95", T.DoubleType()),
    T.StructField("invocations", T.LongType()),
    T.StructField("attached_to", T.StringType()),
    T.StructField("storage_gb", T.DoubleType()),
    T.StructField("last_access_days", T.IntegerType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

# The curated (clean) billing table: one row per KEY and date.
COST = T.DecimalType(18, 4)
CLEAN_BILLING_SCHEMA = T.StructType([
    T.StructField(f.name, {"date": T.DateType(), "cost_usd": COST}.get(f.name, f.dataType))
    for f in RAW_BILLING_SCHEMA.fields
])
CLEAN_COLUMNS = [f.name for f in CLEAN_BILLING_SCHEMA.fields]

KEY = ["provider", "resource_id"]
DAY_KEY = ["provider", "resource_id", "date"]
GROUP = ["provider", "service", "region"]

# Which export folder each provider label must come from.
PROVIDER_EXPORT_PREFIX = {"AWS": "exports/aws/", "Azure": "exports/azure/"}

# Legacy per-service status words and the state they mean.
STATUS_SYNONYMS = {
    "deallocated": "stopped",
    "in-use": "running",
    "available": "running",
    "active": "running",
}

# Descriptive columns whose latest value describes a resource.
DESCRIPTIVE_COLUMNS = [
    "resource_name", "account_id", "account_name", "region", "service",
    "instance_type", "environment", "business_unit", "application", "owner",
    "status", "attached_to", "storage_gb",
]

# Service families of the waste and savings rules (exact labels).
COMPUTE_SERVICES = ("EC2", "Virtual Machine")
VOLUME_SERVICES = ("EBS",)
FUNCTION_SERVICES = ("Lambda", "Azure Functions")
BLOB_SERVICES = ("Blob Storage",)
SWEPT_SERVICES = ("EC2", "Virtual Machine", "EBS", "Lambda", "Azure Functions", "Blob Storage")

# Thresholds of the waste and savings rules.
IDLE_CPU_PERCENT = 5.0
DOWNSIZE_CPU_PERCENT = 40.0
COLD_ACCESS_DAYS = 90

# Window lengths, in days.
TREND_DAYS = 30
RUN_RATE_DAYS = 7
SPIKE_LOOKBACK_DAYS = 30
BASELINE_DAYS = 14
BASELINE_MIN_DAYS = 7
SPIKE_PCT = 25
SPIKE_SIGMAS = 2
DAYS_PER_MONTH = 30

# Report cap used by the capped views (top_resources, fair_limit).
RESULT_LIMIT = 30
