"""Name jobs: resolve loose service and instance-type names, validate lookup requests,
standardize billing labels and build the cross-cloud catalog crosswalk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.functions.text import is_blank, lookup_key
from spendgrid.operators import resolve as rs
from spendgrid.operators.costs import available_services
from spendgrid.operators.joins import small_side
from spendgrid.plans.common import Billing
from spendgrid.session import ensure_checkpoint_dir, work_dir

RESOLUTION_COLUMNS = ["matched", "confidence", "grp", "candidates", "candidate_providers"]


def _services(b: Billing) -> rs.Catalog:
    return rs.Catalog.services(b.table("service_catalog"), b.table("concept_terms"))


def _instance_types(b: Billing) -> rs.Catalog:
    return rs.Catalog.instance_types(b.table("instance_catalog"), b.table("concept_terms"))


def _resolution(b: Billing, column: str, catalog: rs.Catalog, group_name: str) -> DataFrame:
    req = b.table("lookup_requests").select("request_id", F.col(column).alias("raw"))
    return rs.resolve(req, "raw", catalog).select(
        "request_id", "raw", "matched", "confidence", F.col("grp").alias(group_name), "candidates",
        "candidate_providers")


def resolve_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's service text resolved to catalog services, with match kind and candidates."""
    b = Billing(spark, data_dir)
    return _resolution(b, "service", _services(b), "concept")


def resolve_instance_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's instance-type text resolved to catalog types, with match kind and candidates."""
    b = Billing(spark, data_dir)
    return _resolution(b, "instance_type", _instance_types(b), "tier")


def fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best fuzzy catalog match of each distinct service key that no exact, synonym or concept rule resolves."""
    b = Billing(spark, data_dir)
    catalog = _services(b)
    keys = b.table("lookup_requests").select(lookup_key(F.col("service")).alias("key")).where(
        F.col("key").isNotNull() & (F.col("key") != ""))
    misses = keys.join(catalog.aliases(), keys["key"] == F.col("alias"), "left_anti")
    return rs.fuzzy_match(misses, catalog).select("key", "best", "score", F.col("fuzzy_name").alias("service_name"))


def catalog_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-cloud equivalents of every catalog service and instance type."""
    b = Billing(spark, data_dir)
    entries = (
        b.table("service_catalog").select(F.lit("service").alias("kind"), F.col("service_name").alias("name"),
                                          "provider", F.col("concept").alias("grp"))
        .unionByName(b.table("instance_catalog").select(F.lit("instance_type").alias("kind"),
                                                        F.col("type_name").alias("name"), "provider",
                                                        F.col("tier").alias("grp")))
    )
    groups = entries.groupBy("kind", "grp").agg(
        F.sort_array(F.collect_set("provider")).alias("providers"),
        F.max(F.when(F.col("provider") == "AWS", F.col("name"))).alias("aws_name"),
        F.max(F.when(F.col("provider") == "Azure", F.col("name"))).alias("azure_name"),
    )
    other = F.when(F.col("provider") == "AWS", F.col("azure_name")).when(F.col("provider") == "Azure", F.col("aws_name"))
    return entries.join(groups, ["kind", "grp"]).select(
        "kind", "name", "provider", "grp", "providers", "aws_name", "azure_name", other.alias("equivalent"))


CATALOG_CROSSWALK_SQL = """
WITH e AS (
  SELECT 'service' AS kind, service_name AS name, provider, concept AS grp FROM service_catalog
  UNION ALL SELECT 'instance_type', type_name, provider, tier FROM instance_catalog),
g AS (SELECT kind, grp, list_sort(list(DISTINCT provider)) AS providers,
             max(name) FILTER (WHERE provider = 'AWS') AS aws_name,
             max(name) FILTER (WHERE provider = 'Azure') AS azure_name FROM e GROUP BY ALL)
SELECT e.kind, e.name, e.provider, e.grp, g.providers, g.aws_name, g.azure_name,
       CASE e.provider WHEN 'AWS' THEN g.azure_name WHEN 'Azure' THEN g.aws_name END AS equivalent
FROM e JOIN g USING (kind, grp)
"""


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{prefix}_{c}" for c in RESOLUTION_COLUMNS})


def request_checks(b: Billing) -> DataFrame:
    """Every lookup request of a data folder with each validation step's outcome.

    The few available services are worked out once and kept, as the checks look at them twice.
    """
    ensure_checkpoint_dir(b.spark)
    available = available_services(b.clean("service")).checkpoint()
    return checks_for(b.table("lookup_requests"), _services(b), _instance_types(b), available)


def checks_for(requests: DataFrame, services: rs.Catalog, instance_types: rs.Catalog,
               available: DataFrame) -> DataFrame:
    """Lookup requests with each validation step's outcome, ready for the verdict.

    Service: resolved against the catalog and the request's provider
    (infer_*); instance type: resolved against the settled provider
    (reconcile_*); availability: the settled service has billing rows on
    that cloud (check_outcome), from ``available`` (provider, service). All
    steps are columns of one plan.
    """
    req = requests.select("request_id", "provider", "service", "instance_type")
    svc = rs.settle(rs.resolve(req, "service", services), "service", F.col("provider"), "svc")
    svc = _prefixed(svc, "s")
    blank = is_blank(F.col("service"))
    o = F.col("svc_outcome")
    infer_outcome = (F.when(blank, F.lit("resolved")).when(o == "unmatched", F.lit("unresolved_service"))
                     .when(o == "mismatch", F.lit("impossible_combo")).otherwise(o))
    svc = svc.withColumn("infer_outcome", infer_outcome).withColumns({
        "infer_provider": F.when(blank, F.col("provider")).when(F.col("infer_outcome") == "resolved", F.col("svc_provider")),
        "infer_service": F.when(~blank & (F.col("infer_outcome") == "resolved"), F.col("svc_name")),
        "infer_concept": F.col("s_grp"),
        "infer_options": F.when(F.col("infer_outcome") == "clarification_needed", F.col("svc_options")).otherwise(rs.empty()),
    })
    inst = rs.settle(rs.resolve(svc, "instance_type", instance_types), "instance_type",
                     F.col("infer_provider"), "it")
    inst = _prefixed(inst, "i")
    io = F.col("it_outcome")
    inst = inst.withColumns({
        "reconcile_outcome": F.when(io == "unmatched", F.lit("unresolved_instance_type"))
        .when(io == "mismatch", F.lit("invalid_request")).otherwise(io),
        "instance_blank": is_blank(F.col("instance_type")),
    })
    return _with_availability(inst, available)


def _with_availability(checks: DataFrame, available: DataFrame) -> DataFrame:
    pairs = available.select(F.col("provider").alias("a_provider"), F.col("service").alias("a_service"),
                             F.lit(True).alias("a_pair"))
    anywhere = available.select(F.col("service").alias("b_service")).distinct().withColumn("a_any", F.lit(True))
    out = checks.join(pairs, (F.col("infer_provider") == F.col("a_provider")) & (F.col("infer_service") == F.col("a_service")), "left")
    out = out.join(anywhere, F.col("infer_service") == F.col("b_service"), "left")
    ok = F.when(F.col("infer_provider").isNull(), F.coalesce(F.col("a_any"), F.lit(False))).otherwise(
        F.coalesce(F.col("a_pair"), F.lit(False)))
    checked = (F.col("infer_outcome") == "resolved") & F.col("infer_service").isNotNull()
    return out.withColumn("check_outcome", F.when(checked, F.when(ok, F.lit("available")).otherwise(F.lit("data_unavailable")))
                          ).drop("a_provider", "a_service", "a_pair", "b_service", "a_any")


def infer_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's cloud and concrete service, settled from its service text and optional provider."""
    c = request_checks(Billing(spark, data_dir))
    return c.select("request_id", F.col("infer_outcome").alias("outcome"), F.col("infer_provider").alias("provider"),
                    F.col("infer_service").alias("service"), F.col("infer_concept").alias("concept"),
                    F.col("infer_options").alias("options"))


def reconcile_instance_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each settled request's instance type checked against its cloud, or settling the cloud."""
    c = request_checks(Billing(spark, data_dir))
    rows = c.where((F.col("infer_outcome") == "resolved") & ~F.col("instance_blank"))
    return rows.select("request_id", F.col("reconcile_outcome").alias("outcome"), F.col("it_provider").alias("provider"),
                       F.col("it_name").alias("instance_type"), F.col("it_options").alias("options"))


def check_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for a valid service that has no billing data on that cloud are marked data_unavailable."""
    c = request_checks(Billing(spark, data_dir))
    return c.where(F.col("check_outcome").isNotNull()).select(
        "request_id", F.col("infer_provider").alias("provider"), F.col("infer_service").alias("service"),
        F.col("check_outcome").alias("outcome"))


def verdict() -> Column:
    """First failing step, else accepted."""
    inst_failed = ~F.col("instance_blank") & (F.col("reconcile_outcome") != "resolved")
    return (
        F.when(F.col("infer_outcome") == "unresolved_service", F.lit("unresolved_service"))
        .when(F.col("infer_outcome") == "impossible_combo", F.lit("invalid_request"))
        .when(F.col("infer_outcome") == "clarification_needed", F.lit("clarification_needed"))
        .when(F.col("check_outcome") == "data_unavailable", F.lit("data_unavailable"))
        .when(inst_failed, F.col("reconcile_outcome"))
        .otherwise(F.lit("accepted"))
    )


VERDICT_COLUMNS = ["request_id", "verdict", "provider", "service", "instance_type", "options"]


def verdicts(checks: DataFrame) -> DataFrame:
    """One verdict per request with canonical names (accepted) or choices (clarification)."""
    v = checks.withColumn("verdict", verdict())
    ok = F.col("verdict") == "accepted"
    clar = F.col("verdict") == "clarification_needed"
    return v.select(
        "request_id", "verdict",
        F.when(ok, F.coalesce(F.col("infer_provider"), F.col("it_provider"))).alias("provider"),
        F.when(ok, F.col("infer_service")).alias("service"),
        F.when(ok & ~F.col("instance_blank"), F.col("it_name")).alias("instance_type"),
        F.when(clar & (F.col("infer_outcome") == "clarification_needed"), F.col("infer_options"))
        .when(clar, F.col("it_options")).otherwise(rs.empty()).alias("options"),
    )


def write_verdicts(v: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write accepted and rejected requests to two Parquet outputs in one pass; returns their paths."""
    routed = v.withColumn("route", F.when(F.col("verdict") == "accepted", F.lit("accepted")).otherwise(F.lit("rejected")))
    routed.write.partitionBy("route").parquet(out_dir)
    return f"{out_dir}/route=accepted", f"{out_dir}/route=rejected"


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every lookup request, writing accepted and rejected ones apart; returns both read back."""
    v = verdicts(request_checks(Billing(spark, data_dir)))
    out = work_dir(spark, "validated-requests")
    write_verdicts(v, out)
    return spark.read.parquet(out).select(*VERDICT_COLUMNS)


def standardized_labels(b: Billing) -> DataFrame:
    """Curated rows with their service and instance-type labels mapped to catalog names.

    Only the distinct labels are resolved, once; the answers are broadcast if they are
    few, so billing rows are not shuffled by their labels, of which a handful covers most rows.
    """
    ensure_checkpoint_dir(b.spark)
    clean = b.clean("service", "instance_type")

    def mapped(column: str, catalog: rs.Catalog, prefix: str) -> DataFrame:
        labels = b.raw.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()
        answers = rs.resolve(labels, "raw", catalog).select(
            F.col("raw").alias(f"{prefix}_raw"), F.col("confidence").alias(f"{prefix}_conf"),
            F.col("candidates").alias(f"{prefix}_cands"), F.col("candidate_providers").alias(f"{prefix}_provs"))
        return small_side(answers.checkpoint())

    svc = mapped("service", _services(b), "s")
    inst = mapped("instance_type", _instance_types(b), "i")
    rows = clean.join(svc, clean["service"] == svc["s_raw"], "left").join(
        inst, clean["instance_type"] == inst["i_raw"], "left")
    return rows.select(
        "provider", "resource_id", "date",
        F.col("service").alias("service_raw"),
        rs.pick_for_provider(F.col("s_cands"), F.col("s_provs"), F.col("provider")).alias("service_std"),
        F.col("s_conf").alias("service_confidence"),
        F.col("instance_type").alias("instance_type_raw"),
        rs.pick_for_provider(F.col("i_cands"), F.col("i_provs"), F.col("provider")).alias("instance_type_std"),
        F.col("i_conf").alias("instance_confidence"),
    )


def standardize_billing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service and instance-type labels of every billing row mapped to catalog names (row count unchanged)."""
    return standardized_labels(Billing(spark, data_dir))


def unresolved_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing labels that are not canonical catalog names, what they map to and how many rows carry them."""
    std = standardized_labels(Billing(spark, data_dir))

    def part(kind: str, raw: str, mapped: str) -> DataFrame:
        off = F.col(raw).isNotNull() & (F.col(mapped).isNull() | (F.col(mapped) != F.col(raw)))
        return std.where(off).groupBy(F.lit(kind).alias("kind"), "provider", F.col(raw).alias("raw_value"),
                                      F.col(mapped).alias("std_value")).agg(F.count(F.lit(1)).alias("rows"))

    return part("service", "service_raw", "service_std").unionByName(
        part("instance_type", "instance_type_raw", "instance_type_std"))
