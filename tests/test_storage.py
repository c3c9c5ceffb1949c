"""The curated table: reruns, interrupted commits, restatement merges and sorted extracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from spendgrid.sources.billing import clean_billing
from spendgrid.sources.tables import read_billing, table_path
from spendgrid.streaming.requests import RequestValidator, list_available, read_verdicts, start_request_stream
from spendgrid.operators import resolve as rs
from spendgrid.plans import names


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stage(df, col, folder, batches, first, last):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    step = (hi - lo) / batches
    for k in range(first, last + 1):
        part = df.where(F.col(col) >= F.lit(lo + step * k))
        if k < batches - 1:
            part = part.where(F.col(col) < F.lit(lo + step * (k + 1)))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival-{k:03d}")


def test_request_stream_matches_batch_verdicts(spark, small, tmp_path):
    tables = {t: spark.read.parquet(table_path(small, t)) for t in
              ("lookup_requests", "service_catalog", "instance_catalog", "concept_terms")}
    clean = clean_billing(read_billing(spark, small), ["service"])
    validator = RequestValidator.from_tables(tables["service_catalog"], tables["instance_catalog"],
                                             tables["concept_terms"], clean, str(tmp_path / "avail"))
    source, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    req = tables["lookup_requests"]
    _stage(req, "asked_at", source, 3, 0, 0)
    start_request_stream(spark, source, req.schema, out, ck, validator).awaitTermination()
    _stage(req, "asked_at", source, 3, 1, 2)
    start_request_stream(spark, source, req.schema, out, ck, validator).awaitTermination()
    got = read_verdicts(spark, out)
    want = names.verdicts(names.checks_for(req, rs.Catalog.services(tables["service_catalog"], tables["concept_terms"]),
                                           rs.Catalog.instance_types(tables["instance_catalog"], tables["concept_terms"]),
                                           spark.read.parquet(str(tmp_path / "avail"))))
    assert got.count() == req.count()
    _same(got, want)


def test_a_running_request_stream_learns_of_new_services(spark, small, tmp_path):
    catalogs = [spark.read.parquet(table_path(small, t)) for t in ("service_catalog", "instance_catalog", "concept_terms")]
    clean = clean_billing(read_billing(spark, small), ["service"])
    path = str(tmp_path / "avail")
    validator = RequestValidator.from_tables(*catalogs, clean.where("service <> 'EC2'"), path)
    request = spark.createDataFrame([(1, "AWS", "EC2", None)], "request_id long, provider string, service string, instance_type string")
    assert [r.verdict for r in validator.verdicts(request).collect()] == ["data_unavailable"]
    list_available(clean, path)
    assert [r.verdict for r in validator.verdicts(request).collect()] == ["accepted"]
