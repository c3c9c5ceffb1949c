"""Name resolution and request validation checked against a plain-Python resolver."""

from __future__ import annotations

import os
from collections import Counter
from difflib import SequenceMatcher

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendgrid.functions import fuzzy
from spendgrid.functions.text import SPACE_CHARS
from spendgrid.operators import resolve as rs
from spendgrid.operators.costs import available_services
from spendgrid.plans import names
from spendgrid.plans.common import Billing


def _key(raw):
    return None if raw is None else raw.strip(SPACE_CHARS).lower()


class Resolver:
    """Straightforward dictionary-and-loop version of the resolution rules."""

    def __init__(self, catalog: pd.DataFrame, name_col: str, grp_col: str, terms: pd.DataFrame, kind: str):
        entries = [(r[name_col], r["provider"], r[grp_col], list(r["synonyms"])) for _, r in catalog.iterrows()]
        hits = {}

        def add(alias, value):
            if alias not in hits or value < hits[alias]:
                hits[alias] = value

        for name, prov, grp, syns in entries:
            add(name.lower(), (1, "exact", grp, [name], [prov]))
            for s in syns:
                add(s.lower(), (2, "synonym", grp, [name], [prov]))
        for _, t in terms[terms["kind"] == kind].iterrows():
            members = sorted((p, n) for n, p, g, _ in entries if g == t["concept"])
            add(t["term"].lower(), (3, "synonym", t["concept"], [n for _, n in members], [p for p, _ in members]))
        self.hits = hits
        targets = {}
        for name, prov, grp, syns in entries:
            for tgt in [name.lower()] + [s.lower() for s in syns]:
                cand = (name, prov, grp)
                targets[tgt] = min(targets.get(tgt, cand), cand)
        self.targets = targets

    def fuzzy(self, key):
        best = max((SequenceMatcher(None, t, key, autojunk=False).ratio(), t) for t in self.targets)
        return best[1], best[0]

    def resolve(self, raw):
        key = _key(raw)
        if not key:
            return (False, None, None, [], [])
        if key in self.hits:
            _, conf, grp, cands, provs = self.hits[key]
            return (True, conf, grp, cands, provs)
        best, score = self.fuzzy(key)
        if score >= 0.75:
            name, prov, grp = self.targets[best]
            return (True, "fuzzy", grp, [name], [prov])
        return (False, None, None, [], [])


def _label(provider, name):
    return name if name.lower().startswith(provider.lower()) else f"{provider} {name}"


def settle(res, known):
    matched, _, grp, cands, provs = res
    if not matched or not cands:
        return "unmatched", known, None, []
    if known is not None:
        pick = [c for c, p in zip(cands, provs) if p == known]
        return ("resolved", known, pick[0], []) if pick else ("mismatch", known, None, [])
    if len(cands) == 1:
        return "resolved", provs[0], cands[0], []
    return "clarification_needed", None, None, [_label(p, c) for c, p in zip(cands, provs)]


def expected_verdicts(requests, svc, inst, available):
    out = {}
    for _, r in requests.iterrows():
        prov, service, itype = [None if pd.isna(r[c]) else r[c] for c in ("provider", "service", "instance_type")]
        s_blank = not _key(service)
        if s_blank:
            outcome, p, s, opts = "resolved", prov, None, []
        else:
            o, p, s, opts = settle(svc.resolve(service), prov)
            outcome = {"unmatched": "unresolved_service", "mismatch": "impossible_combo"}.get(o, o)
            if outcome != "resolved":
                p, s = None, None
        verdict = {"unresolved_service": "unresolved_service", "impossible_combo": "invalid_request",
                   "clarification_needed": "clarification_needed"}.get(outcome)
        i_name = None
        if verdict is None and s is not None:
            ok = (p, s) in available if p is not None else any(sv == s for _, sv in available)
            verdict = None if ok else "data_unavailable"
        if verdict is None and _key(itype):
            io, ip, i_name, iopts = settle(inst.resolve(itype), p)
            io = {"unmatched": "unresolved_instance_type", "mismatch": "invalid_request"}.get(io, io)
            if io != "resolved":
                verdict, opts = io, iopts
            elif p is None:
                p = ip
        if verdict is None:
            out[r["request_id"]] = ("accepted", p, s, i_name, [])
        else:
            out[r["request_id"]] = (verdict, None, None, None, opts if verdict == "clarification_needed" else [])
    return out


def _folders(data_root, tmp_path, spark):
    small = os.path.join(data_root, "sf0.001")
    folders = [small]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    # Made-up requests covering each verdict, including typos, ambiguity and foreign clouds.
    made = pd.DataFrame({
        "request_id": range(1, 19),
        "asked_at": pd.Timestamp("2026-07-01", tz="UTC"),
        "session_id": "s-test",
        "provider": [None, None, None, None, None, "AWS", "Azure", None, None, None, None, None, None, None, None,
                     "aws", "GCP", ""],
        "service": [None, "EC2", "lamda", "vm", "functions", "vm", "EC2", "S3", "whatzit service", None, None, None,
                    "EC2", "EC2", None, "EC2", None, " Lambda\t"],
        "instance_type": [None, None, None, None, None, None, None, None, None, "m5.2xlarge", "m5.2xlrage", "large",
                          "large", "Standard_D4s_v5", "banana.xlarge", None, "m5.large", None],
    })
    folder = str(tmp_path / "made")
    spark.createDataFrame(made).write.mode("overwrite").parquet(f"{folder}/lookup_requests.parquet")
    for t in ("service_catalog", "instance_catalog", "concept_terms", "billing_daily"):
        spark.read.parquet(f"{small}/{t}.parquet").write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
    folders.append(folder)
    return folders


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return _folders(data_root, tmp_path_factory.mktemp("names"), spark)


def _catalogs(folder):
    def read(t):
        return pd.read_parquet(f"{folder}/{t}.parquet") if os.path.isfile(f"{folder}/{t}.parquet") else \
            pd.read_parquet(f"{folder}/{t}.parquet/")
    terms = read("concept_terms")
    return (Resolver(read("service_catalog"), "service_name", "concept", terms, "service"),
            Resolver(read("instance_catalog"), "type_name", "tier", terms, "instance_type"), read("lookup_requests"))


def test_resolution_matches_plain_python(spark, folders):
    for folder in folders:
        svc, inst, requests = _catalogs(folder)
        for job, resolver, col in ((names.resolve_services, svc, "service"),
                                   (names.resolve_instance_types, inst, "instance_type")):
            got = {r.request_id: (r.matched, r.confidence, r[4], list(r.candidates), list(r.candidate_providers))
                   for r in job(spark, folder).collect()}
            want = {rid: resolver.resolve(None if pd.isna(raw) else raw)
                    for rid, raw in zip(requests["request_id"], requests[col])}
            assert got == want, folder


def test_fuzzy_scores_match_difflib(spark, folders):
    for folder in folders:
        svc, _, _ = _catalogs(folder)
        for r in names.fuzzy_match(spark, folder).collect():
            best, score = svc.fuzzy(r.key)
            assert (r.best, round(r.score, 12)) == (best, round(score, 12))
            assert r.service_name == (svc.targets[best][0] if score >= 0.75 else None)


def test_few_names_of_a_large_catalog_are_scored(monkeypatch):
    kinds, sizes = ["m5", "c6g", "r5", "t3", "standard_d", "standard_e"], ["large", "xlarge", "metal", "s_v5", "as_v4"]
    targets = [f"{k}.{n}{s}" for k in kinds for s in sizes for n in range(20)] + ["", "lambda", "lambda"]
    scored = []
    plain = fuzzy.similarity
    monkeypatch.setattr(fuzzy, "similarity", lambda c, key: scored.append(c) or plain(c, key))
    candidates = fuzzy.Candidates(targets)
    for key in ("m5.12xlrage", "lmabda", "standard-d.4s_v5", "r5 metal", "é", "zzz"):
        best = max((SequenceMatcher(None, t, key, autojunk=False).ratio(), t) for t in targets)
        assert candidates.best(key) == (best[1], best[0])
    assert len(scored) < 0.4 * 6 * len(targets)
    assert fuzzy.Candidates([]).best("m5") == (None, None)
    assert candidates.best("") == ("", 1.0)


def test_a_common_misspelling_is_dealt_over_tasks(spark, small):
    asked = spark.range(4000).withColumn(
        "raw", F.when(F.col("id") % 10 > 0, "lamda").when(F.col("id") % 20 == 0, "EC2").otherwise("no such name"))
    b = Billing(spark, small)
    catalog = rs.Catalog.services(b.table("service_catalog"), b.table("concept_terms"))
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
               "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        got = rs.resolve(asked, "raw", catalog).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.raw, r.confidence, *r.candidates) for r in got} == {
        ("lamda", "fuzzy", "Lambda"), ("EC2", "exact", "EC2"), ("no such name", None)}
    assert sorted(r.id for r in got) == list(range(4000))
    assert max(Counter(r.task for r in got).values()) < 1000


def test_known_scores():
    assert round(SequenceMatcher(None, "lambda", "lmabda", autojunk=False).ratio(), 3) == 0.833


def test_validation_matches_plain_python(spark, folders):
    for folder in folders:
        svc, inst, requests = _catalogs(folder)
        b = Billing(spark, folder)
        available = {(r.provider, r.service) for r in available_services(b.clean("service")).collect()}
        want = expected_verdicts(requests, svc, inst, available)
        got = {r.request_id: (r.verdict, r.provider, r.service, r.instance_type, list(r.options))
               for r in names.validate_requests(spark, folder).collect()}
        assert got == want, folder


def test_made_up_requests_get_the_documented_verdicts(spark, folders):
    got = {r.request_id: (r.verdict, r.provider, r.service, r.instance_type, list(r.options))
           for r in names.validate_requests(spark, folders[-1]).collect()}
    assert got[1] == ("accepted", None, None, None, [])
    assert got[2] == ("accepted", "AWS", "EC2", None, [])
    assert got[3] == ("accepted", "AWS", "Lambda", None, [])
    assert got[4] == ("clarification_needed", None, None, None, ["AWS EC2", "Azure Virtual Machine"])
    assert got[5] == ("clarification_needed", None, None, None, ["AWS Lambda", "Azure Functions"])
    assert got[6] == ("accepted", "AWS", "EC2", None, [])
    assert got[7][0] == "invalid_request"
    assert got[8][0] == "data_unavailable"
    assert got[9][0] == "unresolved_service"
    assert got[10] == ("accepted", "AWS", None, "m5.2xlarge", [])
    assert got[11] == ("accepted", "AWS", None, "m5.2xlarge", [])
    assert got[12] == ("clarification_needed", None, None, None, ["AWS m5.2xlarge", "Azure Standard_D4s_v5"])
    assert got[13] == ("accepted", "AWS", "EC2", "m5.2xlarge", [])
    assert got[14][0] == "invalid_request"
    assert got[15][0] == "unresolved_instance_type"
    assert got[16][0] == "invalid_request"          # provider spelling is not repaired
    assert got[17][0] == "invalid_request"          # an unknown cloud matches no instance type
    assert got[18][0] == "invalid_request"          # an empty provider matches nothing


def test_label_standardization_keeps_rows_and_ignores_case_and_spaces(spark, folders):
    b = Billing(spark, folders[0])
    std = names.standardized_labels(b)
    assert std.count() == b.clean().count()
    ec2 = {r.service_std for r in std.where("lower(trim(service_raw)) = 'ec2' AND provider = 'AWS'").collect()}
    assert ec2 == {"EC2"}


def test_billing_rows_are_not_shuffled_by_their_labels(spark, folders):
    plan = names.standardized_labels(Billing(spark, folders[0]))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(service" not in plan and "hashpartitioning(instance_type" not in plan
