"""Randomized copies of resource-days: the curated rows equal a brute-force pick of the winners."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendgrid.schema import CLEAN_COLUMNS
from spendgrid.sources.billing import clean_billing
from tests.builders import raw_frame, raw_row

UTC = dt.timezone.utc
# Made-up export rows: small value pools so that keys repeat and ties happen.
PROVIDERS = ["AWS", "Azure", "aws", "AWS ", None]
FILES = ["exports/aws/2026-06-02/cur-000.xlsx", "exports/aws/2026-06-02/cur-001.xlsx",
         "exports/azure/2026-06-02/cur-000.xlsx"]
STATUSES = ["running", " Running\t", "stopped", "deallocated", "in-use", None, " active"]

row_strategy = st.fixed_dictionaries({
    "provider": st.sampled_from(PROVIDERS),
    "resource_id": st.sampled_from(["i-1", "i-2", None]),
    "day": st.sampled_from([dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 1, 5), dt.datetime(2026, 6, 2), None]),
    "exported_at": st.sampled_from([dt.datetime(2026, 6, 3, h, tzinfo=UTC) for h in (1, 2)]),
    "cost_usd": st.sampled_from([1.0, 2.5, None]),
    "export_file": st.sampled_from(FILES),
    "status": st.sampled_from(STATUSES),
    "region": st.sampled_from(["us-east-1", "eastus"]),
})

LEGACY = {"deallocated": "stopped", "in-use": "running", "available": "running", "active": "running"}
SPACES = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "    　"


def brute_force(rows):
    def usable(r):
        folder = {"AWS": "exports/aws/", "Azure": "exports/azure/"}.get(r["provider"])
        return r["date"] is not None and r["resource_id"] is not None and folder and r["export_file"].startswith(folder)

    def typed(r):
        out = dict(r)
        out["date"] = r["date"].date()
        s = r["status"]
        if s is not None:
            w = s.strip(SPACES).lower()
            out["status"] = LEGACY.get(w, w)
        out["cost_usd"] = None if r["cost_usd"] is None else Decimal(str(r["cost_usd"])).quantize(Decimal("0.0001"))
        return out

    def order(r):
        # Greatest first; None sorts lowest.
        return tuple((v is not None, v) for v in (r["exported_at"], r["cost_usd"], r["export_file"], r["region"],
                                                  r["status"]))

    best = {}
    for r in map(typed, filter(usable, rows)):
        k = (r["provider"], r["resource_id"], r["date"])
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return {(k, v["cost_usd"], v["export_file"], v["status"], v["exported_at"]) for k, v in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=12))
def test_curated_rows_match_brute_force(spark, picks):
    rows = [raw_row(p["day"].date() if p["day"] else dt.date(2026, 6, 1), p["resource_id"], provider=p["provider"],
                    date=p["day"], exported_at=p["exported_at"], cost_usd=p["cost_usd"],
                    export_file=p["export_file"], status=p["status"], region=p["region"])
            for p in picks]
    got = {((r.provider, r.resource_id, r.date), r.cost_usd, r.export_file, r.status,
            r.exported_at.replace(tzinfo=UTC) if r.exported_at.tzinfo is None else r.exported_at)
           for r in clean_billing(raw_frame(spark, rows)).select(*CLEAN_COLUMNS).collect()}
    want = brute_force([{**r} for r in rows])
    assert got == want
