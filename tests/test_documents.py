"""Report document jobs against reference SQL and a plain-Python reading of the same bodies."""

from __future__ import annotations

import json

import pytest

from sitepulse.plans import documents
from tests.oracle import assert_same, duck

NAMES = [
    "read_report_documents",
    "latest_report_documents",
    "document_series",
    "document_package_series",
    "document_categories",
    "site_vs_peers",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(documents, name)
    sql = getattr(documents, f"{name.upper()}_SQL")
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def _in_force_bodies(root):
    rows = duck(root).execute("SELECT DISTINCT path, arrived, body FROM report_documents").fetchall()
    best = {}
    for path, arrived, body in rows:
        try:
            d = json.loads(body)
        except ValueError:
            continue
        name = path.rsplit("/", 1)[-1]
        m, y = name.split("_")[0], name.split("_")[1].split(".")[0]
        key = (d["hub_id"], d["site_number"], int(y), int(m))
        if key not in best or (arrived, path) > best[key][0]:
            best[key] = ((arrived, path), d)
    return {k: v[1] for k, v in best.items()}


def test_package_series_matches_python_reading(spark, sf001):
    expect = set()
    for key, d in _in_force_bodies(sf001).items():
        for ch, f in (("retail", "monthly_retail_package_distribution"), ("membership", "monthly_membership_package_distribution")):
            for name, series in (d.get(f) or {}).items():
                for k, v in series.items():
                    mo, yr = k.split("_")
                    expect.add((*key, ch, name, int(yr), int(mo), float(v)))
    got = {
        (r.hub_id, r.site_number, r.year, r.month, r.channel, r.name, r.date.year, r.date.month, r.share)
        for r in documents.document_package_series(spark, sf001).collect()
    }
    assert got == expect and got


def test_categories_match_python_reading(spark, sf001):
    expect = set()
    for key, d in _in_force_bodies(sf001).items():
        for s in ("popular_days", "popular_hours", "retail_package_distribution", "membership_package_distribution", "feature_importances"):
            for i, (k, v) in enumerate((d.get(s) or {}).items()):
                expect.add((*key, s, i + 1, k, float(v)))
        for s in ("popular_days_extrema", "popular_hours_extrema", "mom_retail_package", "mom_membership_package"):
            items = list((d.get(s) or {}).items())
            ranked = sorted(range(len(items)), key=lambda i: (-items[i][1], i))
            for o, i in enumerate(ranked):
                expect.add((*key, s, o + 1, items[i][0], float(items[i][1])))
        for g in ("seasonal", "weather", "economic", "historic"):
            sh = d.get(f"{g}_shap")
            if sh is None:
                continue
            expect.add((*key, f"{g}_shap", 0, "total_frac", float(sh["total_frac"])))
            for o, f in ((1, "feat1"), (2, "feat2")):
                if sh.get(f) is not None:
                    expect.add((*key, f"{g}_shap", o, sh[f][0], float(sh[f][1])))
    got = {
        (r.hub_id, r.site_number, r.year, r.month, r.section, r.ordinal, r.label, r.value)
        for r in documents.document_categories(spark, sf001).collect()
    }
    assert got == expect and got


def test_site_vs_peers_matches_python_reading(spark, sf001):
    expect = set()
    for key, d in _in_force_bodies(sf001).items():
        for m in ("total_wash_count", "revenue_per_car", "membership_rpc", "retail_rpc", "churn_rate", "capture_rate"):
            peer = d.get(f"hub_avg_{m}") or {}
            for k, v in (d.get(m) or {}).items():
                mo, yr = k.split("_")
                p = peer.get(k)
                expect.add((*key, m, int(yr), int(mo), float(v), None if p is None else float(p)))
    got = {
        (r.hub_id, r.site_number, r.year, r.month, r.metric, r.date.year, r.date.month, r.site_value, r.peer_value)
        for r in documents.site_vs_peers(spark, sf001).collect()
    }
    assert got == expect and got
