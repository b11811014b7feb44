"""Profiles, normalisation and estimates checked against plain-Python versions."""

import datetime as dt
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from dalens.jobs import quality as jobs

WS = "[\\s\\u00a0\\u2000-\\u200b\\u202f\\u205f\\u3000\\ufeff\\x1c-\\x1f\\x85]"


def strip(s):
    return re.sub(f"^{WS}+|{WS}+$", "", s)


def collapse(s):
    return re.sub(f"{WS}+", " ", strip(s))


def nf(s):
    return collapse(s).lower()


def parse_date(s):
    if s is None:
        return None
    t = strip(s)
    for shape, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"), (r"\d{4}-\d{2}-\d{2}T00:00:00", "%Y-%m-%dT%H:%M:%S")):
        if re.fullmatch(shape, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def label(s):
    if s is None:
        return "null"
    t = strip(s)
    if t == "":
        return "blank"
    for lab, shape in (("YYYY-MM-DD", r"\d{4}-\d{2}-\d{2}"), ("DD/MM/YYYY", r"\d{2}/\d{2}/\d{4}"), ("YYYY-MM-DDT00:00:00", r"\d{4}-\d{2}-\d{2}T00:00:00")):
        if re.fullmatch(shape, t):
            return lab if parse_date(t) else "unparseable"
    return "unparseable"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{folder}/da_applications.parquet')")
    cols = rel.columns
    rows = [dict(zip(cols, r)) for r in rel.fetchall()]
    enums = con.sql(f"SELECT field_name, code_value, maps_to FROM read_parquet('{folder}/da_enumerations.parquet')").fetchall()
    return folder, rows, enums


def _values(rows):
    for r in rows:
        if r["ApplicationStatus"] is not None:
            yield "ApplicationStatus", r["ApplicationStatus"]
        if r["ApplicationType"] is not None:
            yield "ApplicationType", r["ApplicationType"]
        for c in r["DevelopmentType"] or []:
            if c["DevelopmentType"] is not None:
                yield "DevelopmentType", c["DevelopmentType"]


def test_null_rates(spark, data):
    folder, rows, _ = data
    got = {r["field"]: (r["nulls"], r["blanks"]) for r in jobs.profile_null_rates(spark, folder).collect()}
    getters = {
        "PlanningPortalApplicationNumber": lambda r: r["PlanningPortalApplicationNumber"],
        "Council.CouncilName": lambda r: (r["Council"] or {}).get("CouncilName"),
        "ApplicationStatus": lambda r: r["ApplicationStatus"],
        "ApplicationType": lambda r: r["ApplicationType"],
        "DateLastUpdated": lambda r: r["DateLastUpdated"],
        "LodgementDate": lambda r: r["LodgementDate"],
        "DeterminationDate": lambda r: r["DeterminationDate"],
    }
    for field, get in getters.items():
        vals = [get(r) for r in rows]
        assert got[field] == (sum(v is None for v in vals), sum(v is not None and strip(v) == "" for v in vals)), field
    lists = [r["DevelopmentType"] for r in rows]
    assert got["DevelopmentType"] == (sum(v is None for v in lists), sum(v is not None and len(v) == 0 for v in lists))


def test_date_parsing(spark, data):
    folder, rows, _ = data
    want = Counter()
    for r in rows:
        for f in ("LodgementDate", "DeterminationDate"):
            want[(f, label(r[f]))] += 1
    got = {(r["field"], r["format"]): r["values"] for r in jobs.profile_date_parsing(spark, folder).collect()}
    assert got == dict(want)


def test_normalize_fields(spark, data):
    folder, rows, enums = data
    documented = defaultdict(dict)
    for field, code, maps_to in enums:
        if maps_to is None:
            documented[field].setdefault(nf(code), code)

    def std(field, value):
        if value is None:
            return None
        v = collapse(value)
        return documented[field].get(v.lower(), v)

    def yes_no(v):
        if v is None:
            return None
        t = collapse(v).lower()
        return True if t in ("y", "yes") else False if t in ("n", "no") else None

    want = Counter()
    for r in rows:
        council = (r["Council"] or {}).get("CouncilName")
        want[(
            None if r["PlanningPortalApplicationNumber"] is None else collapse(r["PlanningPortalApplicationNumber"]),
            None if council is None else collapse(council).upper(),
            std("ApplicationStatus", r["ApplicationStatus"]),
            std("ApplicationType", r["ApplicationType"]),
            yes_no(r["ExhibitionRequired"]),
            parse_date(r["LodgementDate"]),
            parse_date(r["DeterminationDate"]),
        )] += 1
    got = Counter(
        (r[0], r[1], r[2], r[3], r[6], r[7], r[8]) for r in jobs.normalize_fields(spark, folder).collect()
    )
    assert got == want


def test_value_consistency(spark, data):
    folder, rows, enums = data
    counts = Counter(_values(rows))
    forms = defaultdict(set)
    for (field, value) in counts:
        forms[(field, nf(value))].add(value)
    documented = {(f, c) for f, c, m in enums if m is None}
    synonyms = {}
    for f, c, m in enums:
        if m is not None:
            key = (f, nf(c))
            synonyms[key] = min(synonyms.get(key, m), m)
    want = {
        (field, value): (n, nf(value), len(forms[(field, nf(value))]), (field, value) in documented, synonyms.get((field, nf(value))))
        for (field, value), n in counts.items()
    }
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.profile_value_consistency(spark, folder).collect()}
    assert got == want


def test_synonym_clusters(spark, data):
    folder, rows, enums = data
    fields = {"ApplicationStatus", "ApplicationType", "DevelopmentType"}
    nodes = set(_values(rows)) | {(f, c) for f, c, _ in enums if f in fields}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    for field, value in nodes:
        union((field, value), (field, "#" + nf(value)))
    for f, c, m in enums:
        if (f, m) in nodes:
            union((f, "#" + nf(c)), (f, "#" + nf(m)))
    members = defaultdict(list)
    for node in nodes:
        members[find(node)].append(node)
    documented = {(f, c) for f, c, m in enums if m is None}
    want = {}
    for group in members.values():
        docs = sorted(v for f, v in group if (f, v) in documented)
        name = docs[0] if docs else min(nf(v) for _, v in group)
        for node in group:
            want[node] = name
    got = {(r[0], r[1]): r[2] for r in jobs.value_synonym_clusters(spark, folder).collect()}
    assert got == want


def test_estimates_within_bounds(spark, data):
    folder, rows, _ = data
    meta = jobs.approx_snapshot_metadata(spark, folder).first()
    councils = {(r["Council"] or {}).get("CouncilName") for r in rows} - {None}
    numbers = {r["PlanningPortalApplicationNumber"] for r in rows} - {None}
    assert meta["total_applications"] == len(rows)
    assert abs(meta["approx_distinct_councils"] - len(councils)) <= 0.05 * len(councils)
    assert abs(meta["approx_distinct_numbers"] - len(numbers)) <= 0.05 * len(numbers)
    occurrences = Counter(v for f, v in _values(rows) if f == "DevelopmentType")
    total = sum(occurrences.values())
    top = {r[0]: r[1] for r in jobs.approx_top_categories(spark, folder).collect()}
    assert len(top) == min(20, len(occurrences))
    kth = sorted(occurrences.values(), reverse=True)[min(20, len(occurrences)) - 1]
    for cat, n in occurrences.items():
        if n > kth + 0.01 * total:
            assert cat in top
        if n < kth - 0.01 * total:
            assert cat not in top
    for cat, est in top.items():
        assert abs(est - occurrences[cat]) <= 0.005 * total


def test_category_mart_estimates(spark, data):
    from dalens.jobs import marts as mart_jobs

    folder, _, _ = data
    exact = {tuple(r[:3]): r[3] for r in mart_jobs.category_mart(spark, folder).collect()}
    approx = {tuple(r[:3]): r[3] for r in jobs.approx_category_mart(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_timeline_quantile_ranks(spark, data):
    folder, rows, _ = data
    days = defaultdict(list)
    for r in rows:
        a, b = parse_date(r["LodgementDate"]), parse_date(r["DeterminationDate"])
        if a and b and b >= a:
            days[(r["Council"] or {}).get("CouncilName")].append((b - a).days)
    got = {r[0]: r[1:] for r in jobs.approx_timeline_quantiles(spark, folder).collect()}
    assert set(got) == set(days)
    for council, values in days.items():
        values.sort()
        n = len(values)
        valid, p50, p90 = got[council]
        assert valid == n
        for q, est in ((0.5, p50), (0.9, p90)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
