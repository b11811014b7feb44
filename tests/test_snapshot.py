import datetime as dt
import glob

import pytest
from dalens.jobs.quality import RUN_CHECKS_SQL
from dalens.operators import marts, staging
from dalens.schemas import RAW_RECORD


def _mart_rows(df, keys):
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(tuple(None if (k in keys and d[k] == "") else d[k] for k in d if k != "row_order"))
    return sorted(out, key=repr)


# Hand-worked records, made up for the test.
HAND = [
    ("PAN-1", "Alpha", "Determined", "DA", 100.00, "2026-03-20T10:00:00.037", ["Dwelling", "Pool"]),
    ("PAN-2", "Alpha", "Determined", "DA", None, "2026-03-21T09:00:00", ["Dwelling"]),
    ("PAN-3", "Alpha", "Determined", "DA", 300.50, "2025-01-01T00:00:00", []),
    ("PAN-4", "Beta", "Cancelled", "Mod", None, "2026-03-22T00:00:00", ["Pool"]),
    ("PAN-5", "Beta", "Determined", "Review", 0.00, "2024-12-31T23:59:59.999", None),
]


def _raw(spark, rows):
    data = []
    for number, council, status, kind, cost, updated, cats in rows:
        data.append(
            (number, {"CouncilName": council}, status, kind, cost, None, None, updated, None, None, None,
             None if cats is None else [{"DevelopmentType": c} for c in cats], None)
        )
    return spark.createDataFrame(data, RAW_RECORD)


def test_hand_worked_marts(spark):
    raw = _raw(spark, HAND)
    apps, cats = staging.stg_applications(raw), staging.stg_application_categories(raw)
    council = {tuple(r[:3]): tuple(r[3:]) for r in marts.mart_activity_by_council(apps).collect()}
    assert council[("Alpha", "Determined", "DA")] == (3, 400.5, 200.25, dt.datetime(2026, 3, 21, 9))
    assert council[("Beta", "Cancelled", "Mod")] == (1, None, None, dt.datetime(2026, 3, 22))
    assert council[("Beta", "Determined", "Review")] == (1, 0.0, 0.0, dt.datetime(2024, 12, 31, 23, 59, 59, 999000))
    category = {tuple(r[:3]): tuple(r[3:]) for r in marts.mart_activity_by_category(apps, cats).collect()}
    assert category == {
        ("Alpha", "Dwelling", "Determined"): (2, 100.0, 100.0, dt.datetime(2026, 3, 21, 9)),
        ("Alpha", "Pool", "Determined"): (1, 100.0, 100.0, dt.datetime(2026, 3, 20, 10, 0, 0, 37000)),
        ("Beta", "Pool", "Cancelled"): (1, None, None, dt.datetime(2026, 3, 22)),
    }
    since = marts.updated_since(apps, "2025-01-01").select("application_number").collect()
    assert sorted(r[0] for r in since) == ["PAN-1", "PAN-2", "PAN-3", "PAN-4"]


def test_repeated_record_and_listing(spark):
    rows = HAND + [HAND[0]]
    rows[0] = ("PAN-1", "Alpha", "Determined", "DA", 100.00, "2026-03-20T10:00:00.037", ["Dwelling", "Dwelling", "Pool"])
    raw = _raw(spark, rows)
    apps, cats = staging.stg_applications(raw), staging.stg_application_categories(raw)
    council = {tuple(r[:3]): r[3:5] for r in marts.mart_activity_by_council(apps).collect()}
    assert tuple(council[("Alpha", "Determined", "DA")]) == (4, 500.5)
    category = {tuple(r[:3]): r[3:5] for r in marts.mart_activity_by_category(apps, cats).collect()}
    # PAN-1 twice as a record, Dwelling listed twice and once: 3 listings x 2 records at 100.
    assert tuple(category[("Alpha", "Dwelling", "Determined")]) == (2, 600.0)
    assert tuple(category[("Alpha", "Pool", "Determined")]) == (1, 400.0)


def test_bad_timestamp_fails_staging(spark):
    from pyspark.errors import PySparkException

    raw = _raw(spark, [("PAN-2", "Alpha", "Determined", "DA", None, "20/03/2026", ["Dwelling"])])
    with pytest.raises(Exception) as err:
        staging.stg_applications(raw).collect()
    assert "DateLastUpdated" in str(err.value) or isinstance(err.value, PySparkException)


def test_category_mart_with_a_hot_number_matches_all_pairs(spark):
    import itertools
    import random
    from collections import defaultdict
    from decimal import Decimal

    # Records made up for the test: one number carried by many records with
    # varied councils, statuses, costs and category lists.
    rng = random.Random(5)
    rows = []
    for i in range(120):
        number = "PAN-HOT" if i % 3 else f"PAN-{i}"
        cats = rng.choice([None, [], ["Dwelling"], ["Dwelling", "Dwelling"], ["Pool", None], ["Pool", "Dwelling"]])
        cost = rng.choice([None, 0.0, 10.005, 99.99, 1234.565])
        rows.append((number, rng.choice(["Alpha", "Beta", None]), rng.choice(["Determined", "Lodged"]), "DA", cost,
                     f"2026-03-{rng.randint(1, 28):02d}T10:00:00", cats))
    raw = _raw(spark, rows)
    apps, cats_df = staging.stg_applications(raw), staging.stg_application_categories(raw)
    staged = [(r["application_number"], r["council_name"], r["application_status"], r["development_cost"], r["date_last_updated"]) for r in apps.collect()]
    listed = [(r["application_number"], r["development_type"]) for r in cats_df.collect()]
    groups = defaultdict(lambda: [set(), Decimal(0), 0, None])
    for (n1, t), (n2, council, status, cost, ts) in itertools.product(listed, staged):
        if n1 is None or n1 != n2:
            continue
        g = groups[(council, t, status)]
        g[0].add(n1)
        if cost is not None:
            g[1] += cost
            g[2] += 1
        g[3] = ts if g[3] is None or ts > g[3] else g[3]
    want = {k: (len(v[0]), float(v[1]) if v[2] else None, v[3]) for k, v in groups.items()}
    got = {tuple(r[:3]): (r[3], r[4], r[6]) for r in marts.mart_activity_by_category(apps, cats_df).collect()}
    assert got == want
