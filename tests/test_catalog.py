import math

import pytest
from pyspark.sql import functions as F

from stratus.operators import apps
from stratus.plans import catalog as cplans
from tests.compare import assert_frames_match, duck

SQL_CASES = [
    ("apps_csv_scan", cplans.apps_csv_scan, apps.APPS_CSV_SCAN_SQL, ["seq"]),
    ("apps_normalize", cplans.apps_normalize, apps.APPS_NORMALIZE_SQL, ["seq"]),
    ("apps_parse_counts", cplans.apps_parse_counts, apps.APPS_PARSE_COUNTS_SQL, ["seq"]),
    ("apps_parse_price", cplans.apps_parse_price, apps.APPS_PARSE_PRICE_SQL, ["seq"]),
    ("apps_parse_rating", cplans.apps_parse_rating, apps.APPS_PARSE_RATING_SQL, ["seq"]),
    ("apps_dedup_first", cplans.apps_dedup_first, apps.APPS_DEDUP_FIRST_SQL, ["app"]),
    ("apps_dedup_max_installs", cplans.apps_dedup_max_installs, apps.APPS_DEDUP_MAX_INSTALLS_SQL, ["app"]),
    ("ingest_catalog", cplans.raw_apps, apps.INGEST_CATALOG_SQL, ["app"]),
    ("catalog_rejects", cplans.catalog_rejects, apps.CATALOG_REJECTS_SQL, ["seq"]),
    ("category_variants", cplans.category_variants, apps.CATEGORY_VARIANTS_SQL, ["category", "variant"]),
    ("catalog_duplicate_apps", cplans.catalog_duplicate_apps, apps.CATALOG_DUPLICATE_APPS_SQL, ["app"]),
    ("top_apps_per_category", cplans.top_apps_per_category, apps.TOP_APPS_PER_CATEGORY_SQL, ["category", "rank"]),
    ("category_price_mix", cplans.category_price_mix, apps.CATEGORY_PRICE_MIX_SQL, ["category"]),
]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,plan,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_catalog_query_matches_sql(spark, request, which, name, plan, sql, key):
    d = request.getfixturevalue(which)
    assert_frames_match(plan(spark, d), duck(d, sql, stg_apps=cplans.staged_apps(spark, d)), key=key)


def _staged_values(raw):
    """A raw app's staged values, one rule after the other."""
    positive = lambda n: n if n is not None and n > 0 else None
    free = (raw.type or "").upper() == "FREE" or raw.price == 0
    valid = raw.rating is not None and 1 <= raw.rating <= 5
    return (raw.category, raw.rating if valid else None, positive(raw.reviews), positive(raw.installs), int(free), raw.price or 0.0)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_staged_apps_follow_from_raw_apps(spark, request, which):
    d = request.getfixturevalue(which)
    raw = {r.app: r for r in cplans.raw_apps(spark, d).collect()}
    cleaned, staged = cplans.apps_clean(spark, d).collect(), cplans.staged_apps(spark, d).collect()
    assert {r.app: tuple(r)[1:] for r in cleaned} == {app: _staged_values(r) for app, r in raw.items()}
    assert {r.app: tuple(r)[1:] for r in staged} == {
        app: _staged_values(r) for app, r in raw.items() if r.installs is not None}
    assert len(cleaned) == len(raw) and len(staged) == len({r.app for r in staged}) > 0


def _lines(spark, rows):
    cols = ["row_seq", "app", "category", "rating", "reviews", "installs", "app_type", "price",
            "content_rating", "genres"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'row_seq' else 'string'}" for c in cols))


def test_parsers_on_dirty_text(spark):
    rows = [
        (1, "A", "game", "1", "1,000+", "1,000+", "Free", "$4.99", "", ""),
        (2, "B", "game", "5", "3.0M", "3.0M", "Paid", "Everyone", "", ""),
        (3, "C", "game", "19", "-5", "-5", "Free", "$1,000", "", ""),
        (4, "D", "game", "NaN", "Free", "Free", "Free", "", "", ""),
        (5, "E", "game", " 4.1 ", "0", "0", "Free", None, "", ""),
        (6, "F", "game", "inf", "99999999999999999999999", "007", "Free", " $ 2.5 ", "", ""),
    ]
    lines = _lines(spark, rows)
    counts = {r.seq: (r.reviews, r.installs) for r in apps.parse_counts(lines).collect()}
    assert counts == {1: (1000, 1000), 2: (30, 30), 3: (5, 5), 4: (None, None), 5: (0, 0), 6: (None, 7)}
    prices = {r.seq: r.price for r in apps.parse_prices(lines).collect()}
    assert prices == {1: 4.99, 2: 0.0, 3: 0.0, 4: 0.0, 5: 0.0, 6: 2.5}
    ratings = {r.seq: r.rating for r in apps.parse_ratings(lines).collect()}
    assert ratings == {1: 1.0, 2: 5.0, 3: None, 4: None, 5: 4.1, 6: None}


def test_strip_handles_tabs_and_unicode_spaces(spark):
    # Made-up catalog lines with padding of several kinds.
    rows = [(1, "\t App One 　", " tools\t", "", "", "1", "", "", "", ""),
            (2, " \t ", "x", "", "", "1", "", "", "", ""),
            (3, "App One", "x", "", "", "2", "", "", "", "")]
    out = {r.seq: (r.app, r.category) for r in apps.normalize(_lines(spark, rows)).collect()}
    assert out == {1: ("App One", "TOOLS"), 3: ("App One", "X")}


def test_two_dedups_pick_different_lines(spark):
    rows = [(1, "App", "GAME", "4.0", "1", "10", "Free", "0", "", ""),
            (2, "App", "GAME", "4.0", "1", "99", "Free", "0", "", ""),
            (3, "NoInst", "GAME", "4.0", "1", "Free", "Free", "0", "", ""),
            (4, "Zero", "GAME", "4.0", "1", "0", "Paid", "", "", "")]
    lines = _lines(spark, rows)
    raw = {r.app: r.installs for r in apps.raw_app_rows(lines).collect()}
    assert raw == {"App": 10, "NoInst": None, "Zero": 0}
    top = {r.app: r.installs for r in apps.catalog_max_installs(lines).collect()}
    assert top == {"App": 99, "Zero": 0}
    staged = {r.app: r for r in apps.staged_app_rows(apps.raw_app_rows(lines)).collect()}
    assert set(staged) == {"App", "Zero"}
    assert staged["Zero"].installs is None and staged["Zero"].is_free == 1 and staged["Zero"].price == 0.0
    rejects = {r.seq: r.reason for r in apps.catalog_rejects(lines).collect()}
    assert rejects == {2: "repeat", 3: "no_installs"}


def test_three_identical_rows_stage_once(spark):
    rows = [(i, "TestApp", "GAME", "4.5", "1000", "50,000+", "Free", "0", "", "") for i in range(3)]
    staged = apps.staged_app_rows(apps.raw_app_rows(_lines(spark, rows))).collect()
    assert len(staged) == 1 and staged[0].installs == 50000


def test_paid_with_null_price_is_not_free(spark):
    raw = spark.createDataFrame([("P", 1, "GAME", 4.0, 5, 10, "Paid", None, "", "")],
                                "app string, seq long, category string, rating double, reviews long, "
                                "installs long, type string, price double, content_rating string, genres string")
    r = apps.clean(raw).collect()[0]
    assert r.is_free == 0 and r.price == 0.0


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_distinct_within_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.category: r.approx_apps for r in cplans.approx_distinct_apps(spark, d).collect()}
    exact = duck(d, apps.NAMED_LINES_CTE + "SELECT upper(" + apps._s("category") + ") AS category, "
                 "count(DISTINCT sapp) AS n FROM named WHERE sapp <> '' GROUP BY 1")
    exp = dict(zip(exact.category, exact.n))
    assert set(got) == set(exp)
    for c, n in exp.items():
        assert (got[c] == n) if n < 100 else abs(got[c] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_install_quantiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.category: r for r in cplans.approx_install_quantiles(spark, d).collect()}
    staged = cplans.staged_apps(spark, d).toPandas()
    staged = staged[staged.category.notna() & staged.installs.notna()]
    for cat, grp in staged.groupby("category"):
        vals = sorted(int(v) for v in grp.installs)
        n = len(vals)
        r = got[cat]
        assert r.apps == n
        for q, v in ((0.5, r.p50_installs), (0.9, r.p90_installs)):
            want = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= want <= hi + tol, (cat, q, v, want, lo, hi)
