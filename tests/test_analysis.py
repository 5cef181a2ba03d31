"""Analysis jobs recomputed in plain Python from the rows of the jobs they build on."""

import math
from collections import Counter, defaultdict

import pytest

import replies_by_hand as ref
from conftest import data_dir
from hosplink import jobs
from hosplink.sources.tables import read_table

D = "sf0.1"


@pytest.fixture(scope="module")
def base(spark):
    d = data_dir(D)
    return {
        "d": d,
        "segments": {r.ykiho: r for r in jobs.rfm_segments(spark, d).collect()},
        "facilities": {r.ykiho: r for r in jobs.registry_upsert(spark, d).collect()},
        "flags": {r.ykiho: r for r in jobs.dialysis_flags(spark, d).collect()},
        "clients": read_table(spark, d, "client_list").collect(),
        "profile": {r.ykiho: r for r in jobs.facility_profile(spark, d).collect()},
    }


def test_facility_table_from_listings(spark, base):
    rows = [r.asDict() for r in read_table(spark, base["d"], "registry_responses").collect()]
    pages = ref.latest(rows, lambda r: (r["region_code"], r["page_no"]))
    listings = defaultdict(list)
    for (region, page, no, ykiho, name, district, addr, cls) in ref.registry_extract(rows):
        if ykiho:
            listings[ykiho].append((pages[(region, page)]["fetched_at"], region, page, no, name, district, addr, cls))
    expected = {}
    for y, ls in listings.items():
        best = max(ls, key=lambda x: x[:4])
        expected[y] = (best[4], best[5], best[6], best[7], len(ls), min(x[0] for x in ls), max(x[0] for x in ls))
    got = {y: tuple(r)[1:] for y, r in base["facilities"].items()}
    assert got == expected


def test_profile_rows(base):
    grades = defaultdict(list)
    for c in base["clients"]:
        if c.ykiho is not None and c.old_grade is not None:
            grades[c.ykiho].append(c.old_grade)
    assert set(base["profile"]) == set(base["segments"])
    for y, p in base["profile"].items():
        s = base["segments"][y]
        assert (p.Recency, p.Frequency, p.RFM_Score, p.Segment) == (s.Recency, s.Frequency, s.RFM_Score, s.Segment)
        assert p.Monetary == float(s.Monetary)
        f = base["facilities"].get(y)
        assert (p.clCdNm, p.sgguCdNm) == ((f.clCdNm, f.sgguCdNm) if f else (None, None))
        fl = base["flags"].get(y)
        assert (p.total_equip_count, p.has_dialysis_machine) == ((fl.total_equip_count, fl.has_dialysis_machine) if fl else (None, None))
        assert p.old_grade == (min(grades[y]) if grades[y] else None)


def _chi(pairs):
    obs = Counter(pairs)
    rows = sorted({a for a, _ in pairs})
    cols = sorted({b for _, b in pairs})
    n = len(pairs)
    rt = Counter(a for a, _ in pairs)
    ct = Counter(b for _, b in pairs)
    dof = (len(rows) - 1) * (len(cols) - 1)
    stat = 0.0
    for a in rows:
        for b in cols:
            e = rt[a] * ct[b] / n
            d = abs(obs[(a, b)] - e)
            if dof == 1:
                d = max(0.0, d - 0.5)
            stat += d * d / e
    return n, (stat if dof else 0.0), dof


def test_grade_tests(spark, base):
    d = base["d"]
    pairs = [(p.old_grade, p.Segment) for p in base["profile"].values() if p.old_grade and p.Segment]
    n, stat, dof = _chi(pairs)
    r = jobs.chi_square(spark, d).first()
    assert (r.n, r.dof) == (n, dof) and r.statistic == pytest.approx(stat, rel=1e-9)
    cells = jobs.chi_square_expected(spark, d).collect()
    assert sum(c.contribution for c in cells) == pytest.approx(stat, rel=1e-9)
    assert sum(c.observed for c in cells) == n
    assert len(cells) == len({a for a, _ in pairs}) * len({b for _, b in pairs})
    y = jobs.chi_square_yates(spark, d).first()
    n2, stat2, dof2 = _chi([(s == "VIP (최우수)", g == "A") for g, s in pairs])
    assert (y.n, y.dof) == (n2, dof2) and y.statistic == pytest.approx(stat2, rel=1e-9)

    groups = defaultdict(list)
    for p in base["profile"].values():
        if p.old_grade is not None and p.Monetary is not None:
            groups[p.old_grade].append(p.Monetary)
    allv = [v for vs in groups.values() for v in vs]
    m = sum(allv) / len(allv)
    ssb = sum(len(vs) * (sum(vs) / len(vs) - m) ** 2 for vs in groups.values())
    ssw = sum((v - sum(vs) / len(vs)) ** 2 for vs in groups.values() for v in vs)
    k, nn = len(groups), len(allv)
    a = jobs.anova(spark, d).first()
    assert (a.groups, a.n) == (k, nn)
    assert a.f_stat == pytest.approx((ssb / (k - 1)) / (ssw / (nn - k)), rel=1e-9)

    xs = [(p.Frequency, p.Monetary) for p in base["profile"].values()]
    mx = sum(x for x, _ in xs) / len(xs)
    my = sum(y for _, y in xs) / len(xs)
    sxy = sum((x - mx) * (y - my) for x, y in xs)
    sxx = sum((x - mx) ** 2 for x, _ in xs)
    syy = sum((y - my) ** 2 for _, y in xs)
    p = jobs.pearson(spark, d).first()
    assert p.n == len(xs) and p.r == pytest.approx(sxy / math.sqrt(sxx * syy), rel=1e-9)
    f = jobs.linear_fit(spark, d).first()
    assert f.slope == pytest.approx(sxy / sxx, rel=1e-9) and f.intercept == pytest.approx(my - sxy / sxx * mx, rel=1e-6)

    drivers = {r.test_id: r for r in jobs.grade_drivers(spark, d).collect()}
    assert [drivers[i].test for i in range(1, 7)] == ["chi_square", "chi_square", "anova", "anova", "pearson", "pearson"]
    pairs1 = [(p.Segment, p.clCdNm) for p in base["profile"].values() if p.Segment and p.clCdNm]
    n1, s1, _ = _chi(pairs1)
    assert drivers[1].n == n1 and drivers[1].statistic == pytest.approx(s1, rel=1e-9)


def test_box_summary_quartiles(spark, base):
    groups = defaultdict(list)
    for p in base["profile"].values():
        if p.old_grade is not None:
            groups[p.old_grade].append(p.Monetary)

    def q(vs, p):
        pos = p * (len(vs) - 1)
        i = int(pos)
        return vs[i] + (pos - i) * (vs[min(i + 1, len(vs) - 1)] - vs[i])

    for r in jobs.box_summary(spark, base["d"]).collect():
        vs = sorted(groups[r.old_grade])
        q1, q2, q3 = q(vs, 0.25), q(vs, 0.5), q(vs, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.n == len(vs)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, q2, q3), rel=1e-12)
        assert r.lower_whisker == min(v for v in vs if v >= lo) and r.upper_whisker == max(v for v in vs if v <= hi)
        assert r.outliers == sum(1 for v in vs if v < lo or v > hi)


def test_mix_targets_enrichment_prospects(spark, base):
    d = base["d"]
    seg, fac = base["segments"], base["facilities"]
    classes = Counter((fac[y].clCdNm if y in fac else None) for y in seg)
    pairs = Counter(((fac[y].clCdNm if y in fac else None), s.Segment) for y, s in seg.items())
    got = {(r.clCdNm, r.Segment): (r.customers, r.share) for r in jobs.segment_class_mix(spark, d).collect()}
    assert got == {k: (v, pytest.approx(v / classes[k[0]])) for k, v in pairs.items()}

    targets = {r.ykiho for r in jobs.dialysis_targets(spark, d).collect()}
    assert targets == {
        y for y, s in seg.items()
        if s.Segment in ("Potential (잠재)", "Risk (이탈위험)") and y in base["flags"] and base["flags"][y].has_dialysis_machine == "Y"
    }

    enriched = {r.client_code: r for r in jobs.client_registry_enrichment(spark, d).collect()}
    assert len(enriched) == len(base["clients"])
    for c in base["clients"]:
        e = enriched[c.client_code]
        assert e.in_registry == (c.ykiho in fac)

    sales_ids = {r.ykiho for r in read_table(spark, d, "sales_transactions").select("ykiho").distinct().collect()}
    client_ids = {c.ykiho for c in base["clients"]}
    prospects = {r.ykiho for r in jobs.prospect_facilities(spark, d).collect()}
    assert prospects == {y for y in fac if y not in sales_ids and y not in client_ids}


def test_regrade_and_blend(spark, base):
    rows = {r.client_code: r for r in jobs.blended_grade(spark, base["d"]).collect()}
    assert len(rows) == len(base["clients"])
    for r in rows.values():
        if r.old_grade is None and r.Segment is None:
            assert r.final_grade is None
        else:
            assert r.final_grade in ("A", "B", "C", "D")


def test_match_accuracy_and_confirmed_scores(spark, base):
    d = base["d"]
    links = {r.client_code: r.ykiho for r in jobs.link_clients(spark, d).collect()}
    confirmed = {c.client_code: c.ykiho for c in base["clients"] if c.ykiho is not None and c.client_code in links}
    reg_ids = {r.ykiho for r in jobs.registry_extract(spark, d).collect() if r.yadmNm is not None}
    r = jobs.match_accuracy(spark, d).first()
    agree = sum(1 for c, y in confirmed.items() if links[c] == y)
    assert (r.clients, r.agree, r.confirmed_in_registry) == (len(confirmed), agree, sum(1 for y in confirmed.values() if y in reg_ids))
    scores = jobs.confirmed_link_scores(spark, d).collect()
    expected = {c.client_code for c in base["clients"] if c.client_name is not None and c.ykiho in base["facilities"]}
    assert {s.client_code for s in scores} == expected
    assert all(s.score is None or 0 <= s.score <= 100 for s in scores)


def test_forecast_on_held_out_facilities(spark, base):
    """Held-out check: forecast a quarter of the graded facilities from the other three."""
    from pyspark.sql import functions as F

    from hosplink.plans import analysis

    d = base["d"]
    profile = jobs.facility_profile(spark, d)
    flags, departments = jobs._detail_parts(spark, d)
    traits = analysis.facility_traits(jobs.registry_upsert(spark, d), flags, departments)
    held = profile.where(F.pmod(F.xxhash64("ykiho"), F.lit(4)) == 0).select("ykiho", "Monetary")
    train = profile.join(held.select("ykiho"), "ykiho", "left_anti")
    graded_traits = traits.join(profile.select("ykiho"), "ykiho", "left_semi")
    rows = analysis.new_client_sales_forecast(graded_traits, train).join(held, "ykiho").collect()
    assert len(rows) == held.count() and all(r.forecast_monetary is not None for r in rows)
    overall = train.agg(F.median("Monetary")).first()[0]
    peer_error = sum(abs(r.forecast_monetary - r.Monetary) for r in rows) / len(rows)
    overall_error = sum(abs(overall - r.Monetary) for r in rows) / len(rows)
    assert peer_error <= 1.1 * overall_error


def test_blended_grade_rule(spark):
    from hosplink.plans import analysis

    rows = [
        ("c1", "A", "VIP (최우수)"),
        ("c2", "D", "VIP (최우수)"),
        ("c3", "B", "Risk (이탈위험)"),
        ("c4", None, "Loyal (우수)"),
        ("c5", "C", None),
        ("c6", None, None),
    ]
    df = spark.createDataFrame(
        [(c, "n", None, g, s, None) for c, g, s in rows],
        "client_code string, client_name string, ykiho string, old_grade string, Segment string, RFM_Score int",
    )
    got = {r.client_code: r.final_grade for r in analysis.blended_grade(df).collect()}
    # Ranks 1..4; half and half, with a tie of x.5 rounded toward the better grade.
    assert got == {"c1": "A", "c2": "B", "c3": "C", "c4": "B", "c5": "C", "c6": None}
