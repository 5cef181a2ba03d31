import random

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import data_dir
from hosplink import jobs
from hosplink.functions.text import token_sort_key
from hosplink.operators.similarity import close_pairs, lcs_length, token_sort_score, top_matches
from hosplink.plans import linkage
from hosplink.sources.tables import read_table


def dp_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab가나 다", max_size=70), st.text(alphabet="ab가나 다", max_size=70))
def test_bit_parallel_lcs_equals_dynamic_programming(a, b):
    assert lcs_length(a, b) == dp_lcs(a, b)


def test_scores_of_known_pairs():
    def score(a, b):
        return round(token_sort_score(" ".join(sorted(a.split())), " ".join(sorted(b.split()))), 4)

    assert score("행복내과", "행복내과의원") == 80
    assert score("메디A병원", "메디B병원") == 80
    assert score("small ring", "ring small") == 100
    assert score("Seoul Clinic", "seoul clinic") == 83.3333
    assert score("ab", "ba") == 50
    assert score("연세K내과", "메디A병원") == 0
    assert token_sort_score("", "") == 100


def test_normal_form_splits_on_ideographic_space(spark):
    df = spark.createDataFrame([("나 가　다  ",)], "n string")
    assert df.select(token_sort_key("n")).first()[0] == "가 나 다"


def brute_top(left, right, k):
    out = {}
    for lid, ln in left:
        scored = sorted(((-token_sort_score(ln, rn), order, rid) for rid, rn, order in right))
        out[lid] = [(rid, -s) for s, _, rid in scored[:k]]
    return out


def test_top_matches_equal_brute_force_with_ties(spark):
    rnd = random.Random(7)
    alphabet = "가나다라 ab"
    names = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(60)]
    left = [(f"L{i}", rnd.choice(names)) for i in range(40)]
    right = [(f"R{i}", rnd.choice(names), i) for i in range(50)]
    ldf = spark.createDataFrame(left, "left_id string, left_norm string")
    rdf = spark.createDataFrame(right, "right_id string, right_norm string, right_order bigint")
    for k in (1, 5):
        got = {}
        for r in top_matches(ldf, rdf, k=k).collect():
            got.setdefault(r.left_id, []).append((r.rank, r.right_id, r.score))
        expected = brute_top(left, right, k)
        assert {lid: [(rid, round(s, 9)) for _, rid, s in sorted(v)] for lid, v in got.items()} == {
            lid: [(rid, round(s, 9)) for rid, s in v] for lid, v in expected.items()
        }


def test_close_pairs_equal_brute_force(spark):
    rnd = random.Random(11)
    names = [sorted({"".join(rnd.choice("가나다라마 abca") for _ in range(rnd.randint(0, 12))) for _ in range(150)}) for _ in range(2)]
    ldf = spark.createDataFrame([(n,) for n in names[0]], "left_norm string")
    rdf = spark.createDataFrame([(n,) for n in names[1]], "right_norm string")
    for score in (50.0, 70.0, 80.0, 100.0):
        got = {(r.left_norm, r.right_norm) for r in close_pairs(ldf, rdf, score).collect()}
        expected = {(a, b) for a in names[0] for b in names[1] if token_sort_score(a, b) >= score and a + b}
        assert got == expected


def test_link_clients_equals_brute_force(spark):
    d = data_dir("sf0.01")
    reg = sorted(
        (r for r in jobs.registry_extract(spark, d).collect() if r.yadmNm is not None),
        key=lambda r: (r.region_code, r.page_no, r.item_no),
    )
    clients = [c for c in read_table(spark, d, "client_list").collect() if c.client_name is not None]

    def norm(s):
        import re

        return " ".join(sorted(t for t in re.split(r"\s+", s) if t))

    got = {r.client_code: (r.ykiho, round(r.score, 9)) for r in jobs.link_clients(spark, d).collect()}
    expected = {}
    for c in clients:
        best = max(reg, key=lambda r: (token_sort_score(norm(c.client_name), norm(r.yadmNm)), -reg.index(r)))
        expected[c.client_code] = (best.ykiho, round(token_sort_score(norm(c.client_name), norm(best.yadmNm)), 9))
    assert got == expected


def test_empty_registry_gives_no_links(spark):
    clients = spark.createDataFrame([("c1", "가나", None, None, None, None)], "client_code string, client_name string, address string, ykiho string, old_grade string, registered_at timestamp_ntz")
    registry = spark.createDataFrame([], "region_code string, page_no int, item_no int, ykiho string, yadmNm string, sgguCdNm string, addr string, clCdNm string")
    assert linkage.link_clients(clients, registry).count() == 0


def test_fuzzy_candidates_rank_within_district(spark):
    d = data_dir("sf0.01")
    got = jobs.fuzzy_candidates(spark, d).collect()
    by_client = {}
    for r in got:
        by_client.setdefault(r.client_code, []).append(r)
    for rows in by_client.values():
        ranks = sorted(r.rank for r in rows)
        assert ranks == list(range(1, len(rows) + 1)) and len(rows) <= 5
        scores = [r.score for r in sorted(rows, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)


def test_duplicate_groups_follow_links_transitively(spark):
    from hosplink.operators.components import member_components

    edges = spark.createDataFrame(
        [("a", "h1"), ("b", "h1"), ("b", "h2"), ("c", "h2"), ("d", "h3"), ("e", "h4"), ("f", "h4"), ("c", "h5"), ("g", "h5")],
        "member string, hub string",
    )
    got = {r.member: r.component for r in member_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "g": "a", "d": "d", "e": "e", "f": "e"}


def test_fuzzy_candidates_equal_brute_force(spark):
    import re

    d = data_dir("sf0.1")
    reg = sorted(
        (r for r in jobs.registry_extract(spark, d).collect() if r.yadmNm is not None and r.sgguCdNm is not None),
        key=lambda r: (r.region_code, r.page_no, r.item_no),
    )

    def norm(s):
        return " ".join(sorted(t for t in re.split(r"\s+", s) if t))

    expected = set()
    for c in read_table(spark, d, "client_list").collect():
        if c.client_name is None or c.address is None:
            continue
        tokens = [t for t in re.split(r"\s+", c.address) if t]
        if len(tokens) < 2:
            continue
        same = [(i, r) for i, r in enumerate(reg) if r.sgguCdNm == tokens[1]]
        ranked = sorted(same, key=lambda x: (-token_sort_score(norm(c.client_name), norm(x[1].yadmNm)), x[0]))
        for rank, (_, r) in enumerate(ranked[:5], start=1):
            expected.add((c.client_code, rank, r.ykiho, r.yadmNm, round(token_sort_score(norm(c.client_name), norm(r.yadmNm)), 9)))
    got = {(r.client_code, r.rank, r.ykiho, r.public_name, round(r.score, 9)) for r in jobs.fuzzy_candidates(spark, d).collect()}
    assert got == expected


def test_top_matches_exact_when_split_into_buckets_and_tiles(spark, monkeypatch):
    """The scale path: a hot block split over many buckets and tiles gives the same answer."""
    from hosplink.operators import similarity

    monkeypatch.setattr(similarity, "CLIENTS_PER_BUCKET", 7)
    monkeypatch.setattr(similarity, "CANDIDATES_PER_TILE", 9)
    rnd = random.Random(3)
    alphabet = "가나다 ab"
    names = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 8))) for _ in range(30)]
    left = [(f"L{i}", rnd.choice(names)) for i in range(50)]
    right = [(f"R{i}", rnd.choice(names), 1000 - i) for i in range(45)]
    ldf = spark.createDataFrame(left, "left_id string, left_norm string")
    rdf = spark.createDataFrame(right, "right_id string, right_norm string, right_order bigint")
    for k in (1, 5):
        got = {}
        for r in top_matches(ldf, rdf, k=k).collect():
            got.setdefault(r.left_id, []).append((r.rank, r.right_id, round(r.score, 9)))
        expected = brute_top(left, right, k)
        assert {lid: [(rid, s) for _, rid, s in sorted(v)] for lid, v in got.items()} == {
            lid: [(rid, round(s, 9)) for rid, s in v] for lid, v in expected.items()
        }


def test_sales_hot_facility_keeps_results_whole(spark):
    from datetime import datetime
    from decimal import Decimal

    from hosplink.plans import rfm

    # Sales lines made up for the test: one facility holds a third of all lines.
    rows = []
    for i in range(3000):
        ykiho = "HOT" if i % 3 == 0 else f"F{i % 97}"
        rows.append((i, i, 1, "c", ykiho, datetime(2025, 1, 1 + i % 28), "s", "p", 1, Decimal("1.00"), Decimal("2.00"), datetime(2025, 2, 1)))
    rows += rows[:300]  # re-exported copies
    sales = spark.createDataFrame(rows, "line_id bigint, order_id bigint, line_no int, client_code string, ykiho string, sales_date timestamp_ntz, sku string, product_name string, quantity bigint, unit_price decimal(18,2), amount decimal(18,2), loaded_at timestamp_ntz")
    got = {r.ykiho: (r.Frequency, r.Monetary) for r in rfm.rfm_metrics(sales.repartition(16)).collect()}
    assert got["HOT"] == (1000, Decimal("2000.00"))
    assert sum(f for f, _ in got.values()) == 3000
