"""Reply validation and extraction, on built rows and against a brute force over whole tables."""

from datetime import datetime, timedelta

import pytest

import replies_by_hand as ref
from conftest import data_dir
from hosplink import jobs
from hosplink.plans import details, registry
from hosplink.sources.replies import with_reply_checks
from hosplink.sources.tables import read_table, schema_of

HEAD = '<?xml version="1.0" encoding="UTF-8"?><response><header><resultCode>00</resultCode></header><body><items>'
TAIL = "</items></body></response>"


def page(*items):
    return HEAD + "".join(f"<item>{i}</item>" for i in items) + TAIL


T0 = datetime(2025, 5, 1)


def test_reasons_of_bad_replies(spark):
    # Replies made up for the test; several are deliberately broken or cut off.
    rows = [
        (1, 200, page("<a>1</a>")),
        (2, None, None),
        (3, 500, "<html><body>502</body></html>"),
        (4, 200, HEAD + "<item><a>1</a>"),
        (5, 200, "<html><head/></html>"),
        (6, 200, "<errorResponse><header><resultCode>22</resultCode></header></errorResponse>"),
        (7, 200, "<response><header><resultCode>03</resultCode></header></response>"),
        (8, 200, page()),
        (9, 200, page("<a>1</a>") + "<junk/>"),
        (10, 200, "oops"),
        (11, 200, "<response><body><items/></body></response>"),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, status int, body string")
    got = {r.response_id: r.reason for r in with_reply_checks(df).collect()}
    assert got == {
        1: None, 2: "no_reply", 3: "http_error", 4: "unparsable", 5: "bad_root", 6: "bad_root",
        7: "api_error", 8: None, 9: "unparsable", 10: "unparsable", 11: "api_error",
    }
    for r in rows:
        assert got[r[0]] == ref.reason(r[1], r[2])


def test_fixed_fields_keep_empty_and_missing_apart(spark):
    body = page("<ykiho>01</ykiho><yadmNm/><addr> x &amp; y </addr>", "<yadmNm>b</yadmNm>")
    rows = [(1, "R1", 1, 200, body, T0), (2, "R1", 2, 200, page(), T0)]
    df = spark.createDataFrame(rows, schema_of("registry_responses"))
    got = sorted(tuple(r) for r in registry.registry_extract(df).collect())
    assert got == [("R1", 1, 1, "01", "", None, "x & y", None), ("R1", 1, 2, None, "b", None, None, None)]


def test_page_run_stops_at_first_bad_page(spark):
    rows = [
        (1, "R", 1, 200, page("<ykiho>a</ykiho>"), T0),
        (2, "R", 2, 500, None, T0),
        # The retry of page 2 arrived later and counts.
        (3, "R", 2, 200, page("<ykiho>b</ykiho>"), T0 + timedelta(hours=1)),
        (4, "R", 3, 200, page(), T0),
        (5, "R", 4, 200, page("<ykiho>d</ykiho>"), T0),
        (6, "S", 2, 200, page("<ykiho>s</ykiho>"), T0),
        (7, "T", 1, 200, page("<ykiho>t</ykiho>"), T0 + timedelta(hours=2)),
        # A later failed retry replaces a good page.
        (8, "T", 1, None, None, T0 + timedelta(hours=3)),
    ]
    df = spark.createDataFrame(rows, schema_of("registry_responses"))
    got = sorted((r.region_code, r.page_no, r.ykiho) for r in registry.registry_extract(df).collect())
    assert got == [("R", 1, "a"), ("R", 2, "b")]
    prefix = {r.region_code: tuple(r)[1:] for r in registry.registry_page_prefix(df).collect()}
    assert prefix == {"R": (4, 1, 3, 2, 2), "S": (1, 0, 1, 0, 0), "T": (1, 1, 1, 0, 0)}


def test_detail_records_use_only_latest_reply(spark):
    rows = [
        (1, "equip_info", "F1", 200, page("<oftCd>A</oftCd><oftCnt>2</oftCnt><oftCnt>3</oftCnt><ykiho>wrong</ykiho>"), T0),
        (2, "equip_info", "F2", 200, page("<oftCd>B</oftCd>"), T0),
        (3, "equip_info", "F2", 200, HEAD, T0 + timedelta(days=1)),
        (4, "equip_info", "F3", 200, page("<oftCd>C</oftCd>"), T0),
        (5, "equip_info", "F3", 200, page("<oftCd>D</oftCd>"), T0 + timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, schema_of("detail_responses"))
    got = sorted(tuple(r) for r in details.detail_records(df).collect())
    assert got == [
        ("equip_info", "F1", 1, "oftCd", "A"),
        ("equip_info", "F1", 1, "oftCnt", "3"),
        ("equip_info", "F3", 1, "oftCd", "D"),
    ]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables_against_brute_force(spark, name):
    d = data_dir(name)
    det = [r.asDict() for r in read_table(spark, d, "detail_responses").collect()]
    assert {tuple(r) for r in jobs.detail_records(spark, d).collect()} == ref.detail_records(det)
    reg = [r.asDict() for r in read_table(spark, d, "registry_responses").collect()]
    assert {tuple(r) for r in jobs.registry_extract(spark, d).collect()} == ref.registry_extract(reg)
    quarantined = {(r.source, r.response_id): r.reason for r in jobs.response_quarantine(spark, d).collect()}
    expected = {}
    for table in ["registry_responses", "detail_responses", "device_responses"]:
        for r in read_table(spark, d, table).collect():
            reason = ref.reason(r.status, r.body)
            if reason:
                expected[(table, r.response_id)] = reason
    assert quarantined == expected


def test_request_plan_and_summary(spark):
    d = data_dir("sf0.01")
    plan = jobs.detail_request_plan(spark, d).collect()
    ids = {r.ykiho for r in jobs.registry_extract(spark, d).collect() if r.ykiho}
    assert {(r.ykiho, r.topic) for r in plan} == {(i, t) for i in ids for t in details.TOPICS}
    summary = {r.topic: r for r in jobs.detail_topic_summary(spark, d).collect()}
    assert set(summary) == set(details.TOPICS)
    for t, r in summary.items():
        assert r.planned == r.done + r.failed + r.missing == len(ids)


def test_facility_table_takes_latest_listing(spark):
    rows = [
        (1, "R", 1, 200, page("<ykiho>a</ykiho><yadmNm>old</yadmNm>"), T0),
        (2, "S", 1, 200, page("<ykiho>a</ykiho><yadmNm>new</yadmNm>", "<ykiho></ykiho><yadmNm>x</yadmNm>"), T0 + timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, schema_of("registry_responses"))
    got = [tuple(r)[:2] + tuple(r)[5:6] for r in registry.facility_table(df).collect()]
    assert got == [("a", "new", 2)]
    again = registry.facility_table(registry.merge_page_replies(df, df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, registry.facility_table(df).collect()))


def test_generic_item_records(spark):
    rows = [(1, 200, page("<a>1</a><b/>", "<b>x</b>")), (2, 500, page("<a>9</a>"))]
    df = spark.createDataFrame(rows, "response_id bigint, status int, body string")
    from hosplink.sources.replies import xml_records

    fixed = sorted(tuple(r) for r in xml_records(with_reply_checks(df), ("a", "b"), ("response_id",)).collect())
    assert fixed == [(1, 1, "1", ""), (1, 2, None, "x")]
    tags = sorted(tuple(r) for r in xml_records(with_reply_checks(df), None, ("response_id",)).collect())
    assert tags == [(1, 1, "a", "1"), (1, 1, "b", ""), (1, 2, "b", "x")]


def test_registry_change_log(spark):
    # Registry pages made up for the test: facility "a" is renamed and moves district.
    rows = [
        (1, "R", 1, 200, page("<ykiho>a</ykiho><yadmNm>old</yadmNm><sgguCdNm>x</sgguCdNm>", "<ykiho>b</ykiho><yadmNm>b</yadmNm>"), T0),
        (2, "S", 1, 200, page("<ykiho>a</ykiho><yadmNm>new</yadmNm><sgguCdNm>x</sgguCdNm>"), T0 + timedelta(days=1)),
        (3, "T", 1, 200, page("<ykiho>a</ykiho><yadmNm>new</yadmNm>"), T0 + timedelta(days=2)),
        (4, "T", 1, 200, page("<ykiho>a</ykiho><yadmNm>newer</yadmNm>"), T0 + timedelta(days=3)),  # the page again
    ]
    df = spark.createDataFrame(rows, schema_of("registry_responses"))
    listings = registry.every_listing(df)
    got = sorted((r.ykiho, r.region_code, r.field, r.old_value, r.new_value) for r in registry.registry_change_log(listings).collect())
    assert got == [("a", "S", "yadmNm", "old", "new"), ("a", "T", "sgguCdNm", "x", None), ("a", "T", "yadmNm", "new", "newer")]


def test_well_formed_bodies_of_unusual_form(spark):
    # Bodies made up for the test.
    good = "<response><header><resultCode>00</resultCode></header><body><items><item><a>1</a></item></items></body></response>"
    bodies = {
        "plain": (good, None), "declared": ('<?xml version="1.0" encoding="UTF-8"?>\n' + good, None),
        "doctype": ("<!DOCTYPE response>" + good, None), "instruction": ("<?show now?>" + good + "<!-- end -->", None),
        "mark": ("\ufeff" + good, None), "text item": (good.replace("<a>1</a>", "only text"), None),
        "two roots": (good + good, "unparsable"), "cut": (good[:-4], "unparsable"), "other root": ("<a/>", "bad_root"),
    }
    df = spark.createDataFrame([(k, 200, v[0]) for k, v in bodies.items()], "name string, status int, body string")
    got = {r["name"]: r for r in with_reply_checks(df).collect()}
    assert {k: r.reason for k, r in got.items()} == {k: v[1] for k, v in bodies.items()}
    assert all(got[k]["items"] == [{"a": "1"}] for k in ("plain", "declared", "doctype", "instruction", "mark"))


def test_text_beside_tags_costs_no_items(spark):
    # Made-up replies whose items hold text where tags belong.
    odd = [
        page("<a>1 &amp; 2</a><b/>", "no data"),
        page("no data", "<a>1</a>"),
        page("note<a>1</a> and <b>2</b> more", "<![CDATA[<none>]]>", "<a><![CDATA[<x>]]></a>"),
        page("plain & broken", "<a>1</a>"),
        page("only text"),
    ]
    rows = [(i, "equip_info", f"F{i}", 200, body, T0) for i, body in enumerate(odd)]
    df = spark.createDataFrame(rows, schema_of("detail_responses"))
    expected = ref.detail_records([r.asDict() for r in df.collect()])
    assert len(expected) == 6
    assert {tuple(r) for r in details.detail_records(df).collect()} == expected
    # Such a page does not end its region's run.
    pages = [page("<ykiho>a</ykiho>"), page("<ykiho>b</ykiho>", "no data"), page("<ykiho>c</ykiho>"), page()]
    rows = [(i, "R", i, 200, body, T0) for i, body in enumerate(pages, start=1)]
    df = spark.createDataFrame(rows, schema_of("registry_responses"))
    found = registry.registry_extract(df).orderBy("page_no", "item_no").collect()
    assert [(r.page_no, r.item_no, r.ykiho) for r in found] == [(1, 1, "a"), (2, 1, "b"), (2, 2, None), (3, 1, "c")]
