from pyspark.sql import functions as F

from hosplink.operators.rollup import distinct_list, labelled_list
from hosplink.functions.text import int_from_text, labelled_entry
from hosplink.plans import marts
from hosplink.sources.tables import schema_of
from test_replies import T0, page


def test_labelled_list_orders_by_code_nulls_first(spark):
    df = spark.createDataFrame(
        [("g", "b", "1", "2"), ("g", "a", "3", "1"), ("g", "z", None, "3"), ("g", "n", "1", None), ("h", None, "1", "1")],
        "g string, name string, value string, code string",
    )
    got = dict(
        (r.g, r.v)
        for r in df.groupBy("g").agg(labelled_list(labelled_entry("name", "value"), F.col("code")).alias("v")).collect()
    )
    assert got == {"g": "n(1), a(3), b(1)", "h": None}


def test_distinct_list(spark):
    df = spark.createDataFrame([("g", "b"), ("g", "a"), ("g", "b"), ("g", None), ("h", None)], "g string, v string")
    got = dict((r.g, r.v) for r in df.groupBy("g").agg(distinct_list(F.col("v")).alias("v")).collect())
    assert got == {"g": "a, b", "h": None}


def test_int_from_text(spark):
    df = spark.createDataFrame([(" 3 ",), ("",), ("-",), ("3.0",), ("-4",), (None,), ("99999999999999999999",)], "t string")
    assert [r[0] for r in df.select(int_from_text("t")).collect()] == [3, None, None, None, -4, None, None]


def _replies(spark, rows):
    return spark.createDataFrame(
        [(i, topic, y, 200, page(*items), T0) for i, (topic, y, items) in enumerate(rows)], schema_of("detail_responses")
    )


def test_facility_mart_multiplies_rows_as_written(spark):
    responses = _replies(
        spark,
        [
            ("dgsbjt_info", "F", ["<yadmNm>A</yadmNm><dgsbjtCd>01</dgsbjtCd><dgsbjtCdNm>내과</dgsbjtCdNm><ddt>2</ddt>",
                                  "<yadmNm>B</yadmNm><dgsbjtCd>02</dgsbjtCd><dgsbjtCdNm>외과</dgsbjtCdNm><ddt>1</ddt>"]),
            ("facility_info", "F", ["<premBedCnt>3</premBedCnt><opRoomCnt>-</opRoomCnt>"]),
            ("equip_info", "F", ["<oftCd>X</oftCd><oftCdNm>초음파</oftCdNm><oftCnt>1</oftCnt>"]),
            ("dgsbjt_info", "G", ["<yadmNm>G</yadmNm><dgsbjtCd>01</dgsbjtCd><dgsbjtCdNm>내과</dgsbjtCdNm><ddt>5</ddt>"]),
            ("sdr_info", "G", ["<dgsbjtCdNm>내과</dgsbjtCdNm><mdeptSdrCnt>2</mdeptSdrCnt>",
                               "<dgsbjtCdNm>피부과</dgsbjtCdNm><mdeptSdrCnt>x</mdeptSdrCnt>"]),
            ("sdr_info", "H", ["<dgsbjtCdNm>피부과</dgsbjtCdNm><mdeptSdrCnt>1</mdeptSdrCnt>"]),
        ],
    )
    clients = spark.createDataFrame(
        [("c1", "n", None, "F", "A", T0), ("c2", "n", None, "F", "B", T0)], schema_of("client_list")
    )
    rows = marts.facility_features(responses, clients).collect()
    f_rows = [r for r in rows if r.ykiho == "F"]
    assert len(f_rows) == 2 * 2 * 2 * 1
    assert {r.has_dialysis_machine for r in f_rows} == {"N"}
    assert {(r.vip_beds, r.operating_rooms) for r in f_rows} == {(3, None)}
    g = [r for r in rows if r.ykiho == "G"]
    assert len(g) == 1 and g[0].has_dialysis_machine is None and g[0].total_equip_count is None
    assert (g[0].cnt_family_med, g[0].cnt_internal_med, g[0].cnt_urology) == (0, 2, 0)
    assert not [r for r in rows if r.ykiho == "H"]
    counts = {r.ykiho: tuple(r)[1:] for r in marts.specialist_counts(marts.specialist_items(responses)).collect()}
    assert counts == {"G": (0, 2, 0), "H": (0, 0, 0)}


def test_equipment_master_filter_as_written_and_intended(spark):
    equipment = spark.createDataFrame(
        [
            ("E1", "Legacy_Model_A", "p1", "S1", None, None),
            ("E2", None, "p2", "S1", None, None),
            ("E3", None, "p3", "S2", None, None),
            ("E4", None, "p4", "S3", None, None),
            ("E5", "M5", "p5", "S9", None, None),
        ],
        schema_of("equipment_catalog"),
    )
    mapping = spark.createDataFrame(
        [("S1", "E1", "m", "Urinalysis"), ("S1", "E1", "m", "Urinalysis"), ("S2", "E3", "m", None), ("S3", "E4", "m", "Chemistry")],
        schema_of("sku_equipment_map"),
    )
    written = {r.equip_sku for r in marts.equipment_master(equipment, mapping).collect()}
    intended = {r.equip_sku for r in marts.equipment_master(equipment, mapping, exclude_legacy=True).collect()}
    assert written == {"E1", "E4"}
    assert intended == {"E2", "E3", "E4"}
