import pytest

from conftest import data_dir
from hosplink import jobs


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_one_row_for_each_facility(spark, name):
    folder = data_dir(name)
    items = {}
    for r in jobs.detail_records(spark, folder).collect():
        items.setdefault((r.topic, r.ykiho), {}).setdefault(r.item_no, {})[r.tag] = r.value
    got = {r.ykiho: r for r in jobs.facility_feature_summary(spark, folder).collect()}
    assert set(got) == {y for topic, y in items if topic == "dgsbjt_info"}
    assert len(got) == jobs.facility_feature_summary(spark, folder).count()
    codes = {}
    for c in spark.read.parquet(f"{folder}/client_list.parquet").collect():
        if c.ykiho is not None and c.client_code is not None:
            codes[c.ykiho] = min(c.client_code, codes.get(c.ykiho, c.client_code))
    flags = {r.ykiho: r for r in jobs.dialysis_flags(spark, folder).collect()}
    specialists = {r.ykiho: r for r in jobs.specialist_counts(spark, folder).collect()}
    number = lambda text: int(float(text)) if text and text.strip() not in ("", "-") else None
    for y, r in got.items():
        departments = items["dgsbjt_info", y]
        names = [i["yadmNm"] for _, i in sorted(departments.items()) if i.get("yadmNm")]
        assert r.hospital_name == (names[0] if names else None)
        assert r.client_code == codes.get(y)
        beds = items.get(("facility_info", y))
        first = beds[min(beds)] if beds else {}
        assert (r.vip_beds, r.operating_rooms) == (number(first.get("premBedCnt")), number(first.get("opRoomCnt")))
        f, s = flags.get(y), specialists.get(y)
        assert (r.total_equip_count, r.has_dialysis_machine) == ((f.total_equip_count, f.has_dialysis_machine) if f else (None, None))
        assert r.cnt_urology == (s.cnt_urology if s else None)
        entries = r.doctors_by_subject.split(", ") if r.doctors_by_subject else []
        assert len(entries) <= len(departments)
