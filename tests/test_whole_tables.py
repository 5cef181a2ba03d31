"""Jobs over whole test tables against plain-Python statements of their definitions."""

import json
import re
from collections import Counter, defaultdict

import pytest

import replies_by_hand as ref
from conftest import data_dir
from hosplink import jobs
from hosplink.sources.tables import read_table


def _int(text):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text or "")
    return int(m.group(1)) if m else None


def _items_by_topic(spark, d):
    items = defaultdict(lambda: defaultdict(dict))
    for topic, ykiho, no, tag, value in ref.detail_records([r.asDict() for r in read_table(spark, d, "detail_responses").collect()]):
        items[topic][(ykiho, no)][tag] = value
    return items


def _entries(items, name, value, code):
    out = defaultdict(list)
    for (ykiho, _), it in items.items():
        out[ykiho].append(it)
    lists = {}
    for ykiho, its in out.items():
        entries = [
            (it.get(code) is not None, it.get(code) or "", f"{it[name]}({it[value]})")
            for it in its
            if it.get(name) is not None and it.get(value) is not None
        ]
        lists[ykiho] = ", ".join(e[2] for e in sorted(entries)) or None
    return lists


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rollups_flags_and_counts(spark, name):
    d = data_dir(name)
    items = _items_by_topic(spark, d)
    equip = _entries(items["equip_info"], "oftCdNm", "oftCnt", "oftCd")
    assert {r.ykiho: r.equipment_list for r in jobs.equipment_unit_lists(spark, d).collect()} == equip
    nursing = _entries(items["nursing_info"], "gradeNm", "grade", "typeCd")
    assert {r.ykiho: r.nursing_grade_info for r in jobs.nursing_grade_lists(spark, d).collect()} == nursing

    flags = {}
    for (ykiho, _), it in items["equip_info"].items():
        total, dial = flags.get(ykiho, (None, "N"))
        n = _int(it.get("oftCnt"))
        if n is not None:
            total = (total or 0) + n
        if "인공신장기" in (it.get("oftCdNm") or ""):
            dial = "Y"
        flags[ykiho] = (total, dial)
    assert {r.ykiho: (r.total_equip_count, r.has_dialysis_machine) for r in jobs.dialysis_flags(spark, d).collect()} == flags

    counts = {}
    depts = {"가정의학과": 0, "내과": 1, "비뇨의학과": 2}
    for (ykiho, _), it in items["sdr_info"].items():
        cur = counts.setdefault(ykiho, [None, None, None])
        n = _int(it.get("mdeptSdrCnt"))
        for dept, i in depts.items():
            term = n if it.get("dgsbjtCdNm") == dept else 0
            if term is not None:
                cur[i] = (cur[i] or 0) + term
    got = {r.ykiho: [r.cnt_family_med, r.cnt_internal_med, r.cnt_urology] for r in jobs.specialist_counts(spark, d).collect()}
    assert got == counts

    by_pair = defaultdict(list)
    for (ykiho, _), it in items["dgsbjt_info"].items():
        by_pair[(ykiho, it.get("yadmNm"))].append(it)
    expected = {}
    for key, its in by_pair.items():
        entries = sorted(
            (it.get("dgsbjtCd") is not None, it.get("dgsbjtCd") or "", f"{it['dgsbjtCdNm']}({it['ddt']})")
            for it in its if it.get("dgsbjtCdNm") is not None and it.get("ddt") is not None
        )
        expected[key] = ", ".join(e[2] for e in entries) or None
    got = {(r.ykiho, r.hospital_name): r.doctors_by_subject for r in jobs.department_doctor_lists(spark, d).collect()}
    assert got == expected

    # The mart multiplies rows: k names x k list rows x max(m, 1) clients x max(g, 1) facility items.
    clients = Counter(c.ykiho for c in read_table(spark, d, "client_list").collect() if c.ykiho is not None)
    facility_items = Counter(y for (y, _) in items["facility_info"])
    names = Counter(y for (y, _) in by_pair)
    mart = Counter(r.ykiho for r in jobs.facility_features(spark, d).collect())
    assert mart == {y: k * k * max(clients[y], 1) * max(facility_items[y], 1) for y, k in names.items()}


def _attribute_entries(cell):
    if cell is None:
        return {}
    try:
        arr = json.loads(cell)
    except ValueError:
        return {}
    if not isinstance(arr, list) or any(not isinstance(e, dict) for e in arr):
        return {}
    out = {}
    for e in arr:
        if "name" in e and "value" in e:
            def text(v):
                return v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))

            name = text(e["name"])
            if name is None:
                continue
            name = name.replace("*", "").strip()
            out.pop(name, None)
            out[name] = text(e["value"])
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_inventory_attributes(spark, name):
    d = data_dir(name)
    expected = set()
    for r in read_table(spark, d, "inventory_export").collect():
        for k, v in _attribute_entries(r.attributes).items():
            expected.add((r.item_id, k, v))
    assert {tuple(r) for r in jobs.inventory_attributes(spark, d).collect()} == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_page_prefix_report(spark, name):
    d = data_dir(name)
    rows = [r.asDict() for r in read_table(spark, d, "registry_responses").collect()]
    pages = ref.latest(rows, lambda r: (r["region_code"], r["page_no"]))
    seen = Counter((r["region_code"], r["page_no"]) for r in rows)
    expected = {}
    for region in {r["region_code"] for r in rows}:
        good = {p for (g, p), r in pages.items() if g == region and ref.reason(r["status"], r["body"]) is None and ref.parse(r["body"])[3]}
        first_bad = 1
        while first_bad in good:
            first_bad += 1
        items = sum(len(ref.parse(pages[(region, p)]["body"])[3]) for p in range(1, first_bad))
        expected[region] = (
            len({p for (g, p) in seen if g == region}),
            sum(1 for (g, p), n in seen.items() if g == region and n > 1),
            first_bad, first_bad - 1, items,
        )
    got = {r.region_code: tuple(r)[1:] for r in jobs.registry_page_prefix(spark, d).collect()}
    assert got == expected


def test_duplicate_groups_and_shared_matches(spark):
    d = data_dir("sf0.1")
    links = {r.client_code: (r.ykiho, r.score) for r in jobs.link_clients(spark, d).collect()}
    clients = read_table(spark, d, "client_list").collect()
    parent = {c.client_code: c.client_code for c in clients}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    hubs = defaultdict(list)
    for c in clients:
        if c.ykiho is not None:
            hubs[("c", c.ykiho)].append(c.client_code)
    for code, (ykiho, score) in links.items():
        if score == 100.0 and ykiho is not None:
            hubs[("m", ykiho)].append(code)
    for members in hubs.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for code in parent:
        comps[find(code)].append(code)
    expected = {m: (min(ms), len(ms)) for ms in comps.values() if len(ms) > 1 for m in ms}
    got = {r.client_code: (r.group_id, r.group_size) for r in jobs.client_duplicate_groups(spark, d).collect()}
    assert got == expected

    shared = defaultdict(list)
    for code, (ykiho, score) in links.items():
        shared[ykiho].append((code, score))
    expected = {
        y: (len(v), ", ".join(sorted(c for c, _ in v)), max(s for _, s in v), min(s for _, s in v))
        for y, v in shared.items() if len(v) >= 2
    }
    assert {r.ykiho: tuple(r)[1:] for r in jobs.shared_match_groups(spark, d).collect()} == expected


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_device_jobs(spark, name):
    d = data_dir(name)
    equipment = read_table(spark, d, "equipment_catalog").collect()
    replies = [r.asDict() for r in read_table(spark, d, "device_responses").collect()]
    used = ref.latest(replies, lambda r: r["barcode"])
    counts = Counter(r["barcode"] for r in replies)
    outcome, first = {}, {}
    for bc in {e.udi_barcode for e in equipment if e.udi_barcode is not None}:
        r = used.get(bc)
        if r is None or r["body"] is None:
            outcome[bc] = "failed"
            continue
        ok, root, _, items = ref.parse(r["body"])
        if ok and root == "response":
            outcome[bc] = "found" if items else "empty"
            if items:
                first[bc] = dict(items[0])
        else:
            outcome[bc] = "unparsable"
    got = {r.outcome: r.barcodes for r in jobs.lookup_outcomes(spark, d).collect()}
    assert got == {o: sum(1 for v in outcome.values() if v == o) for o in ["found", "empty", "unparsable", "failed"]}
    misses = {r.barcode: (r.outcome, r.replies) for r in jobs.device_misses(spark, d).collect()}
    assert misses == {b: (o, counts[b]) for b, o in outcome.items() if o != "found"}
    catalog = {r.barcode: tuple(r)[1:] for r in jobs.device_catalog(spark, d).collect()}
    assert catalog == {b: (it.get("mnfcoNm"), it.get("prductNm"), it.get("mdlNm"), it.get("strgMthd")) for b, it in first.items()}
    by_class = {}
    for b, it in first.items():
        if it.get("prductNm") is not None:
            by_class[it["prductNm"]] = min(by_class.get(it["prductNm"], b), b)
    expected = Counter()
    for e in equipment:
        if e.udi_barcode in catalog:
            link = (e.udi_barcode, "code")
        elif e.equip_class is not None and e.equip_class in by_class:
            link = (by_class[e.equip_class], "class")
        else:
            link = (None, None)
        expected[(e.equip_sku, e.model_name, e.udi_barcode, e.equip_class, *link)] += 1
    assert Counter(tuple(r) for r in jobs.link_with_fallback(spark, d).collect()) == expected


def test_exact_token_matches(spark):
    d = data_dir("sf0.1")
    reg = [r for r in jobs.registry_extract(spark, d).collect() if r.yadmNm is not None]

    def norm(s):
        return " ".join(sorted(t for t in re.split(r"\s+", s) if t))

    by_norm = defaultdict(list)
    for r in reg:
        by_norm[norm(r.yadmNm)].append(r)
    expected = Counter()
    for c in read_table(spark, d, "client_list").collect():
        if c.client_name is None:
            continue
        for r in by_norm.get(norm(c.client_name), []):
            expected[(c.client_code, r.region_code, r.page_no, r.item_no, r.ykiho, r.yadmNm)] += 1
    assert Counter(tuple(r) for r in jobs.exact_token_matches(spark, d).collect()) == expected
