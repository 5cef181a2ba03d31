"""Plain-Python statements of the reply rules, checked against the jobs in tests.

They walk every landed row with the standard library's XML parser, one row at a time, and so
state the rules independently of the Spark expressions they check.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET


def parse(body):
    """(well_formed, root_tag, result_code, items) of a body; items are lists of (tag, text)."""
    if body is None:
        return False, None, None, None
    try:
        root = ET.fromstring(body.encode("utf-8") if isinstance(body, str) else body)
    except ET.ParseError:
        return False, None, None, None
    rc = root.find("header/resultCode")
    code = None if rc is None else (rc.text or "").strip()
    items_el = root.find("body/items")
    items = []
    if items_el is not None:
        for it in items_el.findall("item"):
            items.append([(ch.tag, (ch.text or "").strip()) for ch in it])
    return True, root.tag, code, items


def reason(status, body, check_status=True):
    if body is None or (check_status and status is None):
        return "no_reply"
    if check_status and status != 200:
        return "http_error"
    ok, root, code, _ = parse(body)
    if not ok:
        return "unparsable"
    if root != "response":
        return "bad_root"
    if code != "00":
        return "api_error"
    return None


def latest(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def detail_records(rows):
    out = set()
    for (ykiho, topic), r in latest(rows, lambda r: (r["ykiho"], r["topic"])).items():
        if reason(r["status"], r["body"]) is not None:
            continue
        _, _, _, items = parse(r["body"])
        for no, item in enumerate(items, start=1):
            tags = {}
            for tag, text in item:
                tags[tag] = text
            for tag, text in tags.items():
                if tag != "ykiho":
                    out.add((topic, ykiho, no, tag, text))
    return out


def registry_extract(rows, fields=("ykiho", "yadmNm", "sgguCdNm", "addr", "clCdNm")):
    pages = latest(rows, lambda r: (r["region_code"], r["page_no"]))
    good = {}
    for (region, page), r in pages.items():
        if reason(r["status"], r["body"]) is None and parse(r["body"])[3]:
            good[(region, page)] = r
    out = set()
    for region in {k[0] for k in pages}:
        page = 1
        while (region, page) in good:
            _, _, _, items = parse(good[(region, page)]["body"])
            for no, item in enumerate(items, start=1):
                d = {}
                for tag, text in item:
                    d[tag] = text
                out.add((region, page, no, *[d.get(f) for f in fields]))
            page += 1
    return out
