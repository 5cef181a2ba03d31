"""Clients whose facility left the registry; all replies are made up for the test."""

from datetime import datetime

from conftest import data_dir
from hosplink import jobs
from hosplink.plans import registry
from hosplink.sources.tables import schema_of

T0 = datetime(2025, 5, 1)


def page(*facilities):
    items = "".join(f"<item><ykiho>{y}</ykiho><yadmNm>{n}</yadmNm><addr>{a}</addr></item>" for y, n, a in facilities)
    return f"<response><header><resultCode>00</resultCode></header><body><items>{items}</items></body></response>"


def test_only_complete_crawls_close_clients(spark):
    first = {
        "R1": [page(("a", "A", "road 1"), ("b", "B", "road 2")), page(("c", "C", "road 3"), ("both", "Both", ""))],
        "R2": [page(("d", "D", "road 4"), ("both", "Both", ""))],
        "R3": [page(("e", "E", "road 5"))],
        "R4": [page(("f", "F", "road 6"))],
    }
    again = {
        # a stays, b and c are gone; two new facilities stand at b's address.
        (1, "R1"): [page(("a", "A", "road 1"), ("z", "Z", "road 2"), ("y", "Y2", "road 2")), page(("y", "Y1", "road 9")), page()],
        (2, "R1"): [page(("b", "B", "road 2"))],  # broke off: the first crawl stays current
        (1, "R2"): [page(("d", "D", "road 4")), page()],
        (2, "R2"): [page(("x", "X", "road 4")), None, page()],  # failed after one page
        (1, "R3"): [page()],  # keeps no page
        (1, "R4"): [page(("f", "F", "road 6")), page()],
        (2, "R4"): [page(("g", "G", "road 7")), page()],
    }
    number = iter(range(1000))
    listed = [(next(number), r, i, 200, body, T0) for r, pages in first.items() for i, body in enumerate(pages, 1)]
    crawled = [(next(number), c, r, i, 200 if b else 500, b, T0) for (c, r), pages in again.items() for i, b in enumerate(pages, 1)]
    listings = registry.registry_extract(spark.createDataFrame(listed, schema_of("registry_responses")), with_fetched_at=True)
    ids = ["a", "b", "b", "c", "d", "e", "f", "both", None, "unknown"]
    clients = spark.createDataFrame([(f"C{i}", f"n{i}", None, y, None, T0) for i, y in enumerate(ids)], schema_of("client_list"))
    current = registry.current_listings(spark.createDataFrame(crawled, schema_of("registry_recrawls")))
    found = registry.client_closures(clients, listings, registry.facility_dimension(listings), current)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("C1", "n1", "b", "B", "road 2", "y", "Y1"),
        ("C2", "n2", "b", "B", "road 2", "y", "Y1"),
        ("C3", "n3", "c", "C", "road 3", None, None),
        ("C6", "n6", "f", "F", "road 6", None, None),
        ("C7", "n7", "both", "Both", "", None, None),
    ]


def test_closures_in_whole_tables(spark):
    folder = data_dir("sf0.1")
    found = jobs.client_closures(spark, folder).collect()
    assert found and len({r.client_code for r in found}) == len(found)
    assert any(r.successor_ykiho for r in found)
