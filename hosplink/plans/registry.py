"""Facility registry: landed list pages to a facility table.

A region's pages are requested in order until a page fails or comes back empty, so only the
unbroken run of good pages from page 1 is trusted. The reply that counts for a page is its latest
one; page numbers are ranked per region over page rows (one row per page, not per facility).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from ..sources.replies import explode_items, item_field, latest_reply, with_reply_checks

REGISTRY_FIELDS = ("ykiho", "yadmNm", "sgguCdNm", "addr", "clCdNm")
_REPLY_COLUMNS = ["response_id", "status", "body", "fetched_at"]


def registry_pages(responses: DataFrame) -> DataFrame:
    """One row per (region_code, page_no): the used reply, its checks and ``good``.

    A page is good when its reply passes every check and carries at least one item. The pages are
    written once parsed, since their order and their items are read one after the other.
    """
    pages = latest_reply(responses, ["region_code", "page_no"], _REPLY_COLUMNS)
    pages = with_reply_checks(pages)
    good = F.col("reason").isNull() & (F.col("n_items") > 0)
    return written(pages.select("region_code", "page_no", "fetched_at", "items", "n_items", "reason", good.alias("good")), "pages")


def page_ends(pages: DataFrame) -> DataFrame:
    """``_end`` of each region: the number of its first absent or bad page.

    That page is 1 or follows a good page, so each good page marks itself and the next number, and
    the first number marked by no good page ends the run. Marks carry no items.
    """
    mark = lambda page, good: F.struct(page.cast("int").alias("page"), F.lit(good).alias("good"))
    start = F.array(mark(F.lit(1), False))
    own = F.array(mark(F.col("page_no"), True), mark(F.col("page_no") + 1, False))
    marks = pages.select("region_code", F.explode(F.when(F.col("good") & (F.col("page_no") >= 1), F.concat(start, own)).otherwise(start)).alias("m"))
    seen = marks.groupBy("region_code", "m.page").agg(F.max("m.good").alias("_good"))
    return seen.where(~F.col("_good")).groupBy("region_code").agg(F.min("page").alias("_end"))


def kept_pages(pages: DataFrame) -> DataFrame:
    """Good pages numbered below each region's first absent or bad page."""
    good = pages.where(F.col("good") & (F.col("page_no") >= 1))
    return good.join(page_ends(pages), "region_code").where(F.col("page_no") < F.col("_end")).drop("_end")


def registry_extract(responses: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """One row per facility listing on the kept pages, with its five registry fields."""
    items = explode_items(kept_pages(registry_pages(responses)))
    cols = ["region_code", "page_no", "item_no"] + [item_field(f).alias(f) for f in REGISTRY_FIELDS]
    if with_fetched_at:
        cols.append("fetched_at")
    return items.select(*cols)


def registry_page_prefix(responses: DataFrame) -> DataFrame:
    """Per region: pages landed and retried, first unusable page, pages and items kept."""
    seen = responses.groupBy("region_code", "page_no").agg(F.count(F.lit(1)).alias("_rows"))
    per_region = seen.groupBy("region_code").agg(
        F.count("page_no").alias("pages_seen"),
        F.count_if(F.col("_rows") > 1).alias("retried_pages"),
    )
    kept = kept_pages(registry_pages(responses)).groupBy("region_code").agg(
        F.count(F.lit(1)).alias("_kept"), F.sum("n_items").alias("_items")
    )
    out = per_region.join(kept, on="region_code", how="left")
    pages_kept = F.coalesce(F.col("_kept"), F.lit(0)).cast("int")
    return out.select(
        "region_code",
        F.col("pages_seen").cast("bigint"),
        F.col("retried_pages").cast("bigint"),
        (pages_kept + F.lit(1)).cast("int").alias("first_bad_page"),
        pages_kept.alias("pages_kept"),
        F.coalesce(F.col("_items"), F.lit(0)).cast("bigint").alias("items_kept"),
    )


def current_listings(recrawls: DataFrame) -> DataFrame:
    """Facility listings of each region's newest complete crawl: ``region_code`` and the registry fields.

    A crawl of a region is complete when its run of good pages is followed by a good reply without
    items, which is how the registry ends a region. A crawl that broke off is ignored.
    """
    crawls = recrawls.withColumn("region_code", F.struct("crawl_no", "region_code"))
    pages = registry_pages(crawls)
    last = pages.where(F.col("reason").isNull() & (F.col("n_items") == 0) & (F.col("page_no") > 1))
    complete = last.join(page_ends(pages), "region_code").where(F.col("page_no") == F.col("_end"))
    current = complete.groupBy("region_code.region_code").agg(F.max("region_code.crawl_no").alias("crawl_no"))
    items = explode_items(kept_pages(pages)).select("region_code.*", *[item_field(f).alias(f) for f in REGISTRY_FIELDS])
    # A region without listings has no complete crawl, so the listings also tell which regions have one.
    return items.join(current, ["region_code", "crawl_no"]).drop("crawl_no")


def client_closures(clients: DataFrame, listings: DataFrame, facilities: DataFrame, current: DataFrame) -> DataFrame:
    """Clients whose facility has left the registry, with a successor at the same address if there is one.

    ``listings`` are those the clients were linked by and ``facilities`` the table made of them;
    ``current`` are those of the newest complete crawls. A facility is closed when every region that
    listed it has been crawled again completely and none lists it now. Of several new facilities at
    its address the one with the smallest id is the successor.
    """
    named = lambda df: df.where("ykiho != ''")
    again = current.select("region_code").distinct().withColumn("_again", F.lit(1))
    recrawled = named(listings).join(again, "region_code", "left").groupBy("ykiho").agg(F.count_if(F.col("_again").isNull()).alias("_open"))
    gone = recrawled.where("_open = 0").join(named(current).select("ykiho"), "ykiho", "left_anti").select("ykiho")
    new = named(current).join(named(listings).select("ykiho"), "ykiho", "left_anti")
    names = new.groupBy("ykiho").agg(F.min("yadmNm").alias("_name"))
    first = new.where("addr != ''").groupBy(F.col("addr").alias("_at")).agg(F.min("ykiho").alias("ykiho"))
    successors = first.join(names, "ykiho").select("_at", F.col("ykiho").alias("successor_ykiho"), F.col("_name").alias("successor_name"))
    closed = clients.select("client_code", "client_name", "ykiho").join(gone, "ykiho").join(facilities.select("ykiho", "yadmNm", "addr"), "ykiho")
    found = closed.join(successors, F.col("addr") == F.col("_at"), "left")
    return found.select("client_code", "client_name", "ykiho", "yadmNm", "addr", "successor_ykiho", "successor_name")


def facility_dimension(listings: DataFrame) -> DataFrame:
    """One row per non-empty ykiho from its latest listing, with listing counts and times.

    Latest is by fetched_at, ties to the largest (region_code, page_no, item_no); the choice is
    a grouped ``max_by``, so it is the same in whatever order listings arrive.
    """
    rows = listings.where(F.col("ykiho").isNotNull() & (F.col("ykiho") != ""))
    order = F.struct("fetched_at", "region_code", "page_no", "item_no")
    payload = F.struct("yadmNm", "sgguCdNm", "addr", "clCdNm")
    agg = rows.groupBy("ykiho").agg(
        F.max_by(payload, order).alias("_f"),
        F.count(F.lit(1)).alias("listings"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return agg.select(
        "ykiho",
        "_f.yadmNm",
        "_f.sgguCdNm",
        "_f.addr",
        "_f.clCdNm",
        F.col("listings").cast("bigint"),
        "first_seen",
        "last_seen",
    )


def facility_table(responses: DataFrame) -> DataFrame:
    """The facility dimension over every landed registry reply."""
    return facility_dimension(registry_extract(responses, with_fetched_at=True))


def merge_page_replies(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of landed registry replies into the per-page reply state.

    The state keeps every reply once, by response id, so folding the same replies again, or batches
    in any order or split, gives the same state; ``facility_table`` derives the facilities.
    """
    rows = batch if current is None else current.unionByName(batch)
    return rows.dropDuplicates(["response_id"])


def every_listing(responses: DataFrame) -> DataFrame:
    """Facility listings of all good replies, those replaced by a later crawl of their page included."""
    items = explode_items(with_reply_checks(responses).where(F.col("reason").isNull()))
    return items.select("region_code", "page_no", "item_no", *[item_field(f).alias(f) for f in REGISTRY_FIELDS], "fetched_at")


CHANGE_FIELDS = ("yadmNm", "clCdNm", "sgguCdNm", "addr")


def registry_change_log(listings: DataFrame) -> DataFrame:
    """Field changes between a facility's successive registry listings.

    Listings (of every good reply, with its fetched_at) are ordered per ykiho by
    (fetched_at, region_code, page_no, item_no), the order the facility table resolves ties
    in; each field whose value differs from the previous listing's (NULL-aware) gives one row
    with the old and new value. A facility has few listings, so its window stays small.
    """
    rows = listings.where(F.col("ykiho").isNotNull() & (F.col("ykiho") != ""))
    seq = Window.partitionBy("ykiho").orderBy("fetched_at", "region_code", "page_no", "item_no")
    with_prev = rows.select(
        "ykiho",
        "fetched_at",
        "region_code",
        "page_no",
        "item_no",
        F.row_number().over(seq).alias("_n"),
        *[F.col(f) for f in CHANGE_FIELDS],
        *[F.lag(f).over(seq).alias(f"_prev_{f}") for f in CHANGE_FIELDS],
    ).where(F.col("_n") > 1)
    changes = F.array(
        *[
            F.when(
                ~F.col(f).eqNullSafe(F.col(f"_prev_{f}")),
                F.struct(F.lit(f).alias("field"), F.col(f"_prev_{f}").alias("old_value"), F.col(f).alias("new_value")),
            )
            for f in CHANGE_FIELDS
        ]
    )
    return with_prev.select(
        "ykiho", F.col("fetched_at").alias("changed_at"), "region_code", "page_no", "item_no",
        F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"),
    ).select("ykiho", "changed_at", "region_code", "page_no", "item_no", "c.field", "c.old_value", "c.new_value")
