"""Facility detail replies: per-topic records, published topic tables and the crawl plan.

Each (facility, topic) pair is requested once and sometimes re-requested; only the latest
reply counts, even when it is worse than an earlier one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import AT_ONCE, column_report, discover_tables, rename_columns
from ..sources.replies import explode_items, item_field, latest_reply, with_reply_checks
from ..sources.versions import publish_together

TOPICS = ("dgsbjt_info", "equip_info", "nursing_info", "facility_info", "sdr_info")

# Column names the facility marts expect: API tag -> published name.
RENAME = {
    "ykiho": "암호화된 요양기호",
    "yadmNm": "병원명",
    "addr": "주소",
    "clCd": "종별코드",
    "clCdNm": "종별코드명",
    "dgsbjtCdNm": "진료과목코드명",
    "dgsbjtCd": "진료과목코드",
    "ddt": "의사수",
    "mdeptSdrCnt": "전문과목별 전문의 수",
    "grade": "간호등급",
    "gradeNm": "구분 코드명",
}

_REPLY_COLUMNS = ["response_id", "status", "body", "fetched_at"]


def detail_replies(responses: DataFrame) -> DataFrame:
    """The used reply per (ykiho, topic), with ``replies`` and its validation columns."""
    used = latest_reply(responses, ["ykiho", "topic"], _REPLY_COLUMNS)
    return with_reply_checks(used).withColumn("good", F.col("reason").isNull())


def good_items(responses: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per item of a good used reply: topic, ykiho, item_no and the tag map."""
    replies = detail_replies(responses if topic is None else responses.where(F.col("topic") == topic))
    return explode_items(replies.where("good")).select("topic", "ykiho", "item_no", "item")


def detail_records(responses: DataFrame) -> DataFrame:
    """One row per (topic, ykiho, item_no, tag) of the used good replies.

    A child tag named ``ykiho`` is ignored: the id column is the requested one.
    """
    items = good_items(responses)
    return (
        items.select("topic", "ykiho", "item_no", F.explode(F.col("item")).alias("tag", "value"))
        .where(F.col("tag") != "ykiho")
        .select("topic", "ykiho", "item_no", "tag", "value")
    )


def topic_items(responses: DataFrame, topic: str, tags: tuple[str, ...]) -> DataFrame:
    """Items of one topic with the named tags as text columns (NULL when absent)."""
    return items_of_topic(good_items(responses, topic), topic, tags)


def items_of_topic(items: DataFrame, topic: str, tags: tuple[str, ...]) -> DataFrame:
    """From the items of ``good_items``, one topic's items with the named tags as columns."""
    return items.where(F.col("topic") == topic).select(
        "ykiho", "item_no", *[item_field(t).alias(t) for t in tags if t != "ykiho"]
    )


def topic_tags(records: DataFrame) -> dict[str, list[str]]:
    """Tags seen per topic, sorted."""
    rows = records.select("topic", "tag").distinct().collect()
    tags: dict[str, list[str]] = {}
    for r in rows:
        tags.setdefault(r["topic"], []).append(r["tag"])
    for names in tags.values():
        names.sort()
    return tags


def topic_table(records: DataFrame, topic: str, tags: list[str]) -> DataFrame:
    """One renamed text table for a topic: one row per (ykiho, item_no), one column per tag."""
    rows = records.where(F.col("topic") == topic)
    wide = rows.groupBy("ykiho", "item_no").agg(
        *[F.max(F.when(F.col("tag") == t, F.col("value"))).alias(t) for t in tags]
    )
    return rename_columns(wide.select("ykiho", *tags), RENAME)


def detail_table_summary(records: DataFrame) -> DataFrame:
    """Per topic with records: table name, its row count and sorted column names."""
    tags = topic_tags(records)
    spark = records.sparkSession
    names = spark.createDataFrame(
        [
            (f"hospital_detail_{t}", t, ", ".join(sorted(RENAME.get(c, c) for c in ["ykiho", *tg])))
            for t, tg in tags.items()
        ],
        "table_name string, topic string, columns string",
    )
    counts = records.select("topic", "ykiho", "item_no").distinct().groupBy("topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return names.join(counts, on="topic").select("table_name", "rows", "columns")


def publish_detail_tables(records: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write one Parquet table per topic with records, ``hospital_detail_<topic>``, as one
    data set under ``out_dir``; topics without records write nothing. Returns the summary."""
    for topic, tags in topic_tags(records).items():
        topic_table(records, topic, tags).write.mode(mode).parquet(
            f"{out_dir.rstrip('/')}/hospital_detail_{topic}"
        )
    return detail_table_summary(records)


FILE_PREFIX = "hospital_detail_"
REPORT_SCHEMA = "table_name string, column_name string, rows bigint, filled bigint, distinct_values bigint"


def publish_detail_files(spark: SparkSession, in_dir: str, root: str) -> DataFrame:
    """Publish the detail CSV files in ``in_dir`` as one data set in ``root`` and report on its columns.

    Files are found by name and read as text, so codes keep their zeros and ``NA`` stays a text. Columns
    get the names that the facility marts expect. Readers of the data set see all its new tables at
    once. A file that cannot be read is reported and left out.
    """
    found = {FILE_PREFIX + name: rename_columns(df, RENAME) for name, df in discover_tables(spark, in_dir, FILE_PREFIX).items()}
    if not found:
        return spark.createDataFrame([], REPORT_SCHEMA)
    stored = {}

    def put_all(put):
        with ThreadPoolExecutor(AT_ONCE) as pool:
            stored.update(zip(found, pool.map(put, found, found.values()), strict=True))

    publish_together(spark, root, put_all)
    return column_report(stored)


def write_records_by_topic(records: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write detail records partitioned by topic, so a topic's reader prunes the others."""
    records.write.mode(mode).partitionBy("topic").parquet(out_dir)


def registry_facility_ids(listings: DataFrame) -> DataFrame:
    return listings.select("ykiho").where(F.col("ykiho").isNotNull() & (F.col("ykiho") != "")).distinct()


def detail_request_plan(facilities: DataFrame, responses: DataFrame, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """State of every (facility, topic) request: done, failed or missing, with reply count.

    The plan is the facility ids times the fixed topic list (a handful of literals per id, not
    a join); replies for ids outside the registry drop out in the left join.
    """
    plan = facilities.select("ykiho", F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"))
    used = detail_replies(responses).select("ykiho", "topic", "replies", "good")
    out = plan.join(used, on=["ykiho", "topic"], how="left")
    state = F.when(F.col("good").isNull(), "missing").when(F.col("good"), "done").otherwise("failed")
    return out.select(
        "ykiho", "topic", state.alias("state"), F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies")
    )


def detail_topic_summary(plan: DataFrame, records: DataFrame, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Per topic: requests planned, done, failed and missing, and items obtained."""
    spark = plan.sparkSession
    names = spark.createDataFrame([(t,) for t in topics], "topic string")
    states = plan.groupBy("topic").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count_if(F.col("state") == "done").alias("done"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("state") == "missing").alias("missing"),
    )
    items = records.select("topic", "ykiho", "item_no").distinct().groupBy("topic").agg(
        F.count(F.lit(1)).alias("items")
    )
    out = names.join(states, on="topic", how="left").join(items, on="topic", how="left")
    return out.select(
        "topic", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["planned", "done", "failed", "missing", "items"]]
    )
