"""Continuous ingest of facility detail replies.

Replies land as Parquet files in a folder. A stateless streaming query turns every landed reply
into stamped rows — one marker row per reply and one row per record of a good reply — and
appends them to a log table through Spark's file sink, whose commit log makes each file's rows
land exactly once across restarts. The current records are read from the log: for each
(ykiho, topic) only rows stamped with the latest reply (fetched_at, then response_id) count, so a
newer retry replaces every record of an older reply and a newer bad reply removes them, in
whatever order replies arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.replies import explode_items, with_reply_checks
from ..sources.tables import schema_of

_LOG_SCHEMA = (
    "topic string, ykiho string, fetched_at timestamp_ntz, response_id bigint, "
    "item_no int, tag string, value string"
)


def stamped_rows(replies: DataFrame) -> DataFrame:
    """Marker and record rows of landed replies; works on batch and streaming frames alike."""
    checked = with_reply_checks(replies).withColumn("good", F.col("reason").isNull())
    stamp = ["topic", "ykiho", "fetched_at", "response_id"]
    markers = checked.select(
        *stamp,
        F.lit(None).cast("int").alias("item_no"),
        F.lit(None).cast("string").alias("tag"),
        F.lit(None).cast("string").alias("value"),
    )
    items = explode_items(checked.where("good"))
    records = items.select(*stamp, "item_no", F.explode("item").alias("tag", "value")).where(F.col("tag") != "ykiho")
    return markers.unionByName(records)


def start_detail_ingest(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the ingest from ``landing_dir`` into the log table at ``log_dir``.

    ``checkpoint_dir`` must be on shared storage; restarting with the same folders resumes
    after the last committed batch. ``available_now`` processes what has landed and stops.
    """
    reader = spark.readStream.schema(schema_of("detail_responses"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    writer = (
        stamped_rows(stream)
        .writeStream.format("parquet")
        .option("path", log_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_detail_records(spark: SparkSession, log_dir: str) -> DataFrame:
    """The records of each (ykiho, topic)'s latest reply, from the ingest log."""
    log = spark.read.schema(_LOG_SCHEMA).parquet(log_dir)
    latest = (
        log.where(F.col("item_no").isNull())
        .groupBy("ykiho", "topic")
        .agg(F.max(F.struct("fetched_at", "response_id")).alias("_s"))
        .select("ykiho", "topic", F.col("_s.fetched_at").alias("fetched_at"), F.col("_s.response_id").alias("response_id"))
    )
    records = log.where(F.col("item_no").isNotNull())
    return records.join(latest, on=["ykiho", "topic", "fetched_at", "response_id"]).select(
        "topic", "ykiho", "item_no", "tag", "value"
    )


def compact_detail_log(spark: SparkSession, log_dir: str, out_dir: str) -> None:
    """Write a compacted log holding only each (ykiho, topic)'s latest reply to ``out_dir``.

    The compacted log reads the same as the full one; point the ingest's readers (and a new
    ingest with a fresh checkpoint over newer landings) at it to bound read cost.
    """
    log = spark.read.schema(_LOG_SCHEMA).parquet(log_dir)
    latest = (
        log.where(F.col("item_no").isNull())
        .groupBy("ykiho", "topic")
        .agg(F.max(F.struct("fetched_at", "response_id")).alias("_s"))
        .select("ykiho", "topic", F.col("_s.fetched_at").alias("fetched_at"), F.col("_s.response_id").alias("response_id"))
    )
    log.join(latest, on=["ykiho", "topic", "fetched_at", "response_id"]).select(
        "topic", "ykiho", "fetched_at", "response_id", "item_no", "tag", "value"
    ).write.parquet(out_dir)
