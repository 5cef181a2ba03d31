"""RFM metrics kept current while sales lines land.

Sales lines land as Parquet files. The streaming query drops copies of a line by ``line_id``, however
late they land: the state store keeps every line id, so use the RocksDB provider, which holds state on
disk, where lines are many. Every micro-batch writes what its new lines add to each facility's metrics to
its own folder; a replayed batch finds its folder committed and writes nothing, so restarts neither lose nor
double-count lines. Reading the table merges the rows of each facility and derives recency against the as-of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.rfm import AS_OF, days_before
from ..session import exists
from ..sources.tables import schema_of

_TABLE_SCHEMA = (
    "ykiho string, last_sale timestamp_ntz, Frequency bigint, Monetary decimal(28,2), batch_id bigint"
)


def new_lines(lines: DataFrame) -> DataFrame:
    """What the metrics need of a stream of sales lines, each line once."""
    known = lines.where(F.col("ykiho").isNotNull())
    return known.select("line_id", "ykiho", "sales_date", "order_id", "amount").dropDuplicates(["line_id"])


def _upsert(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{table_dir.rstrip('/')}/batch_id={batch_id}"
        if exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return  # a replay of a batch already written: same rows, nothing to do
        rows = batch.groupBy("ykiho").agg(
            F.max("sales_date").alias("last_sale"),
            F.count("order_id").alias("Frequency"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("Monetary"),
        )
        # A crashed attempt leaves only hidden temporary files, which readers skip.
        rows.write.mode("append").parquet(target)

    return write


def start_rfm_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Start keeping the metrics table at ``table_dir`` current from ``landing_dir``."""
    reader = spark.readStream.schema(schema_of("sales_transactions"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    writer = (
        new_lines(stream)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_upsert(table_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rfm_metrics(spark: SparkSession, table_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The metrics of each facility over all batches, with recency as of ``as_of``."""
    merged = spark.read.schema(_TABLE_SCHEMA).parquet(table_dir).groupBy("ykiho").agg(
        F.max("last_sale").alias("last_sale"), F.sum("Frequency").alias("Frequency"), F.sum("Monetary").alias("Monetary")
    )
    return merged.select(
        "ykiho",
        days_before(F.col("last_sale"), as_of).alias("Recency"),
        "Frequency",
        F.col("Monetary").cast("decimal(28,2)").alias("Monetary"),
    )
