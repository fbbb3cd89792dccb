"""Streaming count of valid ratings per year as rating files arrive.

The stream reads new Parquet files of rating events from a folder, keeps valid
events, drops exact repeats against every event seen before (also in earlier
micro-batches) and keeps a running count per UTC year.  Each micro-batch emits the
years whose count changed (update mode) into its own folder of the sink, written
with overwrite, so a batch that is replayed after a failure replaces its own
output instead of adding to it.  Progress (source offsets, the set of seen events
and the counts) lives in the checkpoint folder, so a stopped query restarts where
it left off without counting anything twice.

Late events carry no deadline here: an event that arrives hundreds of days after
newer ones still counts in its own year, so the repeat filter cannot forget old
events by a watermark.  Its state grows with the number of distinct events and is
kept in the RocksDB state store (on local disk of the executors, checkpointed to
the shared folder) rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekit.plans.ratings import RATING_COLUMNS, is_valid_rating, rating_year
from tablekit.plans.tables import SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_PREFIX = "spark.sql.streaming.stateStore.rocksdb"
ROCKSDB_SETTINGS = {"changelogCheckpointing.enabled": "true", "boundedMemoryUsage": "true", "maxMemoryUsageMB": "500"}


def rating_event_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Rating events from the Parquet files arriving in ``source_dir``, oldest file first."""
    return (spark.readStream.schema(SCHEMAS["ratings"])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def year_counts(events: DataFrame) -> DataFrame:
    """Running count of distinct valid events per UTC year: ``year, count``."""
    distinct = events.select(*RATING_COLUMNS).where(is_valid_rating()).dropDuplicates(RATING_COLUMNS)
    return distinct.groupBy(rating_year().alias("year")).agg(F.count(F.lit(1)).alias("count"))


def _write_batch(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("year").cast("int"), F.col("count").cast("long"))
         .write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}"))
    return write


def start_year_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                      files_per_batch: int = 1, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the yearly count stream.

    ``available_now`` processes everything present in ``source_dir`` in micro-batches
    of ``files_per_batch`` files and then stops; otherwise the query polls every
    ``processing_time``.  The state store provider can only be chosen before a
    checkpoint's first run, so it is set to RocksDB here unless the session already
    names a provider of its own.  Unless the session decides otherwise, RocksDB
    commits write a changelog of the batch's state changes instead of uploading
    a snapshot of the whole store every batch, and all stores of an executor share
    one bounded block of memory instead of taking buffers of their own.
    """
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", default)
    if current == default:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    for name, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(f"{ROCKSDB_PREFIX}.{name}", None) is None:
            spark.conf.set(f"{ROCKSDB_PREFIX}.{name}", value)
    counts = year_counts(rating_event_stream(spark, source_dir, files_per_batch))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_batch(sink_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_year_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Latest count per year over every micro-batch written to ``sink_dir``."""
    updates = spark.read.schema("year int, count bigint, batch_id bigint").parquet(sink_dir)
    return updates.groupBy("year").agg(F.max_by("count", "batch_id").alias("count"))
