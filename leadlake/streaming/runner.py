"""Helpers for running streaming queries that write micro-batches to layered tables."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.session import is_local
from leadlake.sources.scratch import staged

# Default settings for streaming queries. Values set on the session take precedence.
STREAM_SETTINGS = {
    # State grows without bound when there is no watermark, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, int], None]

# Periods are compared modulo this value, which caps the number of values collected to the driver
# when a batch has widely scattered timestamps.
_PERIOD_MODULUS = 4096


def deduplicate_stream(events: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines
    them map-side and emits the row in every batch that contains it. A row is new if its minimum and
    maximum batch timestamps are equal, which works even if the clock moves backwards.
    """
    return (
        events.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*events.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def period_partition_filter(batch_df: DataFrame, period: Column) -> Column:
    """Build a partition-pruning filter for the batch's integer periods. It may match a few extra."""
    bucket = F.pmod(period, F.lit(_PERIOD_MODULUS))
    min_period, max_period, buckets = batch_df.agg(
        F.min(period), F.max(period), F.collect_set(bucket)
    ).first()
    return period.isNull() | (
        period.between(min_period, max_period) & bucket.isin(buckets)
    )


def start_stream(
    stream_df: DataFrame, write_batch: BatchWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its batch id.

    If ``every`` is a trigger interval such as "5 minutes", the query runs indefinitely. Otherwise
    it processes all available data and stops.
    """
    writer = (
        _with_stream_settings(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()


def start_stateful_stream(
    stream_df: DataFrame, write_batch: BatchWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming aggregation that passes each batch's updated groups to ``write_batch``.

    Works like ``start_stream``, but stages the batch first. State is then updated exactly once,
    whether ``write_batch`` reads the batch many times or skips it as an already stored replay.
    """

    def write_staged_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            if not staged_df.isEmpty():
                write_batch(staged_df, batch_id)

    return start_stream(stream_df, write_staged_batch, folder, every)


def _with_stream_settings(stream_df: DataFrame) -> DataFrame:
    """Rebind the stream to a new session so its settings do not leak into the caller's queries."""
    spark = stream_df.sparkSession
    settings = dict(STREAM_SETTINGS)
    if is_local(spark):
        # Each partition opens and commits its own state store, and local mode needs only a few.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    stream_session = spark.newSession()
    for key, value in (
        settings | spark.conf.getAll
    ).items() - stream_session.conf.getAll.items():
        stream_session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
