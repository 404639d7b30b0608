"""Helpers for streaming Parquet files from a folder and running a job on each micro-batch.

Spark may reprocess a micro-batch after a restart, so every batch job must be idempotent.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapemill.schemas import Schema, to_ddl
from tapemill.session import configured
from tapemill.workspace import create_temp_folder, temporary_scope

BatchJob = Callable[[DataFrame, int], object]

# Spark retains 100 state versions by default, but a restart needs only the latest.
_CHECKPOINT_RETENTION_CONF = {"spark.sql.streaming.minBatchesToRetain": "2"}

# An availableNow query ends before background state store maintenance would remove old versions.
_STATE_MAINTENANCE_CONF = {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
}


def read_file_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a folder as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(folder)


def replay(history_df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay historical rows as a stream of about ``num_batches`` micro-batches to backfill a streaming job."""
    spark = history_df.sparkSession
    folder = create_temp_folder(history_df.sparkSession, "replay")
    history_df.write.mode("append").option(
        "maxRecordsPerFile", math.ceil(history_df.count() / num_batches)
    ).parquet(folder)
    file_count = len(spark.read.schema(history_df.schema).parquet(folder).inputFiles())
    return read_file_stream(
        spark, folder, dict(history_df.dtypes), max(1, file_count // num_batches)
    )


def start(
    stream_df: DataFrame,
    job: BatchJob,
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``job`` on each micro-batch. ``every`` is a trigger interval such as '1 minute', or None for availableNow."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    # A streaming query copies the session config when it starts.
    with configured(
        stream_df.sparkSession,
        _CHECKPOINT_RETENTION_CONF | ({} if every else _STATE_MAINTENANCE_CONF),
    ):
        return writer.foreachBatch(temporary_scope()(job)).trigger(**trigger).start()


def drain_and_stop(query: StreamingQuery) -> None:
    """Wait for the query to process all available data, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
