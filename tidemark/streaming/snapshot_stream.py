"""Restartable ingest of snapshot files as they arrive.

Each arriving file (or folder of part files) holds rows of one delivery, which
carry their ``delivered_at``. The stream reads files with the declared schema
and applies each micro-batch (the files that arrived since the last one, up to
``files_per_batch``) with the same idempotent batch load as the batch jobs
(:func:`tidemark.plans.loads.load_batch`): log append of unseen rows, re-cut of
affected keys, checks and publish. The load gives the same result whether a
micro-batch holds part of a delivery, one delivery or several.

The layer tables are the state, so no watermark or state store is needed.
Progress lives in the checkpoint: a restart resumes after the last committed
file, and a micro-batch replayed after a failure appends nothing, because rows
are stamped from the data, never from the clock.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tidemark.entities import DELIVERED_AT, Entity
from tidemark.plans.loads import load_batch


def file_schema(entity: Entity) -> StructType:
    """Declared columns plus ``delivered_at``: the schema arriving files are read with."""
    return StructType(entity.schema.fields + [StructField(DELIVERED_AT, TimestampNTZType(), True)])


def start_snapshot_stream(
    spark: SparkSession,
    entity: Entity,
    source_dir: str,
    store,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start the ingest stream of ``entity`` files arriving under ``source_dir``; ``after_batch`` runs after each load."""
    stream = (
        spark.readStream.schema(file_schema(entity))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        # read once, when it lands
        load_batch(store, entity, batch, on_reject="quarantine")
        after_batch()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, *args, **kwargs) -> None:
    """Run the stream over every file present now, then stop."""
    q = start_snapshot_stream(spark, *args, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
