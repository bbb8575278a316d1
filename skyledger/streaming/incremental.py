"""Running a stream as a sequence of idempotent batch steps.

A job reads its source with Structured Streaming and hands every micro-batch to
a step function. The step writes each output to ``<root>/<name>/batch_id=<n>``
with overwrite, so a micro-batch replayed after a failure rewrites exactly its
own folder: the checkpoint records source progress, the folders hold the
results, and a stop or restart at any point neither loses nor repeats rows.
State a step needs from earlier micro-batches is read from the folders of
lower batch ids, never from driver memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BatchStep = Callable[[DataFrame, int], None]


def start_incremental(stream: DataFrame, step: BatchStep, checkpoint: str, output_mode: str = "append",
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``step`` run on each micro-batch; by default process what is
    available and stop (``availableNow``), else trigger every ``processing_time``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now and not processing_time else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()


def run_to_end(stream: DataFrame, step: BatchStep, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything the source holds now, then return."""
    query = start_incremental(stream, step, checkpoint, output_mode)
    query.awaitTermination()


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame | None:
    """All rows written under ``name`` (with their ``batch_id``), optionally only batches
    before ``before``; None when nothing was written yet."""
    try:
        df = spark.read.parquet(f"{root}/{name}")
    except AnalysisException:
        return None
    if "batch_id" not in df.columns:
        return None
    return df if before is None else df.where(F.col("batch_id") < before)
