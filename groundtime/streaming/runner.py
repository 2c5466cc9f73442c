"""Run a streaming query that commits each micro-batch as one version of the store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundtime.runtime.scratch import materialize, scratch_scope
from groundtime.sources.store import Markers, ConcurrentWriteError, Store

DAILY_INTERVAL = "24 hours"

# Maximum attempts to publish a batch that conflicts with concurrent writes from other jobs.
_MAX_ATTEMPTS = 5


def start(
    stream: DataFrame,
    store: Store,
    job_name: str,
    publish_batch: Callable[[DataFrame, Markers], None],
    interval: str | None = DAILY_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes the available data and stops if it is None.

    The checkpoint is kept in the store, so a restart reads only new input. ``publish_batch`` must commit
    the given markers atomically with its output. This gives exactly-once semantics: a batch that Spark
    replays after a restart is detected and skipped.
    """
    spark = store.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Key the marker by query id: a new checkpoint resets batch ids but also gets a new query id.
        marker_key = (
            f"{job_name} {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        with scratch_scope(spark):
            # Even a replayed batch must be evaluated once for Spark to commit its state.
            materialized_df = materialize(batch_df)
            for attempts_left in reversed(range(_MAX_ATTEMPTS)):
                store.move_to()
                try:
                    if batch_id > store.marks.get(marker_key, -1):
                        publish_batch(materialized_df, {marker_key: batch_id})
                    return
                except ConcurrentWriteError:
                    if not attempts_left:
                        raise

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{store.root}/checkpoints/{job_name}"
    )
