"""Running streaming queries to completion and writing their batches idempotently.

Streams here run with ``availableNow``: they process every file present when
they start, in as many micro-batches as the source's limits give, and stop.
Their checkpoint holds source offsets and operator state, so running again
with the same checkpoint resumes after the last committed batch.

``foreachBatch`` sinks write each batch as one committed version named by its
batch id (see ``sources.store``).  If a batch is replayed after a failure,
its version is found committed and nothing is written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def stream_checkpoint(output_dir: str, name: str, checkpoint_dir: str | None) -> str:
    """The given checkpoint folder, or the stream's own folder beside its output.

    Batches are numbered by the checkpoint, so a stream that writes to the same output again
    must go on with the checkpoint that the output was written with; with another one it fails.
    """
    return checkpoint_dir or f"{output_dir.rstrip('/')}/_checkpoints/{name}"


def start_stream(stream: DataFrame, name: str, checkpoint: str, sink=None,
                 output_mode: str = "append", path: str | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start a stream and return its query.

    ``sink`` is a ``foreachBatch`` function; otherwise the stream appends
    Parquet files to ``path`` through the exactly-once file sink.  With
    ``processing_time`` (such as ``"1 minute"``) the query keeps running on
    that trigger; without it, it processes what is available and stops.
    """
    writer = (stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def run_to_completion(stream: DataFrame, name: str, checkpoint: str, sink=None,
                      output_mode: str = "append", path: str | None = None) -> None:
    """Run a stream over all available input, then stop."""
    start_stream(stream, name, checkpoint, sink, output_mode, path).awaitTermination()


def reused(sink):
    """Wrap a ``foreachBatch`` function that reads its batch more than once.

    The batch is persisted for the length of the call, so its plan (which
    includes the stateful operator) runs once, not once per use.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()
    return run
