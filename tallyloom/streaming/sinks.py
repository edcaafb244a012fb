"""An exactly-once streaming sink for versioned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.sources.scratch import scratch_scope
from tallyloom.sources.versioned import VersionedTable


def foreach_batch_idempotent(
    stream_df: DataFrame,
    output_mode: str,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Call `write_batch(batch_df, batch_name)` for each micro-batch not yet committed to `table`.

    Spark replays a batch if the job stopped between the table commit and the checkpoint commit.
    A replayed batch is not rewritten, but must still be evaluated to update the query's state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if batch_name in table.batches():
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            with scratch_scope():
                write_batch(batch_df, batch_name)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
