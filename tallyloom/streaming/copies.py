"""Deduplicate redelivered messages in a stream."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep only the first row for each ID, no matter how late a duplicate arrives.

    Streaming `dropDuplicates` has no map-side combine, so a producer that keeps resending a message
    would overload a single task. To avoid this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )
