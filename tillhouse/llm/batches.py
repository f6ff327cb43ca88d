"""Splits Arrow batches by byte size, so that task memory does not depend on text length."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and text quickly fills the default 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group items into contiguous slices that fit ``target_size``, excluding their last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def slice_texts_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Group whole texts into contiguous slices of about ``target_bytes`` each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``target_bytes``."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]
