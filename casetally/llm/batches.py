"""Helpers shared by the operators: stable intermediate tables and memory-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetally.sources.workspace import checkpoint_root, fresh_folder

#: Text bytes that one step of an Arrow task holds as words or hashes at a time.
SLICE_BYTES = 1 << 20


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the shared checkpoint folder, so that later steps neither recompute nor lose it."""
    sc = frame.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def fresh_table(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written as Parquet to a new folder beside the checkpoints and read again: compact for wide results."""
    folder = fresh_folder(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def bounded_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of ``column``; a longer row stands alone.

    Memory that Arrow keeps for reuse goes back after each batch, as Python workers live on between stages.
    """
    sizes = np.cumsum(byte_lengths(batch.column(column)))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()


def byte_lengths(column: pa.Array) -> np.ndarray:
    """UTF-8 length of each text; a null counts as empty."""
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``starts[i], starts[i] + 1, ...`` of ``lengths[i]`` items each, one run after another."""
    ends = np.cumsum(lengths, dtype=starts.dtype)
    positions = np.repeat(starts - (ends - lengths), lengths)
    positions += np.arange(len(positions), dtype=starts.dtype)
    return positions
