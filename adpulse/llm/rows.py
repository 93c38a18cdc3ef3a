"""Small pieces that several operators of this package share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.tables import table_path


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the text tables as it is stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 2_000, size: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` and about ``size`` bytes of
    text, which bounds the memory that per-batch arrays take.  A longer text is a
    batch by itself."""
    for batch in batches:
        lengths = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                lengths += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(start, end - start)
            start = end


def by_size(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``size`` bytes; a longer text is a part by itself."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts[start:end]
        start = end


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start : start + length]`` for every (start, length)."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(ends[-1])]
