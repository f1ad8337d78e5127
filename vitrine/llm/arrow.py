"""Arrow batches with columns added, for functions that run over whole partitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructField, StructType


def extended(schema: StructType, keep: list[str], added: dict[str, object]) -> StructType:
    """``schema`` cut to ``keep``, then the ``added`` columns by name and type, all nullable."""
    return StructType([schema[c] for c in keep] + [StructField(c, t, True) for c, t in added.items()])


def with_columns(batch: pa.RecordBatch, keep: list[str], added: dict[str, object]) -> pa.RecordBatch:
    """The ``keep`` columns of ``batch`` followed by the ``added`` arrays."""
    arrays = [batch.column(c) for c in keep] + [a if isinstance(a, pa.Array) else pa.array(a) for a in added.values()]
    return pa.RecordBatch.from_arrays(arrays, names=[*keep, *added])


def long_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Lists of long integers, ``counts`` of the ``values`` to each."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))


def positions(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges that begin at ``values`` and hold ``counts`` items: each item's range and value."""
    owner = np.repeat(np.arange(len(values)), counts)
    return owner, values[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
