"""Token ids in Arrow columns: each row's ids are the bytes of little-endian unsigned 32-bit integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def ids_column(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    """A binary column from joined ids and the place where each row starts, with the end."""
    data = np.ascontiguousarray(ids, dtype="<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(at) - 1, [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(data)]
    )


def with_end_id(ids: np.ndarray, at: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The same rows, each followed by ``end_id``, unless that is None."""
    if end_id is None:
        return ids, at
    return np.insert(ids, at[1:], end_id), at + np.arange(len(at))
