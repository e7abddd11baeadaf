"""Arrow batches cut by their size, so that memory in a Python worker does not depend on how long texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def parts(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Successive rows of ``batch`` with up to about ``most_bytes`` in ``column`` together; a longer value comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    upto, first = np.cumsum(sizes), 0
    while first < batch.num_rows:
        before = upto[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(upto, before + most_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last
