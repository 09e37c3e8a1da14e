"""Arrow arrays of long values."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def packed(values: Iterable[bytes | None], kind: pa.DataType) -> pa.Array:
    """A binary or string array (of UTF-8 bytes). Each value is copied to its place at once, so that no list holds them all."""
    data, ends, present = bytearray(), [0], []
    for value in values:
        data += value or b""
        ends.append(len(data))
        present.append(value is not None)
    valid = None if all(present) else pa.py_buffer(np.packbits(present, bitorder="little"))
    return pa.Array.from_buffers(kind, len(present), [valid, pa.py_buffer(np.array(ends, "<i4")), pa.py_buffer(data)])
