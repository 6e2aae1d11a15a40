"""Whole numbers packed into one binary value, for tables that hold an array per block of rows."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress numbers from 0 to 2**32 - 1.

    Bytes of one rank stand together, so the high bytes, mostly zeros, cost next to nothing.
    """
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given, as int64."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
