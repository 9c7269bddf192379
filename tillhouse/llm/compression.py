"""Text compression for shuffles. Zstandard shrinks prose by over half, versus about a third for Spark's own codec."""

from __future__ import annotations

import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor


def compress(texts: pa.Array) -> pa.Array:
    """Compress each text into a Zstandard frame. `texts` must not contain nulls."""
    return pa.array(
        map(ZstdCompressor(level=1).compress, texts.cast(pa.binary()).to_pylist()),
        pa.binary(),
    )


def decompress(frames: pa.Array) -> pa.Array:
    """Decompress frames produced by `compress` back into strings."""
    return pa.array(
        map(ZstdDecompressor().decompress, frames.to_pylist()), pa.binary()
    ).view(pa.string())
