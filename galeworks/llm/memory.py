"""Memory of Python workers, which live on from stage to stage."""

from __future__ import annotations

import ctypes

import pyarrow as pa

# glibc keeps freed memory for itself until it is told to trim; other C libraries have no such call.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give memory that this worker has freed back to the system."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
