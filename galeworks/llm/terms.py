"""Words made of digits, letters and all characters beyond ASCII, in lower case."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

import pyarrow as pa
import pyarrow.compute as pc

# All ASCII characters but digits and letters stand between words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_IN_WORDS = (string.digits + string.ascii_letters).encode()
# What each byte of a UTF-8 text becomes: A-Z lower case, other ASCII signs a space.
_BYTES = bytes(ord(chr(b).lower()) if b in _IN_WORDS else b if b > 127 else 32 for b in range(256))


def term_column(text: Column | str) -> Column:
    """All words of a text in order, with repeats. Only A-Z are lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, BETWEEN), lambda w: w != "")


def term_lists(texts: pa.Array) -> pa.Array:
    """The same words of each text in an Arrow array of strings; blanks may be among them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, characters = texts.buffers()
    plain = pa.py_buffer((characters.to_pybytes() if characters else b"").translate(_BYTES))
    lowered = pa.LargeStringArray.from_buffers(len(texts), ends, plain, offset=texts.offset)
    return pc.split_pattern(lowered, " ")
