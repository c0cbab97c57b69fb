"""Words and word runs shared by the text operators.

A word is a run of letters and digits, in lower case.  Text is split and
hashed by Spark's own functions; the numpy helpers work on the flat values
and row offsets of an Arrow list column, so no Python loop runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The words of a text; none for null or a text without letters and digits."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.filter(parts, lambda word: word != "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash for each word of a text."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the offset at which each row starts (plus the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy()
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    return values.to_numpy(zero_copy_only=False).view(np.uint64), offsets.astype(np.int64) - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order looks random."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def shingles(values: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words.

    A row with fewer words has one shingle made of all of them; an empty row has none.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= width, lengths - width + 1, (lengths > 0).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    present = np.repeat(np.minimum(lengths, width), counts)
    total = np.zeros(len(starts), np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    for step in range(width):
        word = values[np.minimum(starts + step, max(len(values) - 1, 0))] if len(values) else total
        total = np.where(step < present, (total + word) * factor, total)
    return mixed(total), ends


# A-Z in lower case; every other ASCII character that is neither letter nor digit becomes a blank.
_ASCII_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def ascii_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.translate(_ASCII_WORDS).split() if text else []
