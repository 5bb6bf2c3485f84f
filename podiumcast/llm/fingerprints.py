"""Fingerprint documents by their content-defined chunks.

A rolling gear hash decides where a text is cut, so an insertion moves only the
cuts around it and the other chunks stay the same.  Chunk sizes are normalised:
before the usual size a cut needs a rarer hash than after it.  A fingerprint is
the set of the chunks' digests with their lengths, and one text is contained in
another to the share of its length whose chunks both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Chunk sizes in bytes.
SMALLEST, USUAL, LARGEST = 16, 64, 256
# Bits that must be zero at a cut, before and after the usual size.
RARE_BITS, COMMON_BITS = 8, 4

LENGTH_BITS = 12
BLOCK = 1 << 20

# The gear table: one random 32-bit number for each byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32)
# A 32-bit gear hash has forgotten what stands 32 bytes back.
MEMORY = 32


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: each byte's number, doubled once for each
    byte since.  Sums over 1, 2, 4 and so on bytes are built from one another."""
    hashes = GEAR[data]
    span = 1
    while span < MEMORY:
        wider = hashes.copy()
        wider[span:] += hashes[:-span] << np.uint32(span)
        hashes, span = wider, 2 * span
    return hashes


def possible_cuts(data: bytes) -> Iterator[tuple[int, bool]]:
    """Ends of possible chunks, each with whether its hash is a rare one."""
    common, rare = (np.uint32((1 << 32) - (1 << (32 - bits))) for bits in (COMMON_BITS, RARE_BITS))
    for start in range(0, len(data), BLOCK):
        before = min(start, MEMORY)
        block = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - start) + before, start - before)
        hashes = gear_hashes(block)[before:]
        at = np.flatnonzero(hashes & common == 0)
        yield from zip((at + start + 1).tolist(), (hashes[at] & rare == 0).tolist())


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks end: at possible cuts, or at the largest size without any."""
    ends, start = [], 0
    for cut, rare in possible_cuts(data):
        while cut - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if cut - start >= (SMALLEST if rare else USUAL):
            start = cut
            ends.append(start)
    while len(data) - start > LARGEST:
        start += LARGEST
        ends.append(start)
    if start < len(data):
        ends.append(len(data))
    return ends


def chunk_set(text: str | None) -> list[int]:
    """The distinct chunks of a text, sorted: the digest above, the length in the
    lowest ``LENGTH_BITS`` bits.  Empty for a null or empty text."""
    data = (text or "").encode()
    ends = chunk_ends(data)
    return sorted({(xxhash.xxh3_64_intdigest(data[a:b]) >> (LENGTH_BITS + 1) << LENGTH_BITS) | (b - a)
                   for a, b in zip([0, *ends], ends)})


def fingerprint(text: Column) -> Column:
    """The chunk set of each text, as an array of numbers."""

    @F.pandas_udf("array<long>")
    def chunked(texts: pd.Series) -> pd.Series:
        return pd.Series([chunk_set(t) for t in texts], dtype=object)

    return chunked(text)


def _length(chunks: Column) -> Column:
    return F.aggregate(chunks, F.lit(0).cast("long"), lambda total, c: total + c.bitwiseAND((1 << LENGTH_BITS) - 1))


def containment(of: Column, within: Column) -> Column:
    """The share of one fingerprint's length that another holds too, 0 to 1.
    An empty fingerprint is contained in an empty one alone."""
    return F.when(F.size(of) == 0, (F.size(within) == 0).cast("double")).otherwise(
        _length(F.array_intersect(of, within)) / _length(of))


def fingerprint_text(chunks: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each chunk."""
    return F.array_join(F.transform(chunks, lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))), "")
