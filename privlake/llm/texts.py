"""Arrow text columns as flat byte arrays, the shared input form of the
vectorised text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are processed in blocks of about this many bytes (one whole row at
#: least), so that temporary arrays stay small whatever the batch holds.
BLOCK_BYTES = 1 << 20

#: Odd multiplier of the polynomial span hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive rows as (UTF-8 bytes, row offsets); a null text is empty."""
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, ends, body = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(body, np.uint8) if body and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def plain_texts(texts: pa.Array) -> Iterator[str]:
    """The rows as Python strings, one at a time; a null text is empty."""
    for text in texts:
        yield text.as_py() or ""


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-byte values for each row."""
    total = np.zeros(len(values) + 1, np.result_type(values, np.int64))
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes that don't cross rows: starts, ends and rows."""
    edge = np.zeros(len(inside) + 1, np.bool_)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hash of each span, from one prefix sum over the bytes."""
    power = np.full(len(data) + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    inverse = np.full(len(data) + 1, _INVERSE, np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse)
    hashed = (total[ends] - total[starts]) * inverse[starts]
    hashed ^= hashed >> np.uint64(32)
    return hashed * np.uint64(0xD6E8FEB86659FD93)


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For spans that lie end to end, the first of each distinct one, and for
    each span which of these it equals.  Hashes propose equal spans and their
    bytes decide: a span unlike the one it was taken for counts as distinct."""
    _, first, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes = ends - starts
    other = starts[first][number]
    alike = sizes == sizes[first][number]
    shift = np.repeat(np.where(alike, other - starts, 0), sizes)
    differs = data != data[np.arange(len(data)) + shift]
    unlike = np.flatnonzero(~alike | (sums_by_row(differs, np.append(starts, len(data))) > 0))
    number[unlike] = len(first) + np.arange(len(unlike))
    return np.append(first, unlike), number


def repeats_by_row(hashed: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row, how many of its spans equal another span counted before."""
    bits = max(1, int(n_rows - 1).bit_length())
    keys = (rows.astype(np.uint64) << np.uint64(64 - bits)) | (hashed >> np.uint64(bits))
    keys.sort()
    again = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount((again >> np.uint64(64 - bits)).astype(np.int64), minlength=n_rows)
