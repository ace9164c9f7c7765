"""Packs: the documents of neighbouring rows, handled together as arrays.

A pack travels through Spark as one row, its arrays compressed in one binary
value. Array code then works on some megabytes at a time, and a shuffle moves
few rows however many words or tokens they hold.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


#: Stands for a missing id: no id is larger.
NO_ID = np.iinfo(np.int64).max


def packed_id(id_col: str) -> Column:
    """Whole-number ids without nulls, for arrays."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID)))


def real_id(id_col: str) -> Column:
    """Undoes packed_id()."""
    return F.when(F.col(id_col) != F.lit(int(NO_ID)), F.col(id_col))


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays as one value: how many, then each one's type and compressed size,
    then their contents."""
    import zstandard

    parts = [zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(a).tobytes()) for a in arrays]
    header = b"".join(struct.pack("<3sQ", a.dtype.str.encode(), len(p)) for a, p in zip(arrays, parts, strict=True))
    return bytes([len(arrays)]) + header + b"".join(parts)


def unpack_arrays(content: bytes) -> list[np.ndarray]:
    import zstandard

    at, arrays = 1 + 11 * content[0], []
    for kind, size in struct.iter_unpack("<3sQ", content[1:at]):
        arrays.append(np.frombuffer(zstandard.ZstdDecompressor().decompress(content[at : at + size]), kind.decode()))
        at += size
    return arrays


def narrow(values: np.ndarray) -> np.ndarray:
    """Unsigned numbers in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def gather(batches: Iterator[pd.DataFrame], pack_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of neighbouring rows, about ``pack_bytes`` at a time. A
    text is never divided."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids.append(doc_id)
            texts.append(text)
            size += len(text) + 1
            if size >= pack_bytes:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The members of all ranges of these starts and sizes, joined."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each part that unsigned keys are dealt to, and their places."""
    group = keys % keys.dtype.type(parts)
    order = np.argsort(group, kind="stable")
    new = group_starts(group[order])
    for rows in np.split(order, new[1:]) if len(order) else []:
        yield int(group[rows[0]]), rows
