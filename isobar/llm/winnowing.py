"""Document fingerprints by winnowing.

Every run of k characters is hashed; of each window of w hashes the smallest is
kept, the rightmost of equal ones, with its position.  Two texts that share a
passage of at least w + k - 1 characters share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from isobar.llm.columns import with_values

GRAM = 12
WINDOW = 24
FACTOR = 0x9E3779B97F4A7C15


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """32-bit hashes of every run of ``gram`` characters; one of the whole text if it is shorter."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    gram = min(gram, len(codes))
    if not gram:
        return np.empty(0, np.uint32)
    # Hashes of runs of 1, 2, 4, ... characters, put together by the bits of ``gram``.
    factor, piece, size = FACTOR, codes * np.uint64(FACTOR), 1
    total, covered, count = None, 0, len(codes) - gram + 1
    while True:
        if gram & size:
            part = piece[covered : covered + count]
            total = part.copy() if total is None else total * np.uint64(factor) + part
            covered += size
        if size * 2 > gram:
            break
        piece = piece[:-size] * np.uint64(factor) + piece[size:]
        factor, size = factor * factor % 2**64, size * 2
    total ^= total >> np.uint64(29)
    return (total * np.uint64(FACTOR) >> np.uint64(32)).astype(np.uint32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, positions`` of the fingerprint, in text order."""
    hashes = gram_hashes(text, gram)
    if not len(hashes):
        return hashes, np.empty(0, np.int64)
    # The smallest hash first, then the rightmost position.
    ranked = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)[::-1]
    window = min(window, len(ranked))
    smallest, size = ranked, 1
    while size * 2 <= window:
        smallest, size = np.minimum(smallest[:-size], smallest[size:]), size * 2
    rest = window - size
    if rest:
        smallest = np.minimum(smallest[:-rest], smallest[rest:])
    chosen = smallest[np.r_[True, smallest[1:] != smallest[:-1]]]
    positions = len(hashes) - 1 - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return (chosen >> np.uint64(32)).astype(np.uint32), positions


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two fingerprints' distinct hashes, 0 to 1; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def fingerprinted(docs: DataFrame, column: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``prints``, an array of (hash, position) over each whole text (null: empty)."""
    kind = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("position", T.LongType())]))

    def make():
        def run(texts: list) -> pa.Array:
            found = [winnow(text or "", gram, window) for text in texts]
            offsets = np.cumsum([0, *(len(h) for h, _ in found)], dtype=np.int32)
            hashes = np.concatenate([np.empty(0, np.int64), *(h.astype(np.int64) for h, _ in found)])
            positions = np.concatenate([np.empty(0, np.int64), *(p for _, p in found)])
            pairs = pa.StructArray.from_arrays([pa.array(hashes), pa.array(positions)], ["hash", "position"])
            return pa.ListArray.from_arrays(pa.array(offsets), pairs)

        return run

    return with_values(docs, column, "prints", kind, make)


def compared(docs: DataFrame, column: str, others: list[str]) -> DataFrame:
    """``docs`` without its text columns, with fingerprints and their likeness.

    Adds ``<name>_fingerprint`` for ``column`` and each of ``others``, the hashes in
    text order as eight hexadecimal digits each, ``<name>_positions``, the character
    at which each hash's run starts, and ``like_<other>``, 0 to 1.
    Texts that follow each other in a column are fingerprinted once.  Null texts count
    as empty.  Columns that already have one of these names are replaced; all others
    pass through.
    """
    texts = [column, *others]
    added = [T.StructField(f"{c}_fingerprint", T.StringType()) for c in texts]
    added += [T.StructField(f"{c}_positions", T.ArrayType(T.IntegerType())) for c in texts]
    added += [T.StructField(f"like_{c}", T.DoubleType()) for c in others]
    kept = [f for f in docs.schema.fields if f.name not in {*texts, *(a.name for a in added)}]
    kinds = [*[pa.string()] * len(texts), *[pa.list_(pa.int32())] * len(texts), *[pa.float64()] * len(others)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints_of = lru_cache(maxsize=2 * len(texts))(winnow)
        for batch in batches:
            found: list[list] = [[] for _ in added]
            for row in zip(*(batch.column(c).to_pylist() for c in texts), strict=True):
                prints, positions = zip(*(prints_of(text or "") for text in row), strict=True)
                values = [p.astype(">u4").tobytes().hex() for p in prints]
                values += [p.astype(np.int32) for p in positions]
                values += [likeness(prints[0], p) for p in prints[1:]]
                for cells, value in zip(found, values, strict=True):
                    cells.append(value)
            arrays = [pa.array(cells, kind) for cells, kind in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *arrays], [f.name for f in (*kept, *added)]
            )

    return docs.mapInArrow(run, T.StructType([*kept, *added]))
