"""Groups vectors around centroids, reading few of them one by one.

Vectors are put on an integer grid, so every sum is exact, and sorted along a Hilbert
curve, which keeps near ones together.  Blocks of consecutive vectors carry a zone map: the
least and greatest value of every component, with the vectors' number and sum.  The
distances from a centroid to the nearest and farthest point of that box tell which centroids can
be nearest to any vector of the block.  Where only one is left, the block counts as a
whole; otherwise its vectors are compared with those that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.columns import stored

BLOCK_VECTORS = 256
CURVE_BITS = 4
#: Components are held within this bound, so that squared distances of up to 1024 of them fit a long.
GREATEST = 1 << 25


def on_grid(vectors: DataFrame, key: str, column: str, size: int, scale: int = 1024) -> DataFrame:
    """``key, cell``: each component times ``scale``, rounded down.

    Vectors of another length than ``size`` and those with null or non-finite components are left out; values
    beyond ``GREATEST`` count as ``GREATEST``.
    """
    vector = F.col(column).cast("array<double>")
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    bound = F.lit(float(GREATEST))
    cell = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * scale, bound), -bound)))
    return vectors.where((F.size(vector) == size) & fine).select(F.col(key).alias("key"), cell.cast("array<int>").alias("cell"))


def curve_position(steps: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point on a Hilbert curve, as bytes in ascending order.

    ``steps`` has a row per point and integers below ``2**bits``.  Works through the bits from the highest: the part
    of the cube that holds a point decides how the curve is turned within that part.
    """
    x = steps.astype(np.uint32).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        low = np.uint32(bit - 1)
        for axis in x:
            high = (axis & np.uint32(bit)) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & np.uint32(bit), np.uint32(bit - 1), np.uint32(0))
        bit >>= 1
    x ^= turn
    planes = [(x >> np.uint32(b)) & np.uint32(1) for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def matrix(cells: pa.Array, size: int) -> np.ndarray:
    """The vectors of a list column as rows."""
    return cells.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def zone_maps(cells: DataFrame, size: int) -> DataFrame:
    """Blocks of vectors (``key, cell``) that lie near each other, with what is known of each block as a whole.

    Equal vectors are spread by their keys, so many copies of one don't meet in one task.
    """
    ends = cells.agg(F.min(F.array_min("cell")), F.max(F.array_max("cell"))).first()
    least, span = ends[0] or 0, (ends[1] or 0) - (ends[0] or 0) + 1
    key_type = cells.schema["key"].dataType

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = (matrix(batch.column("cell"), size) - least) * (1 << CURVE_BITS) // span
            places = [row.tobytes() for row in curve_position(steps, CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())], ["key", "cell", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(first, BLOCK_VECTORS)
                cell = matrix(part.column("cell"), size)
                known = [cell.min(0).tolist(), cell.max(0).tolist(), cell.sum(0).tolist()]
                columns = [pa.array([part.column("key").to_pylist()], pa.list_(part.column("key").type))]
                columns += [pa.array([cell.astype(np.int32).tobytes()], pa.binary())]
                columns += [pa.array([values], pa.list_(pa.int64())) for values in known]
                yield pa.RecordBatch.from_arrays(columns, ["keys", "cells", "low", "high", "total"])

    placed = cells.mapInArrow(place, T.StructType([*cells.schema.fields, T.StructField("place", T.BinaryType())]))
    near = placed.repartitionByRange("place", "key").sortWithinPartitions("place", "key").select("key", "cell")
    longs = T.ArrayType(T.LongType())
    schema = T.StructType(
        [T.StructField("keys", T.ArrayType(key_type)), T.StructField("cells", T.BinaryType())]
        + [T.StructField(c, longs) for c in ("low", "high", "total")]
    )
    return stored(near.mapInArrow(pack, schema), "vector-blocks")


@dataclass(frozen=True)
class Block:
    keys: pa.Array
    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def blocks_of(batch: pa.RecordBatch, size: int) -> Iterator[Block]:
    maps = [matrix(batch.column(c), size) for c in ("low", "high", "total")]
    for i in range(batch.num_rows):
        cells = np.frombuffer(batch.column("cells")[i].as_buffer(), np.int32).reshape(-1, size).astype(np.int64)
        yield Block(batch.column("keys")[i].values, cells, *(m[i] for m in maps))


def candidates(block: Block, centroids: np.ndarray) -> np.ndarray:
    """The numbers of all centroids that can be nearest to some vector of the block."""
    below, above = block.low - centroids, centroids - block.high
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def assign(block: Block, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number on ties, and its squared distance."""
    near = candidates(block, centroids)
    distances = np.stack([((block.cells - centroids[c]) ** 2).sum(1) for c in near])
    best = distances.argmin(0)
    return near[best], distances[best, np.arange(len(best))]


def moved(blocks: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The mean of the vectors nearest to each centroid, rounded down; centroids without vectors stay."""
    size, k = len(centroids[0]), len(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = np.array(centroids, np.int64)
        n, total = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            for block in blocks_of(batch, size):
                near = candidates(block, points)
                if len(near) == 1:
                    n[near[0]] += len(block.cells)
                    total[near[0]] += block.total
                    continue
                cluster, _ = assign(block, points)
                for c in near:
                    members = block.cells[cluster == c]
                    n[c] += len(members)
                    total[c] += members.sum(0)
        used = np.flatnonzero(n)
        columns = [pa.array(used, pa.int32()), pa.array(n[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    sums = blocks.mapInArrow(run, "cluster int, n long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(str(i)) for i in range(size)]
    after = list(centroids)
    for row in sums.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).collect():
        after[row["cluster"]] = [int(row[str(i)]) // row["n"] for i in range(size)]
    return after


def settled(blocks: DataFrame, centroids: list[list[int]], rounds: int) -> list[list[int]]:
    """The centroids after ``rounds`` rounds, or as soon as none moves any more."""
    for _ in range(rounds if centroids else 0):
        before, centroids = centroids, moved(blocks, centroids)
        if centroids == before:
            break
    return centroids


def assigned(blocks: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``key, cluster, distance``: the nearest centroid of every vector and its squared distance.

    Repeated vectors and keys keep all their rows; without vectors there are none.
    """
    key_type = blocks.schema["keys"].dataType.elementType
    schema = T.StructType(
        [T.StructField("key", key_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = np.array(centroids, np.int64)
        for batch in batches:
            for block in blocks_of(batch, points.shape[1]):
                cluster, distance = assign(block, points)
                yield pa.RecordBatch.from_arrays([block.keys, pa.array(cluster, pa.int32()), pa.array(distance)], schema.names)

    return blocks.mapInArrow(run, schema)
