"""Near-duplicates by SimHash fingerprints, found with BK-trees.

Two 64-bit fingerprints that differ in at most r bits agree in at least m of
r + m blocks of bits.  So each distinct fingerprint goes to one shard for every
choice of m blocks, that of its value there, and has all its neighbours in these
shards.  A larger corpus takes a larger m, which makes more and smaller shards.
A BK-tree over the shard finds them: a node's children are keyed by their
Hamming distance to it, and a search at distance d follows only the edges from
d - r to d + r.  A shard returns its groups as stars, never all pairs; the
stars are then joined across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.columns import stored, with_values

BITS = 64
HASH_SEED = 42
HASHED_AT_ONCE = 100_000
PAIRS_AT_ONCE = 500_000
SEARCHED_AT_ONCE = 200_000
CROWDED = 128


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash over the XXH64 of every run of ``words`` words, as a signed 64-bit integer.

    A-Z count as a-z; words are separated by ASCII white space.  A shorter text is
    one shingle; a text without words has fingerprint 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    if len(parts) <= words:
        shingles = iter([b" ".join(parts)])
    else:
        shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)), strict=False))
    n = max(1, len(parts) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, HASHED_AT_ONCE):
        octets = hashes[at : at + HASHED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprinted(docs: DataFrame, words: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text."""
    return with_values(docs, "text", name, T.LongType(), lambda: lambda texts: [fingerprint(t, words) for t in texts])


class Trees:
    """BK-trees over distinct fingerprints, one for each group of the input.

    Every fingerprint is a node, numbered by position.  The first of a group is
    its root; the others are dealt by distance to it, and so on in each child.
    """

    def __init__(self, prints: np.ndarray, groups: np.ndarray):
        # Unsigned, since numpy counts the bits of a signed number's absolute value.
        prints = self.prints = prints.astype(np.int64).view(np.uint64)
        parents, distances, nodes = [], [], []
        self.root = np.empty(len(prints), np.int64)
        left, key = np.arange(len(prints)), groups
        top = True
        while len(left):
            order = np.argsort(key, kind="stable")
            left, key = left[order], key[order]
            first = np.r_[True, key[1:] != key[:-1]]
            node = left[first][np.cumsum(first) - 1]
            if top:
                self.root[left] = node
            else:
                parents.append(key[first] // (BITS + 1))
                distances.append(key[first] % (BITS + 1))
                nodes.append(left[first])
            left, node = left[~first], node[~first]
            key = node * (BITS + 1) + np.bitwise_count(prints[left] ^ prints[node])
            top = False
        parent, self.distance, self.child = (np.concatenate([np.empty(0, np.int64), *x]) for x in (parents, distances, nodes))
        order = np.argsort(parent, kind="stable")
        self.distance, self.child = self.distance[order], self.child[order]
        self.start = np.searchsorted(parent[order], np.arange(len(prints) + 1))

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs within ``radius``, each once, in bounded portions."""
        everyone = np.arange(len(self.prints))
        waiting = [(everyone[i : i + PAIRS_AT_ONCE], self.root[i : i + PAIRS_AT_ONCE]) for i in range(0, len(everyone), PAIRS_AT_ONCE)]
        while waiting:
            query, node = waiting.pop()
            apart = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = (apart <= radius) & (node < query)
            if near.any():
                yield query[near], node[near]
            count = self.start[node + 1] - self.start[node]
            edge = np.repeat(self.start[node] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
            query, apart = np.repeat(query, count), np.repeat(apart, count)
            # A node's descendants all have higher numbers, and a pair is found from its higher one.
            follow = (np.abs(self.distance[edge] - apart) <= radius) & (self.child[edge] < query)
            query, node = query[follow], self.child[edge[follow]]
            waiting += [(query[i : i + PAIRS_AT_ONCE], node[i : i + PAIRS_AT_ONCE]) for i in range(0, len(query), PAIRS_AT_ONCE)]


def joined(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The lowest-numbered member of each item's group."""
    top = np.arange(n)
    for a, b in links:
        while True:
            a, b = top[a], top[b]
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(top, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(higher := top[top], top):
                top = higher
    return top


def blocks_to_agree(count: int, radius: int) -> int:
    """In how many blocks the members of a shard agree, so that ``count`` random fingerprints leave few in each."""
    agree = 1
    while count >> (BITS * agree // (radius + agree)) > CROWDED:
        agree += 1
    return agree


def shard_masks(radius: int, agree: int) -> list[int]:
    """The bits of every choice of ``agree`` among ``radius + agree`` blocks, as signed integers."""
    edges = [BITS * i // (radius + agree) for i in range(radius + agree + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = map(sum, combinations(blocks, agree))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``fingerprint, task`` of rows sorted by task, in portions that hold every task whole."""
    values, tasks = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
        tasks = np.concatenate([tasks, batch.column("task").to_numpy()])
        if len(tasks) >= SEARCHED_AT_ONCE:
            end = np.searchsorted(tasks, tasks[-1])
            if end:
                yield values[:end], tasks[:end]
                values, tasks = values[end:], tasks[end:]
    if len(tasks):
        yield values, tasks


def shard_stars(prints: DataFrame, radius: int, most: int = 20_000, agree: int = 1) -> DataFrame:
    """Links ``a, b`` that join all of ``prints`` (``fingerprint``) within ``radius`` bits.

    The members of a shard agree in ``agree`` blocks.  A shard above ``most``
    fingerprints is split into parts, and every two parts meet in one task, so no
    pair is missed and no task holds the whole shard.
    """
    shards = [
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
        for i, mask in enumerate(shard_masks(radius, agree))
    ]
    dealt = prints.select("fingerprint", F.explode(F.array(*shards)).alias("shard"))
    large = dealt.groupBy("shard").count().where(F.col("count") > most)
    large = large.select("shard", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.hash("fingerprint"), parts)
    met = (
        dealt.join(large, "shard", "left")
        .select("fingerprint", "shard", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("fingerprint", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, tasks in whole_tasks(batches):
            top = joined(len(values), Trees(values, tasks).links(radius))
            other = np.flatnonzero(top != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays([pa.array(values[other]), pa.array(values[top[other]])], ["a", "b"])

    return met.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is one of its nodes.

    Each round puts the nodes in a new random order, moves every node to its lowest
    neighbour and drops links that have become loops.  In a random order about half
    the nodes of a chain remain, so the number of rounds grows with the logarithm of
    the longest chain.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = stored(both, "links")
    names = stored(both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")), "components")
    turn = 0
    while not both.isEmpty():
        turn += 1
        own, other = (F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("place"), F.col(c).alias("node")) for c in ("a", "b"))
        lowest = both.groupBy("a").agg(F.min(other).alias("other")).select("a", F.least(own, "other")["node"].alias("to"))
        lowest = stored(lowest, "lowest-neighbours")
        names = stored(
            names.join(lowest, names["component"] == lowest["a"], "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            "components",
        )
        moved = both.join(lowest, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
        moved = moved.join(lowest, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
        both = stored(moved.where("a <> b").distinct(), "links")
    return names


def near_groups(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """``fingerprints`` (``doc_id, fingerprint``) with ``component`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits.
    ``component`` is one of the fingerprints that links reach, the same for the whole
    group and for no other; ``component_id`` is the smallest ``doc_id`` there, which
    groups share if ids repeat or are null.
    """
    distinct = stored(fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    stars = shard_stars(distinct.select("fingerprint"), radius, agree=blocks_to_agree(distinct.count(), radius))
    found = connected(stars).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(found, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("fingerprint", "component", "component_id"), "near-groups")
    return fingerprints.join(named, "fingerprint")


def without_near_copies(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Null and empty texts form one group.  Each group keeps exactly one row, also if
    several of its rows have this ``doc_id``, if other groups have it too, or if all
    its ids are null.
    """
    kept = [F.col(c) for c in docs.columns]
    rows = docs.select(F.struct(*kept).alias("doc"), "text", F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    rows = stored(fingerprinted(rows, words).drop("text"), "fingerprinted-documents")
    small = rows.select("row", "doc_id", "fingerprint")
    groups = near_groups(small, radius)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    stays = first.groupBy("component").agg(F.min("row").alias("row"))
    if_other = small.join(stays.select("row"), "row", "left_anti")
    return rows.join(if_other.select("row"), "row", "left_anti").select("doc.*")
