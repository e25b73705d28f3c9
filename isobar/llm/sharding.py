"""Place documents on shards through a lookup table that the shards fill in turn.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns; each claims the first slot of its order that is
still free.  All shards end up with nearly the same number of slots, and when
one goes, most slots keep their shard.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.columns import run_folder

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard's index for every slot.  ``slots`` is prime and above the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards")
    hashes = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(h[:8], "big") % slots for h in hashes]
    step = [int.from_bytes(h[8:16], "big") % (slots - 1) + 1 for h in hashes]
    owner = np.full(slots, -1, dtype=np.int32)
    for claimed in range(slots):
        shard = claimed % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + step[shard]) % slots
        owner[position[shard]] = shard
    return owner


def placed(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, looked up by the hash of ``key``.

    The table has ``slots`` rows whatever the data, so it is always broadcast.
    Equal keys share a shard, null keys too.  Columns named slot or shard are replaced.
    """
    spark = docs.sparkSession
    owners = lookup_table(shards, slots).tolist()
    table = spark.createDataFrame([(i, shards[o]) for i, o in enumerate(owners)], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return docs.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot", "left")


def written(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` written whole to the shared folder, one folder per shard, and read back with ``shard``.

    Rows are brought together by shard first, so that a shard has few files; large
    shards are split over several tasks.
    """
    path = run_folder(docs.sparkSession, "shards")
    rows = placed(docs, shards, key, slots).drop("slot").hint("rebalance", F.col("shard"))
    rows.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)
