"""Exact deduplication as a stream with keyed state on disk.

Documents land as files.  A streaming aggregation keeps one small state row
per text digest, without expiry: the document that stays, the row where the
text can be read again (its locator) and the number of arrivals.  The state
lives in RocksDB and is checkpointed, so arrivals of later runs meet the
texts of earlier ones.  Where a digest has several arrivals, their full texts
are compared with the one at the locator before they count as copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.columns import run_folder, stored, whole_text

ARRIVAL = T.StructType(
    [
        T.StructField("row", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("digest", T.StringType()),
    ]
)
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this every one of many small stores reserves megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
COMPARED_AT_ONCE = 1000
#: A text is common if it makes up more than this part of all rows, so at most 1000 texts are.
COMMON = 1 / 1000


def sha256_digest(text: F.Column) -> F.Column:
    """Lowercase hexadecimal SHA-256 of the text in UTF-8."""
    return F.sha2(text, 256)


def land(docs: DataFrame, folder: str, digest: Callable[[F.Column], F.Column] = sha256_digest) -> None:
    """Append documents to the landing folder, each with a row number and its digest.

    All columns are kept inside one struct, so none can clash with those added.
    Row numbers start at the folder's next free block of 2^50.
    """
    spark = docs.sparkSession
    last = -1
    if _exists(spark, folder):
        last = spark.read.schema(ARRIVAL).parquet(folder).agg(F.max("row")).first()[0]
        last = -1 if last is None else last >> 50
    docs.select(
        (F.monotonically_increasing_id() + F.lit((last + 1) << 50)).alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(whole_text()).alias("digest"),
        F.struct(*docs.columns).alias("doc"),
    ).write.mode("append").parquet(folder)


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def follow(spark: SparkSession, landing: str, state: str, files_per_batch: int = 10_000) -> DataFrame:
    """Take in what has landed since the last call; return the state of every digest.

    ``state`` holds the stream's checkpoint and the changed groups of each batch.
    A batch that is repeated after a stop replaces what it wrote before.
    """
    arrivals = spark.readStream.schema(ARRIVAL).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    groups = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"),
        F.min("row").alias("locator"),
        F.count("*").alias("group_size"),
    )
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(lambda changed, n: changed.write.mode("overwrite").parquet(f"{state}/groups/batch={n}"))
            .start()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    schema = T.StructType([*groups.schema.fields, T.StructField("batch", T.LongType())])
    if not _exists(spark, f"{state}/groups"):
        return spark.createDataFrame([], groups.schema)
    changes = spark.read.schema(schema).parquet(f"{state}/groups")
    latest = changes.groupBy("digest").agg(F.max(F.struct("batch", "keep", "locator", "group_size")).alias("last"))
    return latest.select("digest", "last.keep", "last.locator", "last.group_size")


def _with_groups(rows: DataFrame, groups: DataFrame, common: float) -> DataFrame:
    """``rows`` joined with their digest's group.

    Groups of more than ``common`` rows are few, so they are broadcast and their
    rows stay where they are; only the rows of small groups are shuffled by digest.
    Small groups are as many as the corpus has texts, so they are merged, never broadcast.
    """
    large = F.broadcast(groups.where(F.col("group_size") > common))
    others = rows.join(large.select("digest"), "digest", "left_anti")
    small = groups.where(F.col("group_size") <= common).hint("merge")
    return rows.join(large, "digest").unionByName(others.join(small, "digest"))


def _unequal(landed: DataFrame, groups: DataFrame, common: float) -> DataFrame:
    """Digests that cover texts other than the one at the locator.

    The text at the locator is repeated for every thousand arrivals of a digest,
    so that the comparison of a very large group spreads over many tasks.
    """
    repeated = groups.where("group_size > 1").select(
        "digest", "locator", "group_size", (F.floor(F.col("group_size") / COMPARED_AT_ONCE) + 1).alias("parts")
    )
    texts = landed.select("row", "digest", whole_text("doc.text").alias("text"))
    texts = stored(_with_groups(texts, repeated, common), "repeated-texts")
    original = texts.where("row = locator").select(
        "digest", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("text").alias("original")
    )
    arrived = texts.where("row <> locator").select("digest", F.expr("pmod(row, parts)").alias("part"), "text")
    return arrived.join(original, ["digest", "part"]).where("text <> original").select("digest").distinct()


def copies(landed: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per landed document: ``row, doc_id, digest, keep_id, group_size, kept``.

    Of equal texts the row with the largest ``doc_id`` stays (null is smallest;
    of repeated ids the last row).  A digest shared by unequal texts is split by
    the texts themselves.
    """
    groups = stored(groups, "text-groups")
    common = COMMON * (groups.agg(F.sum("group_size")).first()[0] or 0)
    unequal = stored(_unequal(landed, groups, common), "unequal-digests")
    result = _with_groups(landed.select("row", "doc_id", "digest"), groups, common)
    if not unequal.isEmpty():
        texts = landed.select("row", "doc_id", "digest", whole_text("doc.text").alias("text")).join(
            unequal, "digest", "left_semi"
        )
        by_text = texts.groupBy("text").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"),
            F.min("row").alias("locator"),
            F.count("*").alias("group_size"),
        )
        split = texts.join(stored(by_text, "groups-by-text"), "text").select(*result.columns)
        result = result.join(unequal, "digest", "left_anti").unionByName(split)
    return result.select(
        "row",
        "doc_id",
        "digest",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
    )


def find_copies(
    docs: DataFrame, digest: Callable[[F.Column], F.Column] = sha256_digest
) -> tuple[DataFrame, DataFrame]:
    """Run ``docs`` through a fresh stream; return the landed rows and ``copies`` of them.

    Null texts count as empty.  An empty table gives empty results.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-copies")
    land(docs, f"{folder}/landing", digest)
    schema = T.StructType([*ARRIVAL.fields, T.StructField("doc", docs.schema)])
    landed = spark.read.schema(schema).parquet(f"{folder}/landing")
    return landed, copies(landed, follow(spark, f"{folder}/landing", f"{folder}/state"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text: the one with the largest ``doc_id``."""
    landed, found = find_copies(docs)
    return landed.join(found.where("not kept").select("row"), "row", "left_anti").select("doc.*")
