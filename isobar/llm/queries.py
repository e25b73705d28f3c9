"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``.  Texts, spans and token ids are
summarised by digests, so that results of different runs can be compared.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import (
    byte_pairs,
    exact_copies,
    fill_middle,
    language_model,
    mixing,
    page_text,
    quality_rules,
    secret_spans,
    sharding,
    simhash,
    toxicity,
    vector_clusters,
)
from isobar.llm.columns import stored

RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = [f"shard-{i:03d}" for i in range(256)]
TOXIC_FROM = 0.7
GOOD_FROM = 0.5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def held_out() -> F.Column:
    """A third of the documents, by their id, whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    _, found = exact_copies.find_copies(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    texts = documents(spark, data_dir).select("doc_id", "text")
    return byte_pairs.encoded(texts, rank_file(), back=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    sized = mixing.measured(documents(spark, data_dir).select("doc_id", "source", "text")).drop("text")
    sized = stored(sized, "mix-sizes")
    return mixing.times_taken(sized, mixing.mix_plan(sized)).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_times")).alias("taken"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return page_text.extracted(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    texts = documents(spark, data_dir).select("doc_id", "text")
    prints = stored(simhash.fingerprinted(texts).drop("text"), "document-fingerprints")
    return simhash.near_groups(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, from the table that holds the whole documents by shard."""
    return sharding.written(documents(spark, data_dir), SHARDS).select("doc_id", "shard")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels that are not held out."""
    texts = documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.train(texts, labels(spark, data_dir).where(~held_out()))
    return toxicity.scored(texts, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = secret_spans.find_secrets(documents(spark, data_dir))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels that are not held out."""
    scores = quality_rules.scored(documents(spark, data_dir), labels(spark, data_dir).where(~held_out()))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved behind the rest, and the text rebuilt from that."""
    filled = fill_middle.rearranged(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "filled.*")
    return filled.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is, by a model of nine tenths of them and by word frequencies alone."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    learnt_from = docs.where(~unseen)
    counts = stored(language_model.word_counts(learnt_from), "word-counts")
    model = language_model.train(learnt_from, counts)
    return language_model.scored(docs, model, counts).select(
        "doc_id",
        unseen.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def vector_groups(spark: SparkSession, data_dir: str, k: int = 8, rounds: int = 10, size: int = 64) -> DataFrame:
    """The nearest of ``k`` centroids to every embedding, with the spread of its group and of all."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    cells = vector_clusters.on_grid(vectors, "vec_id", "embedding", size)
    draw = F.sha2(F.concat(F.lit("3:"), F.col("key").cast("string")), 256)
    centroids = [row["cell"] for row in cells.orderBy(draw, "cell").limit(k).collect()]
    blocks = vector_clusters.zone_maps(cells, size)
    centroids = vector_clusters.settled(blocks, centroids, rounds)
    found = stored(vector_clusters.assigned(blocks, centroids), "vector-clusters")
    spread = {row["cluster"]: row["distance"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame(
        [(c, spread[c], sum(spread.values()), digests[c]) for c in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per centroid.
    return found.join(F.broadcast(about), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
