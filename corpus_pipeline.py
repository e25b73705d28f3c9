"""Prepare a text corpus for training: filter, deduplicate, mix and tokenise.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last returns token ids.  ``run`` writes every
stage's result to the shared folder and hands the written table on, so a
stopped executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import byte_pairs, exact_copies, mixing, queries, simhash, toxicity
from isobar.llm.columns import stored, whole_text


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, doesn't reject."""
    known = queries.labels(spark, data_dir).where(~queries.held_out())
    packed = docs.select("text", F.struct(*docs.columns).alias("doc"))
    scored = toxicity.scored(packed, toxicity.train(docs, known), "toxicity")
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three words differ in three bits at most."""
    return simhash.without_near_copies(docs, words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, source, ids, n_tokens`` of every document, and whether its ids give back the text.

    ``decoded_sha256`` is the digest of the text decoded from the ids; ``restored``
    tells whether the document's own text has the same one.
    """
    texts = docs.select("doc_id", "source", "text", F.sha2(whole_text(), 256).alias("text_sha256"))
    both = byte_pairs.encoded(texts, queries.rank_file(), back=True).withColumn("decoded_sha256", F.sha2("text", 256))
    return both.select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        "decoded_sha256",
        (F.col("decoded_sha256") == F.col("text_sha256")).alias("restored"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
