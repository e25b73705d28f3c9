"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential random key divided by its quality weight
(Efraimidis and Spirakis); taking the smallest keys first samples without
replacement in proportion to quality.  Sources share a word budget by weight.
A source whose share exceeds its size is first taken whole, once per complete
epoch; the rest of its share is filled in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.columns import stored, whole_text

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[|*%&$#!<>{}\[\]]"


def word_count(text: F.Column) -> F.Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def quality_weight(text: F.Column, size: F.Column) -> F.Column:
    """Between 0 and 1: the more symbols a text has per word, the lower."""
    return F.lit(1.0) / (1 + 4 * F.regexp_count(text, F.lit(SYMBOL)) / F.greatest(size, F.lit(1)))


def measured(docs: DataFrame, seed: int = 42) -> DataFrame:
    """``docs`` with columns ``_size`` (words) and ``_key`` (smaller is taken earlier).

    The key depends on the id, the text and the seed alone, so reruns agree.
    """
    text = whole_text()
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), text), 11) + 0.5) / F.lit(2.0**53)
    sized = docs.withColumn("_size", word_count(text))
    return sized.withColumn("_key", -F.ln(uniform) / quality_weight(text, F.col("_size")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Word targets of ``sizes`` (``source, source_size``), with ``target`` added.

    Sources in code-point order, null last, take the weights in turn.  A target
    is ``min(most * source_size, level * weight)``; the level that spends
    ``share`` of all words follows from the sources in order of the level at
    which each is exhausted.  The windows see one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    table = F.array(*(F.lit(float(w)) for w in weights))
    capped = sizes.withColumn("weight", F.get(table, turn)).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = capped.withColumn(
        "level",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    ).withColumn("level", F.max("level").over(everything))
    return levels.select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def mix_plan(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    slices: int = 4096,
) -> DataFrame:
    """Per source: ``source, source_size, target, epochs, cutoff``.

    ``documents`` has ``source, _size, _key``.  Each document is taken ``epochs``
    times, and once more if its key is at most ``cutoff``.  Keys are summed in
    slices first; only the slice in which the budget ends is sorted.
    """
    # For large keys 1 - exp(-key) rounds to 1; they belong to the last slice.
    slice_no = F.least(F.floor((1 - F.exp(-F.col("_key"))) * slices), F.lit(slices - 1)).alias("slice")
    sliced = documents.select("source", "_size", "_key", slice_no)
    sums = sliced.groupBy("source", "slice").agg(F.sum("_size").alias("words"))
    sizes = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("int")).withColumn(
        "left", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    targets = stored(targets, "mix-targets")
    running = Window.partitionBy("source").orderBy("slice")
    ends = (
        sums.withColumn("through", F.sum("words").over(running))
        .withColumnRenamed("source", "s")
        .join(targets, F.col("s").eqNullSafe(F.col("source")))
        .where("left > 0 and through > left and through - words <= left")
        .groupBy("source")
        .agg(F.min(F.struct("slice", (F.col("through") - F.col("words")).alias("before"), "left")).alias("end"))
        .select(F.col("source").alias("s"), "end.*")
        .withColumnRenamed("slice", "last_slice")
    )
    inside = Window.partitionBy("source").orderBy("_key")
    edge = sliced.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("last_slice")))
    # The document at the edge is taken if that comes closer to the target.
    cutoffs = (
        edge.withColumn("through", F.col("before") + F.sum("_size").over(inside))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("through") - F.col("_size") / 2 <= F.col("left"), F.col("_key"))).alias("last_key"),
            F.min("last_slice").alias("last_slice"),
        )
        .select(
            F.col("source").alias("s"),
            F.coalesce("last_key", -F.ln(1 - F.col("last_slice") / slices)).alias("cutoff"),
        )
    )
    return stored(
        targets.join(cutoffs, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "epochs", F.coalesce("cutoff", F.lit(-1.0)).alias("cutoff")
        ),
        "mix-plan",
    )


def times_taken(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` with ``_source_size, _target`` and ``_times``, how often the mix takes each."""
    per_source = plan.select(
        F.col("source").alias("_source"),
        F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"),
        F.col("epochs").alias("_epochs"),
        F.col("cutoff").alias("_cutoff"),
    )
    return documents.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        *documents.columns,
        "_source_size",
        "_target",
        (F.col("_epochs") + (F.col("_key") <= F.col("_cutoff")).cast("int")).alias("_times"),
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix has them: each row as often as it is taken.

    Empty and null texts have no words; they are taken with their source's
    complete epochs and by their key, never more often than its other documents,
    and not at all from a source without words.  Rows equal in id and text are
    taken or left together.  An empty table gives an empty mix.  Columns of any
    name pass through.
    """
    packed = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("doc"))
    sized = measured(packed).select("source", "_size", "_key", "doc")
    plan = mix_plan(stored(sized.select("source", "_size", "_key"), "mix-sizes"), **options)
    taken = times_taken(sized, plan).where("_times > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("doc.*")
