"""Quality scores from a sparse ensemble of rules over text statistics.

A forest of shallow trees is grown on labelled texts.  Every path from a root
is a rule, a conjunction of comparisons; a logistic regression with an L1
penalty gives most rules no weight.  What remains is compiled into one column
expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.columns import stored, whole_text

WORD = r"[^\x20\x09-\x0D]+"
STATISTICS = ("words", "word_length", "symbols", "exclamations", "capitals", "digits", "distinct_words")

Rule = tuple[tuple[int, str, float], ...]


def with_statistics(docs: DataFrame, name: str = "statistics") -> DataFrame:
    """``docs`` with a struct of statistics over each whole text; shares are per word.  Null counts as empty."""
    text = whole_text()
    counted = docs.withColumn(
        name,
        F.struct(
            F.regexp_count(text, F.lit(WORD)).alias("words"),
            F.length(text).alias("chars"),
            F.regexp_count(text, F.lit(r"[|*%&$#<>{}\[\]\\^~]")).alias("symbols"),
            F.regexp_count(text, F.lit("!")).alias("exclamations"),
            F.regexp_count(text, F.lit(r"[A-Z]")).alias("capitals"),
            F.regexp_count(text, F.lit(r"[0-9]")).alias("digits"),
            F.size(F.array_distinct(F.split(text, r"[\x20\x09-\x0D]+"))).alias("distinct"),
        ),
    )
    words = F.greatest(F.col(f"{name}.words"), F.lit(1)).cast("double")
    shares = [(F.col(f"{name}.{part}") / words).alias(part) for part in ("symbols", "exclamations", "capitals", "digits")]
    return counted.withColumn(
        name,
        F.struct(
            F.col(f"{name}.words").cast("double").alias("words"),
            (F.col(f"{name}.chars") / words).alias("word_length"),
            *shares,
            (F.col(f"{name}.distinct") / words).alias("distinct_words"),
        ),
    )


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and the constant term."""

    rules: tuple[tuple[Rule, float], ...]
    constant: float

    def score(self, statistics: str = "statistics") -> F.Column:
        """Probability of good quality as a column expression."""
        total = F.lit(self.constant)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, statistics: str = "statistics") -> F.Column:
    """Whether all comparisons of a rule are true."""
    result = F.lit(True)
    for feature, sign, threshold in rule:
        value = F.col(f"{statistics}.{STATISTICS[feature]}")
        result = result & (value <= threshold if sign == "<=" else value > threshold)
    return result


def tree_rules(description: str) -> set[Rule]:
    """Every path from the root in a tree's printed form."""
    found, path = set(), []
    for line in description.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            while path and path[-1][0] >= len(step[1]):
                path.pop()
            path.append((len(step[1]), (int(step[2]), step[3], float(step[4]))))
            found.add(tuple(sorted({comparison for _, comparison in path})))
    return found


def fit(labelled: DataFrame, trees: int = 16, depth: int = 3, sparsity: float = 0.001, seed: int = 7) -> RuleModel:
    """Learn from all rows of ``labelled`` (``statistics, label``; 1 is good quality).

    Without rows of both classes every text gets the share of good labels (0.5 without any).
    """
    labelled = labelled.where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("double"))
    share = labelled.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        share = float(np.clip(0.5 if share is None else share, 1e-3, 1 - 1e-3))
        return RuleModel((), float(np.log(share / (1 - share))))
    flat = labelled.select("label", *(F.col(f"statistics.{s}").alias(s) for s in STATISTICS))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(flat)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=3).fit(rows)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return RuleModel((), float(np.log(share / (1 - share))))
    truth = labelled.select("label", *(holds(r).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)))
    truth = VectorAssembler(inputCols=truth.columns[1:], outputCol="features").transform(truth).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=sparsity, maxIter=60).fit(truth)
    weights = lasso.coefficients.toArray()
    kept = tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w)
    return RuleModel(kept, float(lasso.intercept))


def scored(docs: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """``doc_id`` and the quality of each text, learnt from ``labels`` (``doc_id, quality``).

    The statistics are computed once per text, stored, and used to learn and to score.
    Labels without a document count for nothing.
    """
    measured = stored(with_statistics(docs.select("doc_id", "text")).drop("text"), "text-statistics")
    known = measured.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    model = fit(stored(known.select("statistics", "label"), "labelled-statistics"))
    return measured.select("doc_id", model.score().alias(name), "statistics")
