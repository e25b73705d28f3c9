"""Filling middles, scoring word sequences and grouping vectors, against plain versions of each."""

from __future__ import annotations

import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar.llm import fill_middle, language_model, vector_clusters

TEXTS = ["a b", "", None, "ünï 漢字 🙂 end", "has <S> inside", " \n", "x" * 9000, "one two\nthree\n\nfour", "漢" * 5000, "one two\nthree\n\nfour"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 60 if i % 8 else None, text, "kept", "n", 1.5) for i, text in enumerate(TEXTS * 12)]
    return spark.createDataFrame(rows, "doc_id int, text string, output string, n string, score double")


def plain_cut(text, unit, units):
    """Where the first units of a text end, character by character."""
    if units <= 0:
        return 0
    white = " \t\n\x0b\x0c\r"
    starts = {
        "characters": range(len(text)),
        "words": [i for i, c in enumerate(text) if c not in white and (i == 0 or text[i - 1] in white)],
        "lines": [i for i in range(len(text)) if i == 0 or text[i - 1] == "\n"],
    }[unit]
    return starts[units] if units < len(starts) else len(text)


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
@pytest.mark.parametrize("block", [1, 7, 4096])
def test_cuts_equal_a_plain_search(unit, block):
    for text in filter(None, TEXTS):
        finder = fill_middle.CutFinder(text.encode(), unit, block)
        for units in {0, 1, 2, finder.units // 2, finder.units - 1, finder.units, finder.units + 1}:
            expected = plain_cut(text, unit, units)
            assert finder.cut(units) == (len(text[:expected].encode()), expected), (text[:20], units)


@pytest.mark.parametrize("unit", ["characters", "words"])
def test_rearranged_texts_can_be_restored(docs, unit):
    made = fill_middle.rearranged(docs, unit=unit, percent=80, suffix_first_percent=50)
    assert made.columns == [*docs.columns, "filled"]
    back = fill_middle.restored(F.col("filled.output"), F.col("filled.form"))
    forms = collections.Counter()
    for row in made.withColumn("back", back).collect():
        text, filled = row["text"] or "", row["filled"]
        assert row["back"] == text and row["output"] == "kept"
        forms[filled["form"]] += 1
        if filled["form"] == "plain":
            assert filled["output"] == text and filled["prefix_chars"] is None
        else:
            a = filled["prefix_chars"]
            prefix, middle, suffix = text[:a], text[a : a + filled["middle_chars"]], text[a + filled["middle_chars"] :]
            front = f"<P>{prefix}<S>{suffix}" if filled["form"] == "psm" else f"<S>{suffix}<P>{prefix}"
            assert filled["output"] == f"{front}<M>{middle}"
    assert sum(forms.values()) == docs.count() and len(forms) == 3
    assert fill_middle.rearranged(docs.limit(0)).count() == 0


def test_base_scores_equal_counting_by_hand(docs):
    words = [[*(text or "").lower().split(), None] for text in TEXTS * 12]
    seen = collections.Counter(w for i, text in enumerate(words) if i % 8 and i % 60 > 40 for w in text)
    learnt_from = docs.where("doc_id > 40")
    counts = language_model.word_counts(learnt_from).checkpoint()
    model = language_model.train(learnt_from, counts)
    total, distinct = sum(seen.values()), len(seen)
    assert (model.total, model.distinct) == (total, distinct)
    rows = language_model.scored(docs, model, counts)
    assert rows.columns == ["doc_id", "output", "n", "n_tokens", "n_known", "base_score", "score"]
    expected = sorted(
        (len(text), sum(w in seen for w in text), round(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in text), 6))
        for text in words
    )
    found = rows.collect()
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)


def test_word_order_is_learnt(spark):
    """Made-up sentences in which every word decides the next, against the same words shuffled."""
    draw = random.Random(3)
    following = {f"w{i}": f"w{(i * 7 + 3) % 50}" for i in range(50)}

    def sentence():
        words = [draw.choice(list(following))]
        while len(words) < 40:
            words.append(following[words[-1]])
        return words

    ordered = [sentence() for _ in range(600)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(ordered)], "doc_id int, text string")
    mixed = [(i, " ".join(draw.sample(w, len(w)))) for i, w in enumerate(ordered[:50])]
    counts = language_model.word_counts(docs).checkpoint()
    model = language_model.train(docs, counts, rounds=4)
    score = {}
    for name, texts in (("ordered", docs.where("doc_id < 50")), ("mixed", spark.createDataFrame(mixed, docs.schema))):
        rows = language_model.scored(texts, model, counts)
        score[name], base = rows.agg(F.sum("score"), F.sum("base_score")).first()
    assert score["ordered"] > base > score["mixed"]


def test_probabilities_of_a_position_add_up_to_one(spark):
    docs = spark.createDataFrame([("a b c a b d",), ("b a",), (" ".join(f"rare{i}" for i in range(3000)),)], "text string")
    counts = language_model.word_counts(docs).checkpoint()
    model = language_model.train(docs, counts)
    words = [r["word"] for r in counts.collect() if r["word"]]
    # One unseen word for each group of endings, which its two last letters choose.
    unseen = {}
    for i in range(2000):
        word = f"u{i}{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}"
        unseen.setdefault(int(language_model.endings(language_model.pa.array([word]))[0]), word)
    assert len(unseen) == language_model.ENDINGS
    texts = language_model.pa.array(["a", *(f"a {w}" for w in [*words, *unseen.values()])])
    t = language_model.tokens(texts, model)
    share = np.exp(language_model.Scorer(model).log_shares(t)) / model.rest[t.kind]
    share *= np.where(t.kind > language_model.GROUPS, np.maximum(t.count, 0) + language_model.PRIOR, 1)
    second = np.concatenate([[0], np.flatnonzero(np.diff(t.text)) + 1]) + 1
    assert math.isclose(share[second].sum(), 1, rel_tol=1e-4)


def plain_clusters(points, starts, rounds):
    centroids = np.array(starts)
    for step in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(2)
        cluster = distance.argmin(1)
        if step < rounds:
            for c in set(cluster.tolist()):
                centroids[c] = points[cluster == c].sum(0) // (cluster == c).sum()
    return centroids.tolist(), cluster, distance.min(1)


def test_clusters_equal_plain_rounds(spark):
    """Separate and overlapping groups, a third of all vectors equal, and vectors that must be left out."""
    draw = np.random.default_rng(4)
    points = np.concatenate([draw.normal(c, s, (400, 6)) for c, s in ((0, 0.2), (3, 0.2), (0.5, 0.4), (-2, 0.0))])
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(1, None, "x"), (2, [1.0], "x"), (3, [None] * 6, "x"), (4, [math.nan] * 6, "x"), (5, [math.inf] * 6, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id int, v array<double>, cluster string")
    cells = vector_clusters.on_grid(vectors, "vec_id", "v", 6)
    grid = np.floor(points * 1024).astype(np.int64)
    blocks = vector_clusters.zone_maps(cells, 6)
    starts = grid[[0, 500, 900, 1300, 1]].tolist()
    centroids = vector_clusters.settled(blocks, starts, 7)
    expected, cluster, distance = plain_clusters(grid, starts, 7)
    assert centroids == expected
    found = sorted(tuple(r) for r in vector_clusters.assigned(blocks, centroids).collect())
    assert found == list(zip(range(len(grid)), cluster.tolist(), distance.tolist(), strict=True))


def test_no_vectors_give_no_clusters(spark):
    none = vector_clusters.on_grid(spark.createDataFrame([], "vec_id int, v array<double>"), "vec_id", "v", 6)
    blocks = vector_clusters.zone_maps(none, 6)
    assert vector_clusters.settled(blocks, [], 3) == []
    assert vector_clusters.assigned(blocks, []).count() == 0


def test_curve_visits_neighbours_one_after_the_other():
    """Along the whole curve every step goes to a cell next to the last, and the whole cube is visited."""
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    places = [bytes(p) for p in vector_clusters.curve_position(cells, 3)]
    path = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert len(set(places)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
