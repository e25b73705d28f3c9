"""Scores texts with a hashed maximum-entropy model of word sequences.

The probability of a word is that of its class, given the words before it, times
that of the word within its class.  Both are softmaxes over sums of learnt rows: one
row for the previous word, one for the word before that (a skip feature) and one for
the pair of them, each found by a hash.  A class is the end of a text, a group of
frequent words, or all rarer words with a similar ending; within the last kind words
go by their frequency, so every word has a probability, unseen ones too.

Words are maximal runs of characters other than ASCII white space, with ASCII letters
in lower case.  Every text ends with one further token, its end.  Null texts count as
empty, repeated texts each time; without any text to learn from all scores are finite.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.columns import stored

#: Class 0 is the end of a text; then come the groups of frequent words and those of endings.
GROUPS, GROUP_WORDS, ENDINGS = 15, 64, 16
CLASSES = 1 + GROUPS + ENDINGS
MODELLED = GROUPS * GROUP_WORDS
START = MODELLED + ENDINGS
#: Rows of weights for classes, and as many for words within groups.
ROWS = 1 << 15
#: The words whose counts travel to every task: so many at most, none longer than this.
SHARED_WORDS, SHARED_BYTES = 1 << 19, 64
END = ""
PRIOR = 0.1
NEVER = -30.0
STEP_TOKENS = 8192
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Lower-case texts in consecutive pieces of a few megabytes; a longer text is a piece of its own."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield texts[first:last]
        first = last


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every word its number and its text's position, and the distinct words by number."""
    split = pc.ascii_split_whitespace(texts)
    text = pc.list_parent_indices(split).to_numpy()
    coded = pc.list_flatten(split).dictionary_encode()
    number, words = coded.indices.to_numpy(), coded.dictionary
    blank = pc.index(words, "").as_py()
    if blank >= 0:
        number, text = number[number != blank], text[number != blank]
    return number, text, words


def endings(words: pa.Array) -> np.ndarray:
    """A number below ``ENDINGS`` for the last two bytes of each word."""
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    padded = np.concatenate([np.zeros(2, np.uint8), np.frombuffer(data or b"", np.uint8)])
    size = np.diff(at)
    last = np.where(size > 0, padded[at[1:] + 1], 0).astype(np.int64)
    second = np.where(size > 1, padded[at[1:]], 0).astype(np.int64)
    return (31 * last + 7 * second) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, ending, n``: how often each token occurs in all texts; the end of a text is the empty word."""
    names = ["word", "ending", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_seen = 0
        for batch in batches:
            texts_seen += batch.num_rows
            for texts in slices(batch.column(0)):
                number, _, words = split_words(texts)
                n = np.bincount(number, minlength=len(words))
                used = np.flatnonzero(n)
                words = words.take(pa.array(used))
                columns = [words, pa.array(endings(words), pa.int32()), pa.array(n[used], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)
        if texts_seen:
            columns = [pa.array([END]), pa.array([-1], pa.int32()), pa.array([texts_seen], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, ending int, n long")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """Counts of frequent words, and the weights.

    ``words`` have falling ``counts``; the first ``MODELLED`` of them form the groups.
    ``total`` and ``distinct`` count all tokens learnt from, ``texts`` their ends.
    ``rest`` is the smoothed count of the words of each class beyond the groups.
    The last table has the rows for classes first, then those for words.
    """

    words: pa.Array
    counts: np.ndarray
    total: int
    distinct: int
    texts: int
    class_prior: np.ndarray
    word_prior: np.ndarray
    rest: np.ndarray
    weights: np.ndarray


def frequent(counts: DataFrame) -> DataFrame:
    """``word, n`` of all words from some count on, as low a count as leaves at most ``SHARED_WORDS``."""
    short = counts.where((F.col("word") != END) & (F.octet_length("word") <= SHARED_BYTES))
    # Steps of about 4 %, so there are a few hundred whatever the corpus.
    step = F.floor(16 * F.log2("n")).cast("int")
    room, least = SHARED_WORDS, None
    for row in short.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    return short.where(step >= least if least is not None else F.lit(False)).select("word", "n")


def untrained(counts: DataFrame) -> LanguageModel:
    """The model that knows frequencies only, from the ``word_counts`` of a corpus.

    At most ``SHARED_WORDS`` words reach the driver, whatever the corpus.
    """
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    table = frequent(counts).toArrow().combine_chunks()
    order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")])
    words = table["word"].take(order).combine_chunks().cast(pa.string())
    n = table["n"].take(order).to_numpy().astype(np.int64)
    rest = np.ones(CLASSES)
    rest[1 + GROUPS :] = PRIOR
    texts = 0
    for row in sums:
        if row["ending"] < 0:
            texts = row["n"]
        else:
            rest[1 + GROUPS + row["ending"]] += row["n"] + PRIOR * row["words"]
    top = n[:MODELLED]
    np.subtract.at(rest, 1 + GROUPS + endings(words[:MODELLED]), top + PRIOR)
    within = np.zeros(MODELLED)
    within[: len(top)] = top
    within = within.reshape(GROUP_WORDS, GROUPS).T
    mass = np.concatenate([[texts + PRIOR], within.sum(1), rest[1 + GROUPS :]])
    with np.errstate(divide="ignore", invalid="ignore"):
        class_prior = np.maximum(np.log(mass / mass.sum()), NEVER)
        word_prior = np.nan_to_num(np.maximum(np.log(within / within.sum(1, keepdims=True)), NEVER), nan=0.0)
    return LanguageModel(
        words,
        n,
        sum(row["n"] for row in sums),
        sum(row["words"] for row in sums),
        texts,
        class_prior.astype(np.float32),
        np.vstack([np.zeros((1, GROUP_WORDS)), word_prior]).astype(np.float32),
        rest,
        np.zeros((2 * ROWS, GROUP_WORDS), np.float32),
    )


def hashed(salt: int, *symbols: np.ndarray) -> np.ndarray:
    """A row number for each combination of symbols."""
    mixed = np.uint32(salt * 374761393 % 2**32)
    for values in symbols:
        mixed = (mixed ^ values.astype(np.uint32)) * np.uint32(2654435761)
        mixed ^= mixed >> np.uint32(15)
    return (mixed % np.uint32(ROWS)).astype(np.uint16)


@dataclass
class Tokens:
    """The tokens of some texts in order, ends included.

    ``text`` is the text's position, ``kind`` the class, ``slot`` the place within a group;
    ``before`` and ``skipped`` stand for the last word and the one before it.  ``count`` is how
    often the word was seen, -1 for those of ``rare``, whose counts are not shared.
    """

    text: np.ndarray
    kind: np.ndarray
    slot: np.ndarray
    before: np.ndarray
    skipped: np.ndarray
    count: np.ndarray
    rare: pa.Array
    rare_text: np.ndarray


def tokens(texts: pa.Array, model: LanguageModel) -> Tokens:
    number, text, words = split_words(texts)
    rank = pc.fill_null(pc.index_in(words, value_set=model.words), -1).to_numpy().astype(np.int64)
    modelled = (rank >= 0) & (rank < MODELLED)
    ending = endings(words)
    per_text = np.bincount(text, minlength=len(texts)) + 1
    at = np.arange(len(number)) + text

    def placed(of_word: np.ndarray, of_end: int) -> np.ndarray:
        values = np.full(int(per_text.sum()), of_end, np.int64)
        values[at] = of_word[number]
        return values

    # The symbol of an end is that of a start, which is what it is to the next text.
    symbol = np.concatenate([[START, START], placed(np.where(modelled, rank, MODELLED + ending), START)])
    before, skipped = symbol[1:-1], symbol[:-2]
    count = np.append(model.counts, -1)[rank]
    rare = number[rank[number] < 0], text[rank[number] < 0]
    return Tokens(
        np.repeat(np.arange(len(texts)), per_text),
        # Ranks are dealt to the groups in turn, so all groups are about equally frequent.
        placed(np.where(modelled, 1 + rank % GROUPS, 1 + GROUPS + ending), 0),
        placed(np.where(modelled, rank // GROUPS, 0), 0),
        before,
        np.where(before == START, START, skipped),
        placed(count, model.texts),
        words.take(pa.array(rare[0])),
        rare[1],
    )


def softmax(prior: np.ndarray, weights: np.ndarray, rows: list[np.ndarray], actual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probabilities of all outcomes, and the logarithm of that of the actual ones."""
    z = prior + sum(weights.take(r, 0) for r in rows)
    z -= z.max(1, keepdims=True)
    log = z[np.arange(len(z)), actual]
    np.exp(z, out=z)
    total = z @ np.ones(z.shape[1], np.float32)
    z /= total[:, None]
    return z, log - np.log(total)


class Scorer:
    """Applies a model to tokens, and improves it where ``learn`` is called."""

    def __init__(self, model: LanguageModel, rate: float = 0.3):
        self.model, self.rate = model, rate
        self.for_classes = np.ascontiguousarray(model.weights[:ROWS, :CLASSES])
        self.for_words = model.weights[ROWS:].copy()
        self.slopes = {id(w): np.full(ROWS, 1e-8, np.float32) for w in (self.for_classes, self.for_words)}
        self.seen = {id(w): np.zeros(ROWS, np.int64) for w in (self.for_classes, self.for_words)}

    def _improve(self, weights: np.ndarray, rows: list[np.ndarray], share: np.ndarray, actual: np.ndarray) -> None:
        """One step against the slope, shorter for rows that have moved much."""
        share[np.arange(len(share)), actual] -= 1
        slopes, seen = self.slopes[id(weights)], self.seen[id(weights)]
        for r in rows:
            order = np.argsort(r, kind="stable")
            first = np.flatnonzero(np.diff(r[order], prepend=-1))
            if not len(first):
                continue
            down = np.add.reduceat(share.take(order, 0), first, axis=0)
            row = r[order[first]]
            slopes[row] += np.einsum("ij,ij->i", down, down) / down.shape[1]
            seen[row] += np.diff(first, append=len(r))
            weights[row] -= self.rate * down / np.sqrt(slopes[row])[:, None]

    def log_shares(self, t: Tokens, learn: bool = False) -> np.ndarray:
        """The log probability of every token's class, and of the word within its group."""
        found = np.empty(len(t.kind))
        for i in range(0, len(found), STEP_TOKENS):
            part = slice(i, i + STEP_TOKENS)
            kind, before, skipped = t.kind[part], t.before[part], t.skipped[part]
            rows = [hashed(1, before), hashed(2, skipped), hashed(3, before, skipped)]
            share, log = softmax(self.model.class_prior, self.for_classes, rows, kind)
            if learn:
                self._improve(self.for_classes, rows, share, kind)
            grouped = np.flatnonzero((kind > 0) & (kind <= GROUPS))
            of, slot = kind[grouped], t.slot[part][grouped]
            rows = [hashed(4, of, before[grouped]), hashed(5, of, skipped[grouped])]
            share, inner = softmax(self.model.word_prior[of], self.for_words, rows, slot)
            if learn:
                self._improve(self.for_words, rows, share, slot)
            log[grouped] += inner
            found[part] = log
        return found

    def changes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows that were used, how often, and by how much each has changed."""
        now = np.zeros_like(self.model.weights)
        now[:ROWS, :CLASSES], now[ROWS:] = self.for_classes, self.for_words
        seen = np.concatenate([self.seen[id(self.for_classes)], self.seen[id(self.for_words)]])
        row = np.flatnonzero(seen)
        return row, seen[row], now[row] - self.model.weights[row]


def train(docs: DataFrame, counts: DataFrame, rounds: int = 2) -> LanguageModel:
    """Learn from all texts; ``counts`` are their ``word_counts``.

    Every round takes the texts of one share of all hashes.  Each task improves its own copy of the
    weights step by step; then each row changes by the average over tasks, weighted by their use
    of it.  The tables have a fixed size, so what is sent doesn't depend on the length of texts.
    """
    model = untrained(counts)
    columns = [f"w{i}" for i in range(GROUP_WORDS)]
    schema = T.StructType(
        [T.StructField("row", T.IntegerType()), T.StructField("n", T.LongType())]
        + [T.StructField(c, T.FloatType()) for c in columns]
    )
    for turn in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], model: LanguageModel = model) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(model)
            for batch in batches:
                for texts in slices(batch.column(0)):
                    scorer.log_shares(tokens(texts, model), learn=True)
            row, n, change = scorer.changes()
            change *= n[:, None]
            for i in range(0, len(row), 8192):
                part = slice(i, i + 8192)
                arrays = [pa.array(row[part], pa.int32()), pa.array(n[part]), *map(pa.array, change[part].T.copy())]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

        texts = docs.select(F.col("text").cast("string")).where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        mean = [(F.sum(c) / F.sum("n")).cast("float").alias(c) for c in columns]
        table = texts.mapInArrow(learn, schema).groupBy("row").agg(*mean).toArrow()
        weights = model.weights.copy()
        weights[table["row"].to_numpy()] += np.stack([table[c].to_numpy() for c in columns], axis=1)
        model = replace(model, weights=weights)
    return model


SCORES = ("n_tokens", "n_known", "base_score", "score")


def scored(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Every document without its text, but with the logarithms (base 10) of its probability.

    ``score`` is the model's; ``base_score`` takes each token by its smoothed frequency alone.
    ``n_known`` of the ``n_tokens`` tokens occur in ``counts``.  Columns that already have these names are
    replaced, all others kept.  Words without a shared count are looked up with a join.
    """
    others = [F.col(c) for c in docs.columns if c not in ("text", *SCORES)]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("doc"), F.col("text").cast("string").alias("text"))
    numbers = ["n_tokens", "n_known", "base", "own"]
    schema = T.StructType(
        [packed.schema["doc"], T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in numbers[2:]]
        + [T.StructField("rare", T.ArrayType(T.StringType()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            first = 0
            for texts in slices(batch.column("text")):
                t, n = tokens(texts, model), len(texts)
                shared = t.count >= 0
                frequency = np.where(shared, np.log10(np.maximum(t.count, 0) + PRIOR), 0.0)
                own = scorer.log_shares(t) / np.log(10) - np.log10(model.rest[t.kind])
                own += np.where(t.kind > GROUPS, frequency, 0.0)
                ends = np.concatenate([[0], np.cumsum(np.bincount(t.rare_text, minlength=n))])
                arrays = [
                    batch.column("doc")[first : first + n],
                    pa.array(np.bincount(t.text, minlength=n), pa.int64()),
                    pa.array(np.bincount(t.text, t.count > 0, n).astype(np.int64)),
                    pa.array(np.bincount(t.text, frequency, n)),
                    pa.array(np.bincount(t.text, own, n)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), t.rare),
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)
                first += n

    rows = packed.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "text-scores")
    seen = F.coalesce("n", F.lit(0))
    rare = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(seen + PRIOR)).alias("more"), F.count("n").alias("more_known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    # The prior counts every distinct word once, and all unseen ones as one more.
    whole = float(np.log10(model.total + PRIOR * (model.distinct + 1)))
    return rows.join(rare, "row", "left").select(
        "doc.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + more - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("own") + more).alias("score"),
    ).drop("_")
