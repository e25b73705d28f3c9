"""Find credentials in text: fixed patterns first, then a character network over other candidates.

Candidates are runs of characters that keys are made of.  Those that the fixed
patterns find are the labelled findings; a convolutional network over the characters of a
candidate and its surroundings learns to tell them from other candidates, and adds
spans above a threshold set for a required recall.  In half of the findings the word that gave
them away is hidden, so that the network learns what a key looks like by itself.  Other runs that mix
letters and digits like a key teach nothing: no one has said that they are none.
"""

from __future__ import annotations

import re
import zlib
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.columns import stored, with_values

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
PART = re.compile(r"[A-Za-z0-9]{12,}")
SWITCH = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]")
LEAST_VALUE, LEAST_ACCESS = 12, 18
KINDS = ("assign", "access", "hex", "learned")

AROUND = 16
WIDTH = 64
FILTERS, REACH, SIZE = 16, 5, 12
LEARNT = ("embedding", "filters", "shift", "output", "constant")
#: The network learns in rounds, from shares of about so many examples at once.
ROUNDS, SHARE, STEP = 12, 32_768, 128

SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("example", T.BooleanType()),
        T.StructField("windows", T.ArrayType(T.StringType())),
    ]
)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by start and then kind."""
    lower = text.lower()
    found = []
    if any(word in lower for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def windows(text: str, start: int, end: int) -> list[str]:
    """The candidate with what stands around it, in pieces of a fixed number of characters.

    The first begins before the candidate; a longer candidate goes on in pieces that overlap by half, the last of which
    ends after it, and its parts between other signs count by themselves too.
    """
    pieces = [text[max(0, start - AROUND) : start].rjust(AROUND, "\0") + text[start : start + WIDTH - AROUND]]
    if end - start > WIDTH - AROUND:
        pieces += [text[at : at + WIDTH] for at in range(start + WIDTH // 2 - AROUND, end - WIDTH, WIDTH // 2)]
        pieces.append(text[max(start, end + AROUND - WIDTH) : end + AROUND])
        pieces += ["\0" * AROUND + part[at : at + WIDTH - AROUND] for part in PART.findall(text, start, end) for at in range(0, len(part), WIDTH // 2)]
    return [piece.ljust(WIDTH, "\0") for piece in pieces]


def key_like(run: str) -> bool:
    """Whether some part of the run changes between capitals, small letters and digits as often as random keys do."""
    return any(3 * len(SWITCH.findall(part)) >= len(part) for part in PART.findall(run))


def finding_windows(text: str, start: int, end: int) -> list[str]:
    """The windows of an assignment; in every other key-like value as if the keyword were not there."""
    value = ASSIGN.match(text, start, end)[1]
    if not key_like(value) or zlib.crc32(value.encode()) % 2:
        return windows(text, start, end)
    before = text[max(0, start - AROUND) : start]
    return windows(before + value + text[end : end + WIDTH], len(before), len(before) + len(value))


def candidates(text: str) -> list[tuple[str, int, int, bool, list[str]]]:
    """Base spans and, as kind ``learned``, every other candidate; whether they are examples to learn from, and their windows."""
    base = base_spans(text)
    found = [(*span, True, (finding_windows if span[0] == "assign" else windows)(text, *span[1:])) for span in base]
    taken = iter(sorted((start, end) for _, start, end in base))
    reach = -1
    following = next(taken, None)
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while following and following[0] < end:
            reach, following = max(reach, following[1]), next(taken, None)
        if reach <= start:
            found.append(("learned", start, end, not key_like(match[0]), windows(text, start, end)))
    return found


def codes(windows: list[str]) -> np.ndarray:
    """Character classes: ASCII as it is, all else as one."""
    flat = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(flat, 127).astype(np.int64).reshape(len(windows), WIDTH)


@dataclass
class Network:
    """Embedding, one convolution with ReLU, maximum over positions, logistic output; and its threshold."""

    embedding: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    constant: np.ndarray
    speeds: list[np.ndarray]
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 1.1

    def _forward(self, x: np.ndarray):
        # Each filter tap of each character is looked up, then summed over the taps.
        taps = np.einsum("ce,kef->kcf", self.embedding, self.filters)
        n = WIDTH - REACH + 1
        maps = self.shift + sum(taps[k][x[:, k : k + n]] for k in range(REACH))
        best = maps.argmax(axis=1)
        top = np.maximum(np.take_along_axis(maps, best[:, None], 1)[:, 0], 0)
        return best, top, top @ self.output + self.constant

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """How much each window looks like a secret, before calibration."""
        return np.concatenate([np.empty(0), *(self._forward(x[i : i + 2048])[2] for i in range(0, len(x), 2048))])

    def calibrated(self, z: np.ndarray | float) -> np.ndarray | float:
        """The probability of a secret for an output."""
        return 1 / (1 + np.exp(-np.clip(self.slope * z + self.offset, -40, 40)))

    def numbers(self) -> np.ndarray:
        """All that learning changes, in one row."""
        return np.concatenate([np.ravel(part) for part in (*(getattr(self, name) for name in LEARNT), *self.speeds)])

    def with_numbers(self, numbers: np.ndarray) -> Network:
        """A copy with other ``numbers``."""
        parts = [*(getattr(self, name) for name in LEARNT), *self.speeds]
        cut = np.split(numbers, np.cumsum([part.size for part in parts])[:-1])
        made = [values.reshape(part.shape) for values, part in zip(cut, parts, strict=True)]
        return Network(*made[: len(LEARNT)], made[len(LEARNT) :])

    def learn(self, x: np.ndarray, y: np.ndarray, rate: float) -> None:
        """One step of gradient descent with per-weight scaling."""
        best, top, z = self._forward(x)
        error = (1 / (1 + np.exp(-np.clip(z, -40, 40))) - y) / len(y)
        back = error[:, None] * self.output * (top > 0)
        chars = np.stack([np.take_along_axis(x, best + k, 1) for k in range(REACH)])
        seen = self.embedding[chars]
        d_filters = np.einsum("knfe,nf->kef", seen, back)
        parts = np.einsum("kef,nf->eknf", self.filters, back).reshape(SIZE, -1)
        d_embedding = np.stack([np.bincount(chars.ravel(), part, len(self.embedding)) for part in parts], axis=1)
        steps = [d_embedding, d_filters, back.sum(0), top.T @ error, np.array(error.sum())]
        for i, (name, step) in enumerate(zip(LEARNT, steps, strict=True)):
            self.speeds[i] = 0.95 * self.speeds[i] + 0.05 * step**2
            setattr(self, name, getattr(self, name) - rate * step / (np.sqrt(self.speeds[i]) + 1e-6))
        self.embedding[0] = 0  # what lies beyond the ends of a text says nothing


def untrained(seed: int = 3) -> Network:
    random = np.random.default_rng(seed)
    parts = [
        random.normal(0, 0.3, (128, SIZE)),
        random.normal(0, 0.2, (REACH, SIZE, FILTERS)),
        np.zeros(FILTERS),
        random.normal(0, 0.2, FILTERS),
        np.zeros(()),
    ]
    return Network(*parts, [np.zeros(part.shape) for part in parts])


def dealt(examples: DataFrame) -> tuple[DataFrame, int]:
    """The distinct ``window, secret`` in rows of about ``SHARE``, a fifth of them held back; and the number of shares."""
    shares = 1 + examples.agg(F.approx_count_distinct("window")).first()[0] // SHARE
    order = F.xxhash64("window")
    rows = examples.distinct().groupBy((F.pmod(F.hash("window"), F.lit(5)) == 0).alias("held"), F.pmod(order, F.lit(shares)).alias("share"))
    # Sorted by a hash, so that every run takes them in the same random order.
    every = F.sort_array(F.collect_list(F.struct(order.alias("order"), "window", "secret")))
    return stored(rows.agg(every.alias("examples")), "secret-examples"), shares


def train(examples: DataFrame, recall: float = 0.98) -> Network:
    """Learn from four fifths of all ``window, secret``; calibrate on the rest and set the threshold there.

    In every round each task improves its own copy of the network on a share of the examples, and the copies
    are averaged.  Few shares are used in several rounds, many in one each.  The threshold is the
    highest that still finds ``recall`` of the held-back secrets.  Without both kinds of
    example nothing is ever added.
    """
    # Imported here, as the tasks that scan texts don't need it.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    rows, shares = dealt(examples)
    network = untrained()
    kinds = rows.select("held", F.explode("examples.secret").alias("secret")).distinct().count()
    if kinds < 4:
        return network
    numbers = T.ArrayType(T.DoubleType())
    turns = min(ROUNDS, shares)
    for turn in range(ROUNDS):

        def learn(network: Network = network, turn: int = turn):
            def run(shares: list) -> list:
                copies = []
                for share in shares:
                    copy = deepcopy(network)
                    order = np.random.default_rng(turn).permutation(len(share))
                    x, y = codes([e["window"] for e in share])[order], np.array([e["secret"] for e in share], float)[order]
                    for part in np.array_split(np.arange(len(x)), max(1, len(x) // STEP)):
                        copy.learn(x[part], y[part], 0.01 / (1 + turn / 4))
                    copies.append(copy.numbers())
                return copies

            return run

        mine = rows.where(~F.col("held") & (F.pmod("share", F.lit(turns)) == turn % turns)).select("examples")
        learnt = with_values(mine, "examples", "numbers", numbers, learn).select(F.posexplode("numbers").alias("place", "number"))
        # Decimals add up to the same in any order.
        mean = F.avg(F.col("number").cast("decimal(24,14)")).cast("double")
        found = learnt.groupBy("place").agg(mean.alias("number")).collect()
        if found:
            network = network.with_numbers(np.array([r["number"] for r in sorted(found, key=lambda r: r["place"])]))

    def judge():
        return lambda shares: [network.outputs(codes([e["window"] for e in share])) for share in shares]

    held = with_values(rows.where("held").select("examples"), "examples", "outputs", numbers, judge)
    pairs = held.select(F.explode(F.arrays_zip("examples.secret", "outputs")).alias("e")).select(F.col("e.outputs").alias("output"), F.col("e.secret").cast("double").alias("label"))
    pairs = stored(pairs, "secret-outputs")
    line = LogisticRegression(regParam=1e-4, maxIter=50).fit(pairs.select("label", array_to_vector(F.array("output")).alias("features")))
    if line.coefficients[0] > 0:
        least = pairs.where("label = 1").agg(F.percentile_approx("output", 1 - recall, 100_000)).first()[0]
        network.slope, network.offset = float(line.coefficients[0]), float(line.intercept)
        network.threshold = float(network.calibrated(least))
    return network


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end) in text order; positions count characters.

    Every text is scanned once, whole (null: empty), and the network learns from the examples of all texts.
    """
    every = T.ArrayType(SPAN)

    def scan():
        keys = ("kind", "start", "end", "example", "windows")
        return lambda texts: [[dict(zip(keys, c, strict=True)) for c in candidates(text or "")] for text in texts]

    found = stored(
        with_values(docs.select("doc_id", "text"), "text", "found", every, scan).select("doc_id", "found"),
        "secret-candidates",
    )
    each = found.select(F.explode("found").alias("c")).where("c.example").select(
        (F.col("c.kind") != "learned").alias("secret"), F.explode("c.windows").alias("window")
    )
    network = train(each)

    def judge():
        def run(rows: list) -> list:
            other = [c for row in rows for c in row if c["kind"] == "learned"]
            parts = [len(c["windows"]) for c in other]
            every = network.calibrated(network.outputs(codes([w for c in other for w in c["windows"]])))
            # A candidate counts as much as its most suspicious part.
            likely = iter(np.maximum.reduceat(every, np.cumsum([0, *parts[:-1]])) if other else ())
            return [
                sorted(
                    (c for c in row if c["kind"] != "learned" or next(likely) >= network.threshold),
                    key=lambda c: (c["start"], KINDS.index(c["kind"])),
                )
                for row in rows
            ]

        return run

    judged = with_values(found, "found", "found", every, judge)
    return judged.select("doc_id", F.transform("found", lambda c: c.dropFields("example", "windows")).alias("spans"))
