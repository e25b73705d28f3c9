"""Rearranges documents so that a model learns to fill in a missing middle.

A text is cut twice, at random places between units (characters, words or lines), and
its middle part moves to the end, behind markers.  The text is read as fixed blocks of
UTF-8 bytes.  A Fenwick tree over the blocks holds how many units and how many
characters start in each, so the block of a cut is found in a few steps down the
tree, and only that block is searched for the exact place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.columns import whole_text, with_values

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096


def character_starts(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of every character."""
    return (data & 0xC0) != 0x80


def word_starts(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of every run without ASCII white space."""
    filled = (data != 32) & ((data < 9) | (data > 13))
    return filled & ~np.concatenate([[False], filled[:-1]])


def line_starts(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of every line."""
    return np.concatenate([[True], data[:-1] == 10])[: len(data)]


UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "characters": character_starts,
    "words": word_starts,
    "lines": line_starts,
}


class CutFinder:
    """Finds where the first so many units of a text end.

    A unit reaches to the start of the next; what stands before the first unit belongs to it.
    """

    def __init__(self, text: bytes, unit: str = "characters", block: int = BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8)
        self.size, self.block = len(data), block
        self.starts = UNITS[unit](data)
        self.characters = self.starts if unit == "characters" else character_starts(data)
        first = np.arange(0, self.size, block)
        sums = [np.add.reduceat(m, first, dtype=np.int64).tolist() if self.size else [] for m in (self.starts, self.characters)]
        #: Entry i covers the blocks up to i, as many of them as the lowest bit of i says.
        self.tree = [(0, 0), *zip(*sums, strict=True)]
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] = tuple(map(sum, zip(self.tree[above], self.tree[i], strict=True)))
        self.units, self.length = self._total()

    def _total(self) -> tuple[int, int]:
        units = characters = 0
        i = len(self.tree) - 1
        while i:
            units, characters = units + self.tree[i][0], characters + self.tree[i][1]
            i &= i - 1
        return units, characters

    def cut(self, units: int) -> tuple[int, int]:
        """The bytes and the characters before the end of the first ``units`` units."""
        if units <= 0:
            return 0, 0
        if units >= self.units:
            return self.size, self.length
        blocks = characters = 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            after = blocks + step
            if after < len(self.tree) and self.tree[after][0] <= units:
                blocks = after
                units -= self.tree[after][0]
                characters += self.tree[after][1]
        first = blocks * self.block
        within = int(np.flatnonzero(self.starts[first : first + self.block])[units])
        return first + within, characters + int(np.count_nonzero(self.characters[first : first + within]))


def draws(key: F.Column, seed: int) -> list[F.Column]:
    """Four numbers below 2^32 that depend on the seed and the document's key alone; a null key reads as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearranged(
    docs: DataFrame,
    key: str = "doc_id",
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = "characters",
    name: str = "filled",
) -> DataFrame:
    """``docs`` with a struct ``name`` of ``n, form, prefix_chars, middle_chars, output``.

    ``percent`` of the documents are rearranged; of these, ``suffix_first_percent`` begin with the suffix
    (form ``spm``), the others with the prefix (``psm``).  The rest stay ``plain``, as do empty and null texts and
    those that contain a marker.  ``n`` counts the units; the lengths are null for plain texts.
    Rows with equal keys are cut by the same numbers.  A column called ``name`` is replaced.
    """
    first, second, whether, which = draws(F.col(key), seed)
    text = whole_text()
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (whether % 100 >= percent), "plain")
        .when(which % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    wanted = F.struct(text.cast("binary").alias("text"), form.alias("form"), first.alias("first"), second.alias("second"))
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))

    def make() -> Callable[[list], list]:
        def one(row: dict) -> dict:
            text, form = row["text"], row["form"]
            finder = CutFinder(text, unit)
            made = {"n": finder.units, "form": form, "prefix_chars": None, "middle_chars": None, "output": text}
            if form != "plain":
                low, high = sorted(row[c] % (finder.units + 1) for c in ("first", "second"))
                (start, before), (end, through) = finder.cut(low), finder.cut(high)
                prefix, middle, suffix = text[:start], text[start:end], text[end:]
                front = (p, prefix, s, suffix) if form == "psm" else (s, suffix, p, prefix)
                made |= {"prefix_chars": before, "middle_chars": through - before, "output": b"".join((*front, m, middle))}
            return made

        return lambda rows: [one(row) for row in rows]

    kind = T.StructType(
        [
            T.StructField("n", T.LongType()),
            T.StructField("form", T.StringType()),
            T.StructField("prefix_chars", T.LongType()),
            T.StructField("middle_chars", T.LongType()),
            T.StructField("output", T.BinaryType()),
        ]
    )
    made = with_values(docs.withColumn(name, wanted), name, name, kind, make)
    return made.withColumn(name, F.col(name).withField("output", F.col(f"`{name}`.output").cast("string")))


def restored(output: F.Column, form: F.Column) -> F.Column:
    """The text that ``rearranged`` made ``output`` from."""

    def part(text: F.Column, marker: str, number: int) -> F.Column:
        return F.split_part(text, F.lit(marker), F.lit(number))

    front, middle = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    psm = F.concat(part(part(front, SUFFIX, 1), PREFIX, 2), middle, part(front, SUFFIX, 2))
    spm = F.concat(part(front, PREFIX, 2), middle, part(part(front, PREFIX, 1), SUFFIX, 2))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
