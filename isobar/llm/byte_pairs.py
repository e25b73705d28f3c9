"""Byte-level BPE encoding by a lazily built finite-state transducer, and decoding.

The last token of the encoding of a prefix determines where the one before it
ends, so the encodings of all prefixes form a tree over text positions.  While
a text is read, only positions from which a vocabulary token could still reach
past the end matter; tokens up to the point where the paths of all of these
meet can no longer change and are emitted.  What remains - the last emitted
token and the bytes since - is the transducer's state.  States and transitions
are made when a text first needs them, up to a limit.  From there on, a piece
that leaves them is finished without new ones: what is emitted can't change, so
the bytes since are encoded by themselves.
"""

from __future__ import annotations

import base64
import codecs
import gc
import threading
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from isobar.llm.columns import with_values

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MOST_STATES = 20_000
MOST_MEETINGS = 50_000
MOST_PIECES = 300_000
MERGED_BYTES = 200
ENCODED_AT_ONCE = 4 << 20
DECODED_AT_ONCE = 65_536
IDLE_SECONDS = 3.0


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class Transducer:
    """Encodes one piece of text at a time; memory is bounded, as only the first states are kept."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.sides: dict[tuple[bytes, bool], list[tuple[bytes, int]]] = {}
        # A state: the last emitted token, the bytes since, per position after each
        # of these bytes the last token of the encoding up to there, and the
        # positions from which a longer token may still start.
        self.states: list[tuple[bytes, bytes, tuple[bytes, ...], tuple[int, ...]]] = [(b"", b"", (), (0,))]
        self.numbers = {(b"", b"", ()): 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.meetings: dict[tuple[bytes, bytes], bool] = {}
        self.ends: dict[int, tuple[int, ...]] = {}

    def _split(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self.halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                ranked = [self.ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:], strict=False)]
                at = ranked.index(min(ranked))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def _side(self, token: bytes, right: bool) -> list[tuple[bytes, int]]:
        """The tokens that touch this end of ``token`` while it is merged, each with the rank that absorbs it."""
        if (token, right) not in self.sides:
            found, until, at = [], 1 << 40, token
            while True:
                found.append((at, until))
                if (halves := self._split(at)) is None:
                    break
                until, at = self.ranks[at], halves[1 if right else 0]
            self.sides[token, right] = found
        return self.sides[token, right]

    def meet(self, left: bytes, right: bytes) -> bool:
        """Whether ``left + right`` is encoded as these two tokens: no merge joins them earlier."""
        known = self.meetings.get((left, right))
        if known is None:
            if len(self.meetings) >= MOST_MEETINGS:
                self.meetings.clear()
            known = self.meetings[left, right] = all(
                not (a + b in self.ranks and self.ranks[a + b] < a_until and self.ranks[a + b] <= b_until)
                for a, a_until in self._side(left, right=True)
                for b, b_until in self._side(right, right=False)
            )
        return known

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        before, tail, lasts, starts = self.states[state]
        tail += bytes((byte,))
        end = len(tail)
        last = None
        still_open = []
        for start in starts:
            token = tail[start:]
            if last is None and token in self.ranks:
                previous = lasts[start - 1] if start else before
                if not previous or self.meet(previous, token):
                    last = token
            if token in self.prefixes:
                still_open.append(start)
        if last is None:
            raise ValueError("the vocabulary lacks single bytes")
        lasts = (*lasts, last)
        # Where the paths of all positions that still matter meet.
        settled = end
        for start in still_open:
            while start != settled:
                if start > settled:
                    start -= len(lasts[start - 1])
                else:
                    settled -= len(lasts[settled - 1])
        still_open.append(end)
        emitted = ()
        if settled:
            emitted = self._path(lasts, settled)
            before, tail, lasts = lasts[settled - 1], tail[settled:], lasts[settled:]
            still_open = [start - settled for start in still_open]
        if still_open[0]:
            before = b""  # no open token starts right after it
        key = (before, tail, lasts)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append((before, tail, lasts, tuple(still_open)))
        return number, emitted

    def _path(self, lasts: tuple[bytes, ...], end: int) -> tuple[int, ...]:
        tokens = []
        while end:
            tokens.append(self.ranks[lasts[end - 1]])
            end -= len(lasts[end - 1])
        return tuple(reversed(tokens))

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split text."""
        moves, state, tokens = self.moves, 0, []
        for at, byte in enumerate(piece):
            key = state << 8 | byte
            move = moves.get(key)
            if move is None:
                if len(self.states) >= MOST_STATES:
                    rest = self.states[state][1] + piece[at:]
                    return tokens + (self._merged(rest) if len(rest) <= MERGED_BYTES else self._followed(rest))
                move = moves[key] = self._move(state, byte)
            state, emitted = move
            if emitted:
                tokens.extend(emitted)
        if state not in self.ends:
            self.ends[state] = self._path(self.states[state][2], len(self.states[state][1]))
        tokens.extend(self.ends[state])
        return tokens

    def _merged(self, piece: bytes) -> list[int]:
        """Token ids of a short piece, by merging the pair of lowest rank again and again."""
        ranks, none = self.ranks, 1 << 40
        if piece in ranks:
            return [ranks[piece]]
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            at = pairs.index(lowest)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        return [ranks[part] for part in parts]

    def _followed(self, piece: bytes) -> list[int]:
        """Token ids of a long piece, in time proportional to its length: the last token of every prefix."""
        sizes, starts = array("I"), [0]
        for end in range(1, len(piece) + 1):
            size, still_open = 0, []
            for start in starts:
                token = piece[start:end]
                if not size and token in self.ranks:
                    if not start or self.meet(piece[start - sizes[start - 1] : start], token):
                        size = end - start
                if token in self.prefixes:
                    still_open.append(start)
            sizes.append(size)
            starts = [*still_open, end]
        tokens, end = [], len(piece)
        while end:
            start = end - sizes[end - 1]
            tokens.append(self.ranks[piece[start:end]])
            end = start
        return tokens[::-1]


class PieceMemo(dict):
    """Ids of pieces seen before, as int32 bytes; emptied at a limit."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_PIECES:
            self.clear()
        ids = np.array(self.transducer.encode(piece.encode()), dtype=np.int32).tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _memo(content: bytes) -> PieceMemo:
    return PieceMemo(parse_ranks(content))


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> list[bytes]:
    ranks = parse_ranks(content)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


_forgetting: threading.Timer | None = None


def forget() -> None:
    """Free what this process has learned from texts."""
    _memo.cache_clear()
    _tokens.cache_clear()
    gc.collect()


@contextmanager
def learned() -> Iterator[None]:
    """Within, a Python worker keeps what it learns, also for its next task if that starts soon.

    Workers outlive the step that encodes, and later steps need the memory.
    """
    global _forgetting
    if _forgetting:
        _forgetting.cancel()
    try:
        yield
    finally:
        _forgetting = threading.Timer(IDLE_SECONDS, forget)
        _forgetting.daemon = True
        _forgetting.start()


def encode_text(text: str, memo: PieceMemo) -> np.ndarray:
    """Ids of a whole text: each match of the split pattern separately."""
    return np.frombuffer(b"".join(map(memo.__getitem__, _SPLIT.findall(text))), dtype=np.int32)


_SPLIT = regex.compile(SPLIT_PATTERN)


def decode_ids(ids: list[int], tokens: list[bytes]) -> str:
    """Text of a token sequence, decoded piece by piece.

    A character may spread over several tokens, so the decoder keeps its state
    between pieces; bytes that are no UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    parts = [
        decoder.decode(b"".join(map(tokens.__getitem__, ids[at : at + DECODED_AT_ONCE])))
        for at in range(0, len(ids), DECODED_AT_ONCE)
    ]
    return "".join([*parts, decoder.decode(b"", final=True)])


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in smaller batches, each with about 4 MB of text or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // ENCODED_AT_ONCE)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def encoded(docs: DataFrame, rank_file: str, column: str = "text", back: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text (null and empty: none).

    With ``back``, ``column`` becomes the text decoded from these ids, in the same pass.
    The rank file is read where this is called and sent to the tasks.  Columns named
    ids are replaced.
    """
    content = _sent(docs.sparkSession, rank_file)
    kept = [f for f in docs.schema.fields if f.name != "ids"]
    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with learned():
            memo, tokens = _memo(content.value), _tokens(content.value)
            for batch in (portion for whole in batches for portion in portions(whole, column)):
                found = [encode_text(text.as_py() or "", memo) for text in batch.column(column)]
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                columns = {f.name: batch.column(f.name) for f in kept}
                if back:
                    columns[column] = pa.array([decode_ids(ids.tolist(), tokens) for ids in found], pa.string())
                values = np.concatenate([np.empty(0, np.int32), *found])
                del found
                columns["ids"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, schema)


def decoded(docs: DataFrame, rank_file: str, column: str = "text") -> DataFrame:
    """``docs`` with the text of each row's ``ids`` (null: empty) as ``column``."""
    content = _sent(docs.sparkSession, rank_file)

    def make():
        tokens = _tokens(content.value)
        return lambda rows: [decode_ids(row or [], tokens) for row in rows]

    return with_values(docs, "ids", column, T.StringType(), make)


def _sent(spark: SparkSession, rank_file: str):
    return spark.sparkContext.broadcast(read_rank_file(rank_file))
