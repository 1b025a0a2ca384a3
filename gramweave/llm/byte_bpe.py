"""Byte-level BPE encoding and decoding of text columns.

Text is split into pieces by the usual word pattern and every piece is merged
by rank, lowest first. Words repeat, so each Python worker keeps a bounded
table of the words it has met; only new words reach the merging step, where
pieces of similar length are merged together in padded numpy matrices.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: Unicode white space, as a character class body.
SPACE = "\t-\r \x85\xa0  -     　"
#: Splits text into the pieces that are merged separately.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Coarser units: no piece crosses their borders, and no border depends on what follows a word.
WORDS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD_END = re.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])")
SLICE_CHARS = 1 << 20
GROUP_CHARS = 1 << 20
#: Rows of an Arrow batch that a worker holds as Python objects at a time.
ROWS_AT_ONCE = 256
CACHED_WORDS = 500_000
LONG_PIECE = 512
NO_RANK = np.int32(2**31 - 1)


class PairTable:
    """Rank of the token that two adjacent tokens merge to, by open addressing in numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self.width = np.int64(max(ranks.values()) + 1)
        pairs = {
            ranks[token[:cut]] * int(self.width) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.shift = np.uint64(64 - max(4, (4 * len(pairs)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.ranks = np.full(len(self.keys), NO_RANK, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> self.shift).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NO_RANK where the two don't merge or one is padding (-1)."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.width + right).ravel()
        slots, found = self._slots(keys), np.full(len(keys), NO_RANK, np.int32)
        open_ = np.flatnonzero(keys >= 0)
        while len(open_):
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
        return found.reshape(left.shape)


class Encoder:
    """Encodes and decodes with the given token ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairTable(ranks)
        self.bytes_to_id = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.by_id = np.full(max(self.tokens) + 1, None, object)
        self.by_id[list(self.tokens)] = list(self.tokens.values())
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text. Only a group of slices is split into words at a time."""
        out: list[list[bytes]] = [[] for _ in texts]
        group: list[tuple[int, list[str]]] = []
        room = GROUP_CHARS
        for i, text in enumerate(texts):
            for part in _slices(text):
                group.append((i, WORDS.findall(part)))
                room -= len(part)
                if room <= 0:
                    self._encode_group(group, out)
                    group, room = [], GROUP_CHARS
        self._encode_group(group, out)
        return [np.frombuffer(b"".join(own), np.int32) for own in out]

    def _encode_group(self, group: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        met = set().union(*(words for _, words in group))
        new = met - self.words.keys()
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = met
        self._learn(list(new))
        for i, words in group:
            out[i].append(b"".join(map(self.words.__getitem__, words)))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.by_id[ids].tolist())

    def _learn(self, words: list[str]) -> None:
        split = [[p.encode("utf-8", "replace") for p in PIECES.findall(w)] for w in words]
        pieces = list({p for own in split for p in own})
        merged = dict(zip(pieces, self._merge(pieces), strict=True))
        for word, own in zip(words, split, strict=True):
            self.words[word] = b"".join([merged[p] for p in own])

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as int32 bytes; pieces of a like length share a matrix."""
        done: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) > LONG_PIECE:
                done[i] = self._merge_long(piece).tobytes()
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for bits, members in buckets.items():
            rows_at_once = max(1, (1 << 18) >> bits)
            for start in range(0, len(members), rows_at_once):
                own = members[start : start + rows_at_once]
                ids, lengths = self._merge_matrix([pieces[i] for i in own])
                flat = ids[np.arange(ids.shape[1]) < lengths[:, None]].tobytes()
                ends = (4 * np.cumsum(lengths)).tolist()
                for i, begin, end in zip(own, [0, *ends], ends, strict=False):
                    done[i] = flat[begin:end]
        return done

    def _merge_matrix(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Every round merges each row's leftmost pair of minimum rank and closes the gap.

        Returns the padded matrix of ids and the number of ids in each row.
        """
        lengths = np.array([len(p) for p in pieces])
        done = np.full((len(pieces), lengths.max()), -1, np.int32)
        done[np.arange(done.shape[1]) < lengths[:, None]] = self.bytes_to_id[np.frombuffer(b"".join(pieces), np.uint8)]
        rows, ids, left = np.arange(len(pieces)), done, lengths
        while ids.shape[1] > 1 and len(rows):
            ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            ended = best == NO_RANK
            done[rows[ended], : ids.shape[1]], lengths[rows[ended]] = ids[ended], left[ended]
            rows, ids, left, at, best = (x[~ended] for x in (rows, ids, left, at, best))
            ids[np.arange(len(rows)), at] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            left = left - 1
            # Padding shifts along with the ids, so only a full row loses its last column.
            ids = ids[:, : max(1, left.max(initial=1))]
        done[rows, : ids.shape[1]], lengths[rows] = ids, left
        return done, lengths

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, found through a heap instead of whole rounds."""
        ids = self.bytes_to_id[np.frombuffer(piece, np.uint8)]
        first = self.pairs.lookup(ids[:-1], ids[1:])
        heap = [(int(first[i]), int(i)) for i in np.flatnonzero(first != NO_RANK)]
        heapq.heapify(heap)
        tokens, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def rank(i: int) -> int:
            j = after[i]
            if i < 0 or j >= n:
                return int(NO_RANK)
            joined = self.tokens[tokens[i]] + self.tokens[tokens[j]]
            return self.by_bytes.get(joined, int(NO_RANK))

        while heap:
            best, i = heapq.heappop(heap)
            if tokens[i] < 0 or rank(i) != best:
                continue
            gone = after[i]
            tokens[i], tokens[gone], after[i] = best, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (r := rank(k)) != NO_RANK:
                    heapq.heappush(heap, (r, k))
        return np.array([t for t in tokens if t >= 0], np.int32)

    @property
    def by_bytes(self) -> dict[bytes, int]:
        if not hasattr(self, "_by_bytes"):
            self._by_bytes = {token: rank for rank, token in self.tokens.items()}
        return self._by_bytes


def _slices(text: str) -> Iterator[str]:
    """The text in slices that end with a word, so that long texts take bounded memory."""
    at = 0
    while len(text) - at > SLICE_CHARS and (cut := WORD_END.search(text, at + SLICE_CHARS)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def _in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


_encoders: dict[int, Encoder] = {}


class Tokenizer:
    """Column functions over one rank file, which is read once and sent to the executors (about 1 MB)."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as f:
            self._ranks = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """``array<int>`` of token ids of a string column. A null or empty text has no tokens."""
        ranks = self._ranks

        @F.arrow_udf(ArrayType(IntegerType()))
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(ranks)
            for texts in _in_slices(batches):
                ids = encoder.encode([t or "" for t in texts.to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate([*ids, np.empty(0, np.int32)])
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            # The worker lives on, and later stages need the memory.
            encoder.words = {}

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that an ``array<int>`` of token ids stands for; null gives no bytes."""
        ranks = self._ranks

        @F.arrow_udf(BinaryType())
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(ranks)
            for lists in _in_slices(batches):
                ids = lists.flatten().to_numpy()
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
                yield pa.array([encoder.decode(own) for own in np.split(ids, ends)[: len(lists)]], pa.binary())

        return decode(ids)


def _encoder(ranks) -> Encoder:
    """One encoder for each rank file and Python worker, kept while the worker lives."""
    raw = ranks.value
    if (key := hash(raw)) not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(parse_ranks(raw))
    return _encoders[key]
