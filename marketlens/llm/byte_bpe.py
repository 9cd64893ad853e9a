"""Byte-level BPE encoding and decoding with a rank queue.

Merging always takes the pair of the lowest merge rank, leftmost first.  Pairs
wait in one bucket per rank, and a two-level bitmap of the ranks in use finds
the lowest bucket by find-first-set in constant time.  A bucket holds positions
in a linked list of tokens; a position whose pair has changed since is skipped
when its turn comes.  The new pieces of many texts share the queue, so a bucket
is merged at once for all of them.  A piece of n bytes costs about n steps, so
pieces without any split point stay cheap.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType

from marketlens.llm.piece_cache import PieceMemory

# Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1
# Column types for Spark and Arrow.
IDS, TEXT = (ArrayType(IntegerType()), pa.list_(pa.int32())), (StringType(), pa.string())
PIECES = 250_000  # twice as many remembered pieces take about 150 MB
SLICE = 1 << 22  # bytes of text that are encoded at a time, or one longer text
NO_RANK, NOWHERE = (1 << 31) - 1, np.empty(0, np.int32)


class RankQueue:
    """Positions by merge rank; ranks in use are marked in a two-level bitmap.

    ``top`` marks the words that hold marks, so two find-first-set steps give the lowest rank.
    """

    def __init__(self, n_ranks: int):
        self.top = 0
        self.words = [0] * ((n_ranks >> WORD_BITS) + 1)
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, *positions: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            bucket += positions
        elif positions:
            self.buckets[rank] = [*positions]
            word = rank >> WORD_BITS
            self.words[word] |= 1 << (rank & WORD_MASK)
            self.top |= 1 << word

    def pop_all(self) -> tuple[int, list[int]] | None:
        """The lowest rank with all its positions from left to right."""
        top = self.top
        if not top:
            return None
        word = (top & -top).bit_length() - 1
        held = self.words[word]
        low = held & -held
        rank = (word << WORD_BITS) + low.bit_length() - 1
        self.words[word] = held ^ low
        if held == low:
            self.top = top & (top - 1)
        return rank, sorted(self.buckets.pop(rank))

    def pop(self) -> tuple[int, int] | None:
        """The lowest rank with its leftmost position."""
        found = self.pop_all()
        if found is None:
            return None
        rank, (first, *others) = found
        self.push(rank, *others)
        return rank, first


class BytePairEncoder:
    """Encodes and decodes with merge ranks: bytes of a token -> its rank, which is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.split = regex.compile(pattern).findall
        n_ranks = max(ranks.values(), default=0) + 1
        self.queue = RankQueue(n_ranks)
        # Bytes that are no tokens can still be part of one; they get numbers above ``gap``, which stands between pieces.
        self.gap = n_ranks
        parts = {bytes([i]): self.gap + 1 + i for i in range(256)} | ranks
        self.bytes = np.array([parts[bytes([i])] for i in range(256)], np.int32)
        self.width = self.gap + 257
        pairs = {parts[token[:cut]] * self.width + parts[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in parts and token[cut:] in parts}
        self.pairs = np.array([*sorted(pairs), self.width ** 2], np.int64)
        self.pair_ranks = np.array([*map(pairs.get, self.pairs[:-1].tolist()), NO_RANK], np.int32)
        # Ids are kept as 32-bit integers, which take a third of the room of a tuple.
        self.pieces = PieceMemory(PIECES)
        self.ahead: dict[str, np.ndarray] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every pair of tokens, NO_RANK where they do not merge."""
        pairs = left * np.int64(self.width) + right
        at = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of every piece.

        All pieces wait in one queue, so that pairs of the same rank are merged together.
        """
        queue, gap = self.queue, self.gap
        ids = self.bytes[np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)]
        ids[np.cumsum([0, *(len(piece) + 1 for piece in pieces)])] = gap
        before, after = np.arange(-1, len(ids) - 1, dtype=np.int32), np.arange(1, len(ids) + 1, dtype=np.int32)
        waiting = np.append(self.ranks_of(ids[:-1], ids[1:]), np.int32(NO_RANK))  # rank of the pair that starts here
        order = np.argsort(waiting, kind="stable").astype(np.int32)
        found, starts = np.unique(waiting[order], return_index=True)
        # The pairs at the start stay in arrays, and the queue has the first of each rank.
        at_start = dict(zip(found.tolist(), np.split(order, starts[1:]), strict=True))
        del at_start[NO_RANK]
        for rank, places in at_start.items():
            queue.push(rank, int(places[0]))
        while (lowest := queue.pop_all()) is not None:
            rank, places = lowest
            places = np.unique(np.append(at_start.pop(rank, NOWHERE), np.array(places, np.int32)))
            live = places = places[waiting[places] == rank]  # the others are stale
            second = after[places]
            overlaps = second[:-1] == places[1:]
            if overlaps.any():  # as in "aaa": of pairs that overlap in a row, every other one is merged
                number = np.arange(len(places))
                start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, number))
                places = places[(number - start) % 2 == 0]
                second = after[places]
            n = len(places)
            if not n:
                continue
            h, k = before[places], after[second]
            merged = np.full(n, rank)
            both = self.ranks_of(np.concatenate([ids[h], merged]), np.concatenate([merged, ids[k]]))
            left, right = both[:n], both[n:]
            touching = np.flatnonzero(k[:-1] == places[1:])  # as in "abab": the new tokens are neighbours
            if len(touching):
                h[touching + 1] = places[touching]
                twice = self.ranks_of(merged[:1], merged[:1])[0]
                left[touching + 1] = twice
            if both.min() < rank:  # the first new pair of a lower rank is merged before what is right of it
                n = int(np.argmax(np.minimum(left, right) < rank)) + 1
                queue.push(rank, *live[live > places[n - 1]].tolist())
                places, second, h, k, left, right = (a[:n] for a in (places, second, h, k, left, right))
                touching = touching[touching < n - 1]
            if len(touching):
                right[touching] = twice
            ids[places], ids[second] = rank, -1
            after[places], before[k] = k, places
            waiting[second], waiting[h], waiting[places] = NO_RANK, left, right
            for new, starts in ((left, h), (right, places)):
                some = new != NO_RANK
                for pair in zip(new[some].tolist(), starts[some].tolist(), strict=True):
                    queue.push(*pair)
        ids = ids[ids >= 0]
        if ids.max() > gap:
            raise KeyError(f"byte {ids.max() - gap - 1} has no rank")
        gaps, packed = (4 * np.flatnonzero(ids == gap)).tolist(), ids.tobytes()
        return [packed[start + 4:end] for start, end in pairwise(gaps)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The packed ids of every piece."""
        # A lone surrogate has no UTF-8 form and becomes the replacement character.
        coded = [piece.encode("utf-8", "surrogatepass").decode("utf-8", "replace").encode() for piece in pieces]
        merged = iter(self.merge([piece for piece in coded if piece not in self.ranks]))
        return [self.ranks[piece].to_bytes(4, sys.byteorder) if piece in self.ranks else next(merged) for piece in coded]

    def encode_ahead(self, texts: list[str]) -> None:
        """Encodes texts together, which takes less time than one by one; ``encode`` then has their ids."""
        numbers: defaultdict[str, int] = defaultdict(count().__next__)  # distinct pieces as they come
        split = [np.fromiter(map(numbers.__getitem__, self.split(text)), np.int32) for text in texts]
        ids = [*self.pieces.values_of(numbers, self.encode_pieces).values()]
        self.ahead = {text: np.frombuffer(b"".join(map(ids.__getitem__, pieces.tolist())), np.int32)
                      for text, pieces in zip(texts, split, strict=True)}

    def encode(self, text: str) -> np.ndarray:
        if text not in self.ahead:
            self.encode_ahead([text])
        return self.ahead[text]

    def decode(self, ids: np.ndarray | list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids))


def read_ranks(path: str) -> bytes:
    """A rank file (base64 token and rank on each line), read where the job is planned."""
    with open(path, "rb") as file:
        return file.read()


_loaded: dict[str, BytePairEncoder] = {}


def encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """The encoder of a rank file's contents; a Python process builds it once."""
    key = hashlib.sha256(rank_file + pattern.encode()).hexdigest()
    if key not in _loaded:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        _loaded[key] = BytePairEncoder({base64.b64decode(t): int(i) for t, i in lines}, pattern)
    return _loaded[key]


def numbered(rows: DataFrame, keep: list[str], last: Column, added: dict[str, DataType]) -> tuple[DataFrame, StructType]:
    """Some columns under plain numbers with ``last`` behind them, and the schema of the former with
    ``added``.  Arrow needs distinct names, whatever the columns are called."""
    out = StructType([StructField(str(i), rows.schema[c].dataType) for i, c in enumerate(keep)])
    for name, kind in added.items():
        out.add(f"new {name}", kind)
    return rows.select(*[rows[f"`{c}`"].alias(str(i)) for i, c in enumerate(keep)], last.alias("last")), out


def map_texts(docs: DataFrame, rank_file: str, row: Callable, columns: dict[str, tuple[DataType, pa.DataType]],
              keep: list[str], text_col: str, pattern: str, remembered: int = PIECES, slice_bytes: int = SLICE) -> DataFrame:
    """The ``keep`` columns with ``row(encoder, text)`` added for every text.

    A kept column named like an added one is replaced.  A process remembers the ids
    of at most twice ``remembered`` pieces, and encodes ``slice_bytes`` of text at
    a time, or one longer text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))  # about 1 MB for 50,000 tokens

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, at = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False), 0
            while at < batch.num_rows:
                n = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), slice_bytes)))
                yield batch.slice(at, n)
                at += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value, pattern)
        own.pieces.capacity = remembered
        for batch in parts(batches):
            texts = [text or "" for text in batch.column(batch.num_columns - 1).to_pylist()]
            own.encode_ahead(texts)
            made = [row(own, text) for text in texts]
            arrays = [pa.array(column, kind) for column, (_, kind) in
                      zip(zip(*made, strict=True) if made else [[]] * len(columns), columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=names)

    keep = [c for c in keep if c.lower() not in {name.lower() for name in columns}]
    rows, schema = numbered(docs, keep, docs[text_col], {name: kind for name, (kind, _) in columns.items()})
    names = schema.names
    return rows.mapInArrow(run, schema).toDF(*keep, *columns)


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The input rows with their token ids added; NULL and empty texts give an empty list.

    An empty table gives an empty result.  Other columns may have any name; one named
    like the ids is replaced.
    """
    return map_texts(docs, rank_file, lambda own, text: (own.encode(text),), {ids_col: IDS}, docs.columns, text_col, pattern)


def encode_checked(docs: DataFrame, rank_file: str, text_col: str = "text",
                   pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The input rows with ``token_ids`` and ``decoded_sha256``, the digest of the bytes they decode to.

    Fewer pieces are remembered here and slices are smaller: in a longer job, the processes also hold what earlier steps left.
    """
    def row(own: BytePairEncoder, text: str) -> tuple[np.ndarray, str]:
        ids = own.encode(text)
        return ids, hashlib.sha256(own.decode(ids)).hexdigest()

    return map_texts(docs, rank_file, row, {"token_ids": IDS, "decoded_sha256": TEXT}, docs.columns, text_col, pattern,
                     remembered=PIECES // 4, slice_bytes=SLICE // 4)


def decode(rows: DataFrame, rank_file: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """The input rows with the text of their token ids in ``text_col``; NULL ids give NULL."""
    shared = rows.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    keep = [c for c in rows.columns if c.lower() != text_col.lower()]
    ids, schema = numbered(rows, keep, rows[ids_col], {text_col: StringType()})
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            texts = [None if ids is None else own.decode(ids).decode("utf-8", "replace")
                     for ids in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=names)

    return ids.mapInArrow(run, schema).toDF(*keep, text_col)


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encodes and decodes every text and returns digests of both results.

    ``ids_sha256`` is taken over the decimal ids joined by spaces, ``decoded_sha256``
    over the bytes that the ids decode to.  NULL counts as empty; repeated rows each
    give a row.
    """
    decimals: dict[int, str] = {}

    def digests(own: BytePairEncoder, text: str) -> tuple[int, str, str]:
        if not decimals:
            decimals.update((i, str(i)) for i in own.tokens)
        ids = own.encode(text)
        return (len(ids), hashlib.sha256(" ".join(map(decimals.__getitem__, ids.tolist())).encode()).hexdigest(),
                hashlib.sha256(own.decode(ids)).hexdigest())

    return map_texts(docs, rank_file, digests, {"n_tokens": (LongType(), pa.int64()), "ids_sha256": TEXT, "decoded_sha256": TEXT},
                     [id_col], text_col, pattern)


def default_rank_file(folder: str | None = None) -> str:
    """``byte_bpe_50k.tiktoken`` in the folder, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
