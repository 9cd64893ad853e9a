"""Token-id files in patched frame-of-reference blocks.

A token file is a Parquet file of segments.  A segment holds the ids of whole
documents in ascending id order:

========================  ====================================================
``part, start``           range of documents, and ids of that range before the segment
``doc_ids, doc_tokens``   the documents and their numbers of ids
``block_starts``          byte at which each block of 4,096 ids starts
``blocks``                the packed blocks
========================  ====================================================

A block subtracts its least id, packs what is left at the width that fits the
given share of its ids, and lists the few larger ones as exceptions:
``least u32, width u8, ids u16, exceptions u16, packed bits, places u16[], values u32[]``
(little-endian).
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.piece_cache import PieceCache

BLOCK = 4096
SEGMENT = 1 << 18  # ids after which a segment ends with its document
HEADER = struct.Struct("<IBHH")
END_ID = 1
SLICE = 1 << 23  # bytes of text that are encoded together, or one longer text


def pack_block(ids: np.ndarray, share: float = 0.98) -> bytes:
    """One block of at most 4,096 ids; ``share`` of them fit the chosen width."""
    least = int(ids.min())
    rest = (ids - least).astype(np.uint32)
    k = min(len(rest) - 1, int(share * len(rest)))
    width = int(np.partition(rest, k)[k]).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width:]
    return b"".join((HEADER.pack(least, width, len(ids), len(places)), np.packbits(bits).tobytes(),
                     places.astype("<u2").tobytes(), rest[places].astype("<u4").tobytes()))


def unpack_block(data: bytes | memoryview, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at a byte."""
    least, width, n, n_large = HEADER.unpack_from(data, start)
    start += HEADER.size
    packed = np.frombuffer(data, np.uint8, (n * width + 7) // 8, start)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(packed, count=n * width).reshape(n, width)
    rest = np.packbits(bits).view(">u4").astype(np.uint32)
    start += len(packed)
    places = np.frombuffer(data, "<u2", n_large, start)
    rest[places] = np.frombuffer(data, "<u4", n_large, start + 2 * n_large)
    return rest + np.uint32(least)


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Block starts and blocks of any number of ids."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return starts.tolist(), b"".join(blocks)


def unpack(starts: list[int], blocks: bytes, first: int = 0, n: int | None = None) -> np.ndarray:
    """``n`` ids from place ``first`` on; only the blocks that hold them are unpacked."""
    last = len(starts) if n is None else -(-(first + n) // BLOCK)
    found = [unpack_block(blocks, s) for s in starts[first // BLOCK:last]]
    ids = np.concatenate(found) if found else np.empty(0, np.uint32)
    skip = first % BLOCK
    return ids[skip:] if n is None else ids[skip:skip + n]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, word by word.

    No token crosses a space or line feed, so the ids of a text are those of its
    space-separated words in turn, and the library encodes each word once.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words = PieceCache(self._encode_word, capacity=600_000)

    def _encode_word(self, word: str) -> bytes:
        """The ids as 32-bit integers, which join to a text's ids without a step per id."""
        if word.isascii():
            # Case is ignored, and a mark after a word is a token of its own.
            if word.isalpha() and not word.islower():
                return self.words[word.lower()]
            if word[-1:] in (".", ",") and word[:-1].isalpha():
                return self.words[word[:-1]] + self.words[word[-1]]
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text.  Each distinct word is looked up once, however often it occurs."""
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        ids = [self.words[word] for word in words.dictionary.to_pylist()]
        sizes = np.array([len(i) for i in ids], np.int64) // 4
        known = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))), pa.array(np.frombuffer(b"".join(ids), np.uint32)))
        found = known.take(words.indices).flatten().to_numpy()
        upto = np.append(0, np.cumsum(sizes[words.indices.to_numpy()]))[lists.offsets.to_numpy()]
        return np.split(found, upto[1:-1])


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer file's contents; a Python process builds it once."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, to a new folder.

    Documents are range-partitioned and sorted by id (NULL first), so files and
    segments are in ascending order.  NULL texts count as empty and give just the
    end id; repeated rows are written as often as they occur; an empty table gives
    a folder without segments.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a few MB
    kind = pa.string() if docs.schema[id_col].dataType.simpleString() == "string" else pa.int64()

    def encoded(own: WordEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sizes, at = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), 0
            while at < batch.num_rows:
                n = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), SLICE)))
                yield from zip(batch["id"].slice(at, n).to_pylist(), own.encode(batch["text"].slice(at, n)), strict=True)
                at += n

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = word_encoder(shared.value), TaskContext.get().partitionId()
        start, doc_ids, arrays, held = 0, [], [], 0

        def close() -> pa.RecordBatch:
            lengths = [len(a) for a in arrays]
            block_starts, blocks = pack(np.concatenate(arrays))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([doc_ids], pa.list_(kind)),
                 pa.array([lengths], pa.list_(pa.int32())), pa.array([block_starts], pa.list_(pa.int32())),
                 pa.array([blocks], pa.binary())],
                names=["part", "start", "doc_ids", "doc_tokens", "block_starts", "blocks"])

        for doc_id, found in encoded(own, batches):
            ids = np.append(found, np.uint32(end_id))
            doc_ids.append(doc_id)
            arrays.append(ids)
            held += len(ids)
            if held >= SEGMENT:
                yield close()
                start, doc_ids, arrays, held = start + held, [], [], 0
        if arrays:
            yield close()

    id_type = "string" if kind == pa.string() else "long"
    (docs.select(F.col(id_col).cast(id_type).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(segments, f"part int, start long, doc_ids array<{id_type}>, doc_tokens array<int>, "
                           "block_starts array<int>, blocks binary")
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document from the files: ``doc_id, start, n_tokens, ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the
    CRC-32 of the ids as little-endian 32-bit integers.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per written file.
    placed = files.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before"))
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    kind = pa.string() if id_type == "string" else pa.int64()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, starts = (batch[c][row].as_py() for c in ("doc_ids", "doc_tokens", "block_starts"))
                ids = unpack(starts, batch["blocks"][row].as_py())
                ends = np.cumsum(lengths)
                own = np.split(ids.astype("<u4"), ends[:-1])
                columns = [pa.array(doc_ids, kind), pa.array(batch["start"][row].as_py() + ends - lengths, pa.int64()),
                           pa.array(lengths, pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.select("start", "doc_ids", "doc_tokens", "block_starts", "blocks").mapInArrow(documents, schema)
