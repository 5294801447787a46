"""Token files: concatenated ids with Elias-Fano encoded document ends.

Documents are written in ascending id order.  A file is a row of blocks, each
followed by one line feed:

    header   magic ``TOKC``, bytes per token id, documents, those of them with a NULL
             id, token ids, first document id, bytes of the two codes
    doc ids  Elias-Fano code of the document ids, counted from the first
    ends     Elias-Fano code of the running token count after each document
    ids      unsigned 16- or 32-bit integers, little-endian

An end takes about 2 + log2(tokens / documents) bits instead of 64, and
``EliasFano.select`` reads any value without decoding the others.
:func:`find_documents` looks single documents up that way.

Spark's own writer commits the files, so a lost task leaves no partial file
and any store that Spark reaches will do.

Defined results for odd input: a NULL or empty text is the end id alone; NULL
ids come first; rows that share an id stand next to each other in any order;
other columns are ignored; an empty table gives no files to read back from.
"""

from __future__ import annotations

import bisect
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import small_side
from .tokens import encoder

MAGIC = b"TOKC"
HEADER = struct.Struct("<4sIQQQqQQ")
# Ids gathered before a block is closed: 4 MB at two bytes each.
BLOCK_IDS = 2_000_000
# Blocks in a file, which keeps files far below the 2 GB that Spark can read as one.
FILE_BLOCKS = 64


class EliasFano:
    """A non-decreasing list of integers in 2 + log2(largest / count) bits each.

    The low bits are stored as they are.  The high bits are a bit string with
    a one for each value, after as many zeros as the high part has grown.
    """

    HEAD = struct.Struct("<QQB")
    BLOCK = 64  # bytes of the high bits per entry of the select directory

    def __init__(self, code: bytes):
        self.count, n_low, self.width = self.HEAD.unpack_from(code)
        at = self.HEAD.size
        self.low = np.frombuffer(code, np.uint8, n_low, at)
        self.high = np.frombuffer(code, np.uint8, offset=at + n_low)
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.ranks = np.concatenate(([0], np.cumsum(np.add.reduceat(
            ones, np.arange(0, len(ones), self.BLOCK))))) if len(ones) else np.zeros(1, np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values).astype(np.uint64)
        n, largest = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (largest // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        high = np.zeros((largest >> width) + n if n else 0, dtype=np.uint8)
        high[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        packed = np.packbits(low.astype(np.uint8), bitorder="little").tobytes()
        return (cls.HEAD.pack(n, len(packed), width) + packed
                + np.packbits(high, bitorder="little").tobytes())

    def select(self, i: int) -> int:
        """The i-th value, reading one directory block and the value's low bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.ranks, i, side="right")) - 1
        bits = np.unpackbits(self.high[block * self.BLOCK:(block + 1) * self.BLOCK],
                             bitorder="little")
        place = block * self.BLOCK * 8 + int(np.flatnonzero(bits)[i - int(self.ranks[block])])
        value = place - i
        first = i * self.width
        stored = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(),
                                "little")
        return value << self.width | (stored >> first % 8) & ((1 << self.width) - 1)

    def all(self) -> np.ndarray:
        """Every value."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        bits = np.unpackbits(self.low, bitorder="little")[:self.count * self.width]
        low = bits.reshape(self.count, self.width).astype(np.uint64) @ (
            np.uint64(1) << np.arange(self.width, dtype=np.uint64))
        return ((high - np.arange(self.count)).astype(np.uint64) << np.uint64(self.width)) + low


def pack_block(doc_ids: list, counts: list[int], ids: bytes, width: int) -> bytes:
    """One block of whole documents in ascending id order, NULL ids first."""
    named = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
    first = int(named[0]) if len(named) else 0
    # unsigned differences hold even the distance between the smallest and largest id
    names = EliasFano.encode(named.astype(np.uint64) - np.uint64(first % 2 ** 64))
    ends = EliasFano.encode(np.cumsum(counts))
    return HEADER.pack(MAGIC, width, len(counts), len(counts) - len(named), len(ids) // width, first,
                       len(names), len(ends)) + names + ends + ids


class Block:
    """A block of a file's ``content``, of which only the parts asked for are decoded."""

    def __init__(self, content: bytes, at: int):
        (magic, self.width, self.documents, self.unnamed, self.tokens, self.first, n_names,
         n_ends) = HEADER.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        at += HEADER.size
        self.names = EliasFano(content[at:at + n_names])
        self.ends = EliasFano(content[at + n_names:at + n_names + n_ends])
        self.content, self.ids_at = content, at + n_names + n_ends
        self.next = self.ids_at + self.tokens * self.width + 1

    def ids(self) -> np.ndarray:
        return np.frombuffer(self.content, f"<u{self.width}", self.tokens, self.ids_at)

    def doc_ids(self) -> pa.Array:
        """All document ids, NULL ones first."""
        named = (self.names.all() + np.uint64(self.first % 2 ** 64)).astype(np.int64)
        return pa.concat_arrays([pa.nulls(self.unnamed, pa.int64()), pa.array(named, pa.int64())])

    def find(self, doc_id: int) -> Iterator[np.ndarray]:
        """The token ids of every document with this id."""
        wanted = doc_id - self.first
        place = bisect.bisect_left(range(self.names.count), wanted, key=self.names.select)
        while place < self.names.count and self.names.select(place) == wanted:
            row = self.unnamed + place
            yield self.ids()[self.ends.select(row - 1) if row else 0:self.ends.select(row)]
            place += 1


def read_blocks(content: bytes) -> Iterator[Block]:
    """The blocks of a file."""
    at = 0
    while at < len(content):
        block = Block(content, at)
        yield block
        at = block.next


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, files: int,
                      doc_id: str = "doc_id", text: str = "text",
                      encode_special_tokens: bool = True, block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text, append ``end_id``, and write the files in id order.

    ``files`` tasks write at least one file each, and more if their share is large.
    A block is closed once it holds ``block_ids`` token ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer, encode_special_tokens)
        end = np.array([end_id], dtype=known.dtype).tobytes()
        width = known.dtype.itemsize
        names, counts, parts, held = [], [], [], 0
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = known.encode(body.as_py()).tobytes() + end
                names.append(name)
                counts.append(len(ids) // width)
                parts.append(ids)
                held += counts[-1]
                if held >= block_ids:
                    yield _one(pack_block(names, counts, b"".join(parts), width))
                    names, counts, parts, held = [], [], [], 0
        if names:
            yield _one(pack_block(names, counts, b"".join(parts), width))

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                 F.coalesce(F.col(text), F.lit("")).alias("text"))
     .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "block binary")
     # the text writer puts out a string's bytes unchanged
     .select(F.col("block").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(path))


def _one(block: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document of the files.

    ``start`` counts the ids of all documents before it, over all files.
    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                blocks = list(read_blocks(content.as_py()))
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "first_id": blocks[0].doc_ids()[:1],
                    "n": pa.array([sum(b.tokens for b in blocks)], pa.int64())})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                before = 0
                for block in read_blocks(content.as_py()):
                    yield from _rows(file, block, before)
                    before += block.tokens

    content = _files(spark, path).where("length > 0").select("path", "content")
    # one row a file: the files' ranges of document ids put them in order
    files = content.mapInArrow(sizes, "file string, first_id long, n long")
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    files = files.select("file", (F.sum("n").over(before) - F.col("n")).alias("before"))
    rows = content.mapInArrow(documents, "file string, doc_id long, start long, n_tokens long, "
                                         "ids binary")
    # up to a checked number of files the ids stay where they were read
    return (rows.join(small_side(files), "file")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def _rows(file: str, block: Block, before: int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """A block's documents, in batches of about ``most`` ids."""
    names, wide = block.doc_ids(), block.ids().astype("<u4")
    ends = block.ends.all().astype(np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    cuts = np.unique(np.searchsorted(ends, np.arange(most, len(wide), most)))
    for rows in np.split(np.arange(len(names)), cuts):
        if len(rows):
            a, b = starts[rows], ends[rows]
            yield pa.RecordBatch.from_pydict({
                "file": [file] * len(rows), "doc_id": names.take(pa.array(rows)),
                "start": pa.array(a + before), "n_tokens": pa.array(b - a),
                "ids": pa.array([wide[i:j].tobytes() for i, j in zip(a, b)], pa.binary())})


def find_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """``doc_id, ids`` of a few documents of the files, without decoding the others.

    An id that several documents share gives all of them, an unknown one none.
    """
    wanted = sorted(set(doc_ids))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(d, ids.astype("<u4").tobytes()) for content in batch.column(0)
                     for block in read_blocks(content.as_py()) for d in wanted for ids in block.find(d)]
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()),
                                              pa.array([i for _, i in found], pa.binary())], ["doc_id", "ids"])

    return _files(spark, path).where("length > 0").select("content").mapInArrow(find, "doc_id long, ids binary")
