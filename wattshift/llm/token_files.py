"""Token ids of a corpus as checksummed binary records, with an offset index.

A folder of record files holds the documents in ascending order of their id,
file after file. One record is::

    size      uint64   bytes of the payload
    check     uint32   masked CRC-32 of the eight bytes before
    payload            int64 document id, uint8 bytes for each token id, the ids
    check     uint32   masked CRC-32 of the payload
    end       uint8    10

All numbers are little-endian; ids take two bytes where the vocabulary allows it,
else four. A checksum is masked (rotated and shifted) so that
a checksum of bytes that hold checksums stays a good one. The end byte lets
Spark's text writer produce the files, which commits each file only once its task
has succeeded, on every file system. The index is a separate Parquet table with
the place of each record, for readers that shuffle.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattshift.llm.byte_bpe import SEGMENT

HEADER = struct.Struct("<QI")
CHECK = struct.Struct("<I")
DOCUMENT = struct.Struct("<qB")
REMEMBERED = 1_000_000
CHARACTERS_AT_ONCE = 1_000_000
TEXT_BYTES_A_FILE = 256 * 1024 * 1024  # at most four times as much in ids

INDEX_SCHEMA = "file string, offset long, bytes long, doc_id long, position long, n_tokens long, ids_crc32 long"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class SegmentEncoder:
    """A byte-level tokenizer that is asked only once for each word it meets.

    Byte-level pieces end where white space begins, so the ids of a text are those
    of its segments, one after the other.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.id_bytes = 2 if max(self.tokenizer.get_vocab().values()) < 1 << 16 else 4
        self.known: dict[str, bytes] = {}

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.id_bytes == 2 else 'I'}", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        segments = [SEGMENT.findall(text) for text in texts]
        fresh = list(set().union(*segments) - self.known.keys())
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known.clear()
            fresh = list(set().union(*segments))
        for segment, encoding in zip(
            fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False), strict=True
        ):
            self.known[segment] = self.pack(encoding.ids)
        return [b"".join(map(self.known.__getitem__, found)) for found in segments]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> SegmentEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    return SegmentEncoder(definition)


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: bytes, id_bytes: int) -> bytes:
    """A record of packed ids, without its end byte."""
    payload = DOCUMENT.pack(doc_id, id_bytes) + ids
    size = struct.pack("<Q", len(payload))
    return size + CHECK.pack(masked_crc(size)) + payload + CHECK.pack(masked_crc(payload))


def unframe(data: memoryview, offset: int) -> tuple[int, int, np.ndarray]:
    """Offset of the next record, document id and token ids (uint32); raises if damaged."""
    size, check = HEADER.unpack_from(data, offset)
    first = offset + HEADER.size
    if masked_crc(data[offset : offset + 8]) != check:
        raise ValueError(f"damaged record size at byte {offset}")
    payload = data[first : first + size]
    if CHECK.unpack_from(data, first + size)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, id_bytes = DOCUMENT.unpack_from(payload)
    ids = np.frombuffer(payload[DOCUMENT.size :], f"<u{id_bytes}").astype("<u4")
    return first + size + CHECK.size + 1, doc_id, ids


def _in_parts(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= CHARACTERS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def write_token_files(documents: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None) -> None:
    """Encode every whole text, append ``end_id`` (an id of the vocabulary), and write
    records to a new folder.

    No special tokens are added, and their names in a text are ordinary text. A
    missing text leaves the end id alone. There are as many files as keep each well
    below the 2 GB that Spark can read as one value.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = encoder.pack([end_id])
        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for part in _in_parts([text.as_py() or "" for text in batch.column("text")]):
                records = [frame(next(doc_ids), ids + end, encoder.id_bytes) for ids in encoder.encode(part)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    rows = documents.select("doc_id", "text")
    n_files = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_BYTES_A_FILE + 1
    usual = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(n_files, "doc_id") if n_files > usual else rows.repartitionByRange("doc_id")
    in_order = in_order.sortWithinPartitions("doc_id")
    in_order.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.text(folder)


def index_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all record files of a folder, check them, and list their records.

    ``position`` is the number of ids before the record in its file, ``ids_crc32``
    the plain checksum of its ids as uint32.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data, offset, position, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    following, doc_id, ids = unframe(data, offset)
                    rows.append((offset, following - offset, doc_id, position, len(ids), zlib.crc32(ids)))
                    offset, position = following, position + len(ids)
                columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array([os.path.basename(path)] * len(rows), pa.string()), *columns],
                    ["file", "offset", "bytes", "doc_id", "position", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(scan, INDEX_SCHEMA)


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all records before this one."""
    # Spark pads the numbers in file names to five digits, so beyond that names are out of order.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    before = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    bases = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return index.join(bases, "file").withColumn("start", F.col("base") + F.col("position")).drop("base")


def read_sequences(spark: SparkSession, folder: str, records: DataFrame) -> DataFrame:
    """``doc_id`` and ``token_ids`` of the given rows of the index, in any order."""
    wanted = records.groupBy("file").agg(F.collect_list("offset").alias("offsets"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, offsets in zip(batch.column("content"), batch.column("offsets").to_pylist(), strict=True):
                data = memoryview(content.as_buffer())
                found = [unframe(data, offset) for offset in offsets]
                ids = [tokens.astype(np.int32) for *_, tokens in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id for _, doc_id, _ in found], pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                    ["doc_id", "token_ids"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return (
        files.withColumn("file", F.element_at(F.split("path", "/"), -1))
        .join(wanted, "file")
        .select("content", "offsets")
        .mapInArrow(cut, "doc_id long, token_ids array<int>")
    )
