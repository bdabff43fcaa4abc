"""Token-id files: every id in the fewest bits the vocabulary needs, readable from any position.

A file holds blocks of bit-packed ids, then the documents' keys and id counts, the blocks' byte
offsets and a fixed-size footer. A reader unpacks only the blocks that a range of ids touches, with
numpy operations over whole blocks.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.arrow_text import text_slices
from carelake.llm.token_ids import token_encoder, tokenizer_path
from carelake.workspace import run_dir

MAGIC = b"TOKBITS1"
#: Ids in a block; a multiple of 8, so that every block ends on a byte.
BLOCK = 1 << 16
#: Stands for a null key in a file.
NO_KEY = -(1 << 63)
#: Bits per id, ids, documents, blocks, magic.
FOOTER = struct.Struct("<QQQQ8s")


def bits_needed(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as big-endian numbers of ``bits`` bits each, without gaps; zero bits fill the last byte."""
    wide = np.ascontiguousarray(ids, ">u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits :]).tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = flat
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


class TokenFileWriter:
    """Writes one file from consecutive runs of documents."""

    def __init__(self, uri: str, bits: int):
        filesystem, path = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.bits = filesystem.open_output_stream(path), bits
        self.rest, self.keys, self.counts, self.offsets = np.empty(0, np.uint32), [], [], [0]

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        for start in range(0, whole, BLOCK):
            self._block(ids[start : start + BLOCK])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        data = pack_bits(ids, self.bits)
        self.out.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> int:
        """Finish the file; the number of ids in it."""
        if len(self.rest):
            self._block(self.rest)
        counts = np.concatenate(self.counts)
        self.out.write(np.concatenate(self.keys).astype("<i8").tobytes())
        self.out.write(counts.astype("<i8").tobytes())
        self.out.write(np.array(self.offsets, "<i8").tobytes())
        self.out.write(FOOTER.pack(self.bits, counts.sum(), len(counts), len(self.offsets) - 1, MAGIC))
        self.out.close()
        return int(counts.sum())


class TokenFile:
    """Random access to a written file: document keys and counts, and any range of ids."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        self.file = filesystem.open_input_file(path)
        end = self.file.size() - FOOTER.size
        self.bits, self.ids, documents, blocks, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        tail = 8 * (2 * documents + blocks + 1)
        index = np.frombuffer(self.file.read_at(tail, end - tail), "<i8")
        self.keys, self.counts, self.offsets = np.split(index, [documents, 2 * documents])

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` on, reading only the blocks that hold them."""
        if not count:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (start + count - 1) // BLOCK + 1
        data = self.file.read_at(int(self.offsets[last] - self.offsets[first]), int(self.offsets[first]))
        ids = unpack_bits(data, self.bits, min(last * BLOCK, self.ids) - first * BLOCK)
        return ids[start - first * BLOCK :][:count]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts in ascending ``doc_id`` order into token files under ``folder``.

    Returns the manifest, one row per file: ``file``, ``first_doc_id`` and ``n_ids``. Null texts
    hold the end id alone; repeated rows are kept side by side; an empty table gives no file. Each
    task attempt writes under a name of its own and only finished files enter the manifest, so a
    repeated task leaves nothing wrong behind. ``folder`` must be a location that all executors
    share and that Arrow can open.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = writer = None
        for part in text_slices(batches, "text"):
            keys = pc.fill_null(part.column("doc_id"), NO_KEY).to_numpy()
            if writer is None:
                encoder, first = token_encoder(tokenizer), int(keys[0])
                uri = f"{folder}/{uuid.uuid4().hex}.tok"
                writer = TokenFileWriter(uri, bits_needed(encoder.tokenizer.get_vocab_size()))
            ids, counts = encoder.encode(part.column("text"), end_id)
            writer.add(keys, counts, ids)
        if writer is not None:
            yield pa.RecordBatch.from_pydict({"file": [uri], "first_doc_id": [first], "n_ids": [writer.close()]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "file string, first_doc_id long, n_ids long")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files in ``manifest``, as read back from them.

    Columns: ``doc_id``, ``start`` (ids of all documents before it, over all files), ``n_tokens``
    and ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["file"])
                starts = np.cumsum(file.counts) - file.counts
                done = 0
                while done < len(starts):  # runs of documents of about 16 blocks
                    stop = max(done + 1, int(np.searchsorted(starts, starts[done] + 16 * BLOCK)))
                    counts, at = file.counts[done:stop], starts[done:stop] - starts[done]
                    ids = memoryview(file.read(int(starts[done]), int(counts.sum())).astype("<u4")).cast("B")
                    sums = [zlib.crc32(ids[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), counts.tolist(), strict=True)]
                    keys = pa.array(file.keys[done:stop], mask=file.keys[done:stop] == NO_KEY)
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(starts[done:stop] + row["before"]), pa.array(counts), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    done = stop

    # one row per file, so the running total over files is a small table
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("first_doc_id", "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("file", before.alias("before"))
    # a given number of partitions is kept, where Spark would merge these few bytes into one task
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to bit-packed files and report each document from them."""
    folder = run_dir(spark, "token_files")
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    written = write_token_files(documents, f"{folder}/ids", tokenizer_path("byte_bpe_50k.json"))
    written.write.parquet(f"{folder}/manifest")
    return read_token_files(spark.read.parquet(f"{folder}/manifest"))
