"""Token ids of documents in compressed files from which single documents can be read.

A file is a run of independent zstandard frames, each holding the ids of some
whole documents as little-endian unsigned 32-bit integers. Two skippable
frames follow: the document table (ids of documents, their lengths and
frames), and the seek table of the public seekable zstandard format, with
every frame's sizes and checksum. Any zstandard program unpacks the file; a
reader that wants a few documents fetches only their frames.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oplens.llm.files import located, new_file
from oplens.llm.frames import range_buckets, stored

SEEK_MAGIC, TABLE_MAGIC, SEEKABLE = 0x184D2A5E, 0x184D2A5D, 0x8F92EAB1
CHECKSUMS = 0x80
#: Ids after which a frame ends, and a file.
FRAME_IDS, FILE_IDS = 1 << 17, 1 << 28
#: Letters, numbers and white space of Latin-1, and how a byte-level tokenizer splits such text into words.
L, N, S = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", " \t-\r\x85\xa0"
WORDS = re.compile(rf" ?[{L}]+|'(?:[stmd]|re|ve|ll)| ?[{N}]+| ?[^{L}{N}{S}]+|[{S}]+(?![^{S}])|[{S}]+")
#: Distinct words whose ids a task remembers.
REMEMBERED = 700_000
NO_ID = np.iinfo(np.int64).min


class Encoder:
    """Turns texts into ids exactly as a byte-level tokenizer does, but encodes each distinct word once.

    Such a tokenizer splits a text into words and encodes each on its own. So
    a text can be split first, and the ids of its words be put together.
    Texts that hold a special token or characters beyond Latin-1 are encoded whole,
    and so are all texts if the tokenizer splits or changes them in another way.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        settings = json.loads(self.tokenizer.to_str())
        split = settings["pre_tokenizer"] or {}
        self.by_words = (settings["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"]
                         and not split["add_prefix_space"])

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, text: str) -> bytes:
        if not self.by_words:
            return self._ids([text])[0]
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._ids([text])[0]
        if any(token in text for token in self.special):
            return self._ids([text])[0]
        words = WORDS.findall(text)
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(words)
        if new:
            self.known.update(zip(new, self._ids(list(new))))
        return b"".join(map(self.known.__getitem__, words))


@cache
def encoder(tokenizer_file: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_file)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _write_file(path: str, docs: Iterator[tuple[int, bytes]]) -> tuple[int, int, bool]:
    """Write documents until the file is full; return its documents, its ids and whether more are left."""
    frames, ids, lengths, frame_of = [], [], [], []
    packer, held, held_bytes, total, more = zstandard.ZstdCompressor(level=3), [], 0, 0, False
    with new_file(path) as out:
        def flush() -> None:
            nonlocal held, held_bytes
            if held:
                raw = b"".join(held)
                out.write(packed := packer.compress(raw))
                frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
                held, held_bytes = [], 0

        for doc_id, tokens in docs:
            ids.append(doc_id)
            lengths.append(len(tokens) // 4)
            frame_of.append(len(frames))
            held.append(tokens)
            held_bytes += len(tokens)
            total += len(tokens) // 4
            if held_bytes >= 4 * FRAME_IDS:
                flush()
            if total >= FILE_IDS:
                more = True
                break
        flush()
        columns = [np.array(ids, "<i8"), np.array(lengths, "<u4"), np.array(frame_of, "<u4")]
        out.write(_skippable(TABLE_MAGIC, packer.compress(b"".join(c.tobytes() for c in columns))))
        seek = b"".join(struct.pack("<III", *f) for f in frames)
        out.write(_skippable(SEEK_MAGIC, seek + struct.pack("<IBI", len(frames), CHECKSUMS, SEEKABLE)))
    return len(ids), total, more


def write(docs: DataFrame, path: str, tokenizer_file: str, *, doc_id: str = "doc_id", text: str = "text",
          end_id: int = 0) -> DataFrame:
    """Write the ids of all texts in ascending order of ``doc_id``, which must be an integer column.

    Every document ends with ``end_id``. A null text is an empty one. Null
    document ids come first; rows with equal ids are all kept, ordered by
    text. Returns one row per file, in order: path, bucket, part, n_docs and
    n_ids. An empty table gives no files.
    """
    end = struct.pack("<I", end_id)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        rows = ((b, NO_ID if i is None else i, t or "") for batch in batches for at in range(0, batch.num_rows, 128)
                for b, i, t in zip(*(column.to_pylist() for column in batch.slice(at, 128).columns)))
        row = next(rows, None)
        while row is not None:
            bucket, part, more = row[0], 0, True

            def own() -> Iterator[tuple[int, bytes]]:
                nonlocal row
                while row is not None and row[0] == bucket:
                    current, row = row, next(rows, None)
                    yield current[1], encode(current[2]) + end

            while more and row is not None and row[0] == bucket:
                name = f"{path}/{bucket:05d}-{part:05d}.tokens.zst"
                n_docs, n_ids, more = _write_file(name, own())
                yield pa.RecordBatch.from_pylist(
                    [{"path": name, "bucket": bucket, "part": part, "n_docs": n_docs, "n_ids": n_ids}])
                part += 1

    rows = (docs.select(range_buckets(docs, doc_id).cast("int").alias("bucket"), F.col(doc_id).cast("long").alias("id"),
                        F.col(text).alias("text"))
            .repartition("bucket").sortWithinPartitions("bucket", "id", "text"))
    return stored(rows.mapInArrow(files, "path string, bucket long, part long, n_docs long, n_ids long"), "token-files")


def read_documents(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Yield (doc_id, ids before it in the file, its ids as bytes) for ``wanted`` or all documents of a file.

    Only frames that hold such documents are read. A damaged frame raises ValueError.
    """
    store, name = located(path)
    with store.open_input_file(name) as f:
        size = f.size()
        n, flags, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        seek = np.frombuffer(f.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(seek[:, 0])])
        table_at = int(starts[-1]) + 8
        table = zstandard.decompress(f.read_at(size - 9 - 12 * n - 8 - table_at, table_at))
        n_docs = len(table) // 16
        ids = np.frombuffer(table, "<i8", n_docs)
        lengths, frame_of = np.frombuffer(table, "<u4", offset=8 * n_docs).reshape(2, n_docs).astype(np.int64)
        before = np.cumsum(lengths) - lengths
        unpacker = zstandard.ZstdDecompressor()
        chosen = np.arange(n_docs) if wanted is None else np.flatnonzero(np.isin(ids, list(wanted)))
        for frame in np.unique(frame_of[chosen]):
            raw = unpacker.decompress(f.read_at(int(seek[frame, 0]), int(starts[frame])), int(seek[frame, 1]))
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != seek[frame, 2]:
                raise ValueError(f"frame {frame} of {path} is damaged")
            first = before[np.searchsorted(frame_of, frame)]
            for i in chosen[frame_of[chosen] == frame]:
                at = 4 * int(before[i] - first)
                yield int(ids[i]), int(before[i]), raw[at:at + 4 * int(lengths[i])]


def read(files: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """Return doc_id, start and tokens (the ids' bytes) of ``wanted`` or all documents in the files of ``write``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    only = None if wanted is None else set(wanted)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                held, size = [], 0
                for doc_id, before, tokens in read_documents(path, only):
                    held.append({"doc_id": None if doc_id == NO_ID else doc_id, "start": base + before, "tokens": tokens})
                    size += len(tokens)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(held, SCHEMA)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, SCHEMA)

    before = Window.orderBy("bucket", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    based = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    tasks = max(1, min(files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism))
    return based.repartition(tasks, "path").mapInArrow(documents, "doc_id long, start long, tokens binary")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary())])


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_table(spark: SparkSession, docs: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token files and return, read back from them, where each document lies.

    Columns: doc_id, start, n_tokens (the end id included) and ids_crc32.
    """
    return read(write(docs, path, tokenizer_file)).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
