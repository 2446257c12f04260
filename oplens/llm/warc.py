"""Web archives (WARC 1.1): a writer, and a Spark data source that reads only what a query needs.

Every record is a gzip member of its own. The writer notes the member's length
in the gzip header's extra field, so a reader that does not want a record
jumps over it after unpacking its headers.
"""

from __future__ import annotations

import gzip
import re
import struct
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from oplens.llm.files import located, new_file

#: Bytes after which an archive file ends, and payloads below which repeats are stored again.
FILE_BYTES, LEAST_REVISIT = 1 << 27, 100
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Columns that stand in a record's headers, and the header of each.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
           "payload_bytes": "X-Payload-Length"}
SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "payload_bytes string, payload binary")
#: The extra field of a member: its whole length, under the letters LX.
EXTRA = struct.Struct("<H2sHI")


def _member(content: bytes) -> bytes:
    packed = gzip.compress(content, 6, mtime=0)
    length = len(packed) + EXTRA.size
    return packed[:3] + b"\x04" + packed[4:10] + EXTRA.pack(EXTRA.size - 2, b"LX", 4, length) + packed[10:]


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return _member(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


def _percent(found: re.Match) -> str:
    return "".join(f"%{b:02X}" for b in found[0].encode())


def write(pages: DataFrame, path: str, *, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record for every row of (page_id, url, payload) to archive files below ``path``.

    Of pages with equal payloads of at least LEAST_REVISIT bytes, the one with
    the smallest id is a response; the others are revisits that refer to it
    and hold no payload. A null payload is empty, a null url is left out.
    White space and control characters in a url are percent-encoded.
    """
    hashed = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    firsts = (hashed.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = hashed.join(firsts, "digest", "left").select(
        "page_id", "url", "digest", F.octet_length("payload").alias("size"),
        F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"), "payload")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for row in (r for b in batches for i in range(0, b.num_rows, 64) for r in b.slice(i, 64).to_pylist()):
            again = row["refers_to"] is not None
            url = row["url"] and re.sub(r"[\x00-\x20\x7f\x85\u2028\u2029]", _percent, row["url"])
            yield _record({
                "WARC-Type": "revisit" if again else "response", "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
                "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{row['digest']}",
                "X-Payload-Length": row["size"], "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if again else None,
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None,
                "Content-Type": "application/http;msgtype=response"}, HTTP + (b"" if again else row["payload"]))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, part = records(batches), 0
        record = next(left, None)
        while record is not None:
            name, size = f"{path}/pages-{TaskContext.get().partitionId():06d}-{part:04d}.warc.gz", 0
            with new_file(name) as out:
                while record is not None and size < FILE_BYTES:
                    out.write(record)
                    size += len(record)
                    record = next(left, None)
            yield pa.RecordBatch.from_pydict({"path": [name]})
            part += 1

    # Sorted rows make a repeated task write the same files again.
    marked.sortWithinPartitions("page_id", "url", "digest").mapInArrow(files, "path string").write.format("noop").mode(
        "overwrite").save()


def read_records(path: str, wanted: dict[str, set[str]] | None = None, payloads: bool = True) -> Iterator[tuple]:
    """Yield the records of one archive file as rows of SCHEMA.

    ``wanted`` holds allowed values by column. A record's headers are unpacked
    first; if it is not wanted, or has no payload to be read, the rest is skipped.
    """
    store, name = located(path)
    with store.open_input_file(name) as f:
        at, size = 0, f.size()
        while at < size:
            head = f.read_at(min(4096, size - at), at)
            length = EXTRA.unpack_from(head, 10)[3] if head[3] & 4 and head[12:14] == b"LX" else None
            unpack = zlib.decompressobj(31)
            text, read = unpack.decompress(head), len(head)
            while b"\r\n\r\n" not in text:
                text += unpack.decompress(more := f.read_at(65536, at + read))
                read += len(more)
                if not more:
                    raise ValueError(f"{path} is cut off at {at}")
            headers = dict(re.findall(r"^([^:\r\n]+): ?([^\r\n]*)", text[:text.index(b"\r\n\r\n")].decode(), re.M))
            found = {column: headers.get(header) for column, header in HEADERS.items()}
            take = all(found[c] in values for c, values in (wanted or {}).items())
            payload = None
            if length is None or take and payloads and found["record_type"] == "response":
                parts = [text]
                while not unpack.eof:
                    more = f.read_at(1 << 20, at + read)
                    if not more:
                        raise ValueError(f"{path} is cut off at {at}")
                    parts.append(unpack.decompress(more))
                    read += len(more)
                length = read - len(unpack.unused_data)
                if take and payloads and found["record_type"] == "response":
                    block = b"".join(parts).split(b"\r\n\r\n", 1)[1][:int(headers["Content-Length"])]
                    payload = block.split(b"\r\n\r\n", 1)[1] if block.startswith(b"HTTP/") else block
            at += length
            if take:
                yield *found.values(), payload


class Files(InputPartition):
    def __init__(self, paths: list[str]) -> None:
        super().__init__(paths)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and membership tests on header columns; Spark applies the others."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in HEADERS or None in values:
                yield f
            else:
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values

    def partitions(self) -> Sequence[InputPartition]:
        """One partition per file, small files together up to FILE_BYTES / 4."""
        store, name = located(self.path)
        prefix = self.path[:len(self.path) - len(name)] if self.path.endswith(name) else ""
        out, room = [], 0
        for info in sorted(store.get_file_info(fs.FileSelector(name, recursive=True, allow_not_found=True)), key=lambda i: i.path):
            if info.path.endswith((".warc.gz", ".warc")):
                if room < info.size:
                    out.append([])
                    room = FILE_BYTES // 4
                out[-1].append(prefix + info.path)
                room -= info.size
        return [Files(paths) for paths in out] or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        for path in partition.value:
            yield from read_records(path, self.wanted, self.payloads)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payloads=false`` leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


def read(spark: SparkSession, path: str, **options: str) -> DataFrame:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").options(**options).load(path)


def page_records(records: DataFrame) -> DataFrame:
    """One row per record, by page: size and digest of the full payload, the record's type and what it refers to.

    Size and digest of a response come from its payload as read, those of a revisit from its headers.
    """
    page = r"^<urn:page:(-?\d+)>$"
    number = [F.nullif(F.regexp_extract(c, page, 1), F.lit("")).cast("long") for c in ("record_id", "refers_to")]
    return records.select(
        number[0].alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_bytes").cast("long")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", number[1].alias("refers_to"))
