"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into frames that can be decompressed on their own. A table of frame sizes,
in a skippable frame at the end of the file, says where each frame starts; an index maps every
record to its file, its frame and its place within the frame. A record is read by
decompressing one frame. Any Zstandard tool still reads the whole file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import file_system, for_texts, stored
from platewise.llm.words import slices
from platewise.session import scratch_path
from platewise.sources.tables import read_table

# Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1 << 20
# Uncompressed bytes that one task reads back.
TASK_BYTES = 32 << 20
# Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
CAPTURE_DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Numbers of the seekable format: a skippable frame, and the mark that ends the seek table.
SKIPPABLE_FRAME = 0x184D2A5E
SEEKABLE_MARK = 0x8F92EAB1
INDEX = "record_id string, file string, frame int, start long, length long"


def record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool, date: str = CAPTURE_DATE) -> bytes:
    """One WARC record. A revisit has the headers of the response but not its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{record_id(page_id)}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or record_id(page_id), safe='%/:=&?~#+!$,;@()*[]')}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        lines += [f"WARC-Refers-To: <{record_id(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of a record: ids, type, digest as declared, payload (None for a revisit) and its length."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    revisit = fields["WARC-Type"] == "revisit"
    return {"record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
            "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None, "payload_bytes": length,
            "declared_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": None if revisit else payload}


class BundleWriter:
    """Writes records into frames of one file and ends it with the seek table."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.compressor = zstandard.ZstdCompressor()
        self.records: list[bytes] = []
        self.filled = 0
        self.frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Put a record in the open frame; returns the frame's number and the place in it."""
        if self.filled >= self.frame_bytes:
            self._close_frame()
        place = len(self.frames), self.filled
        self.records.append(record)
        self.filled += len(record)
        return place

    def _close_frame(self) -> None:
        packed = self.compressor.compress(b"".join(self.records))
        self.out.write(packed)
        self.frames.append((len(packed), self.filled))
        self.records, self.filled = [], 0

    def finish(self) -> None:
        if self.records:
            self._close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MARK)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - 9)
        count, _, mark = struct.unpack("<IBI", source.read(9))
        if mark != SEEKABLE_MARK:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, _ in struct.iter_unpack("<II", source.read(8 * count)):
            self.frames.append((at, packed))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed = self.frames[number]
        self.source.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.source.read(packed))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add payload, digest, revisit and refers_to to (page_id, url, html).

    Of pages with equal payloads of MIN_REVISIT_BYTES or more, the smallest page_id is stored
    and the others refer to it; repeated rows of that id are all stored. Only ids and digests
    are grouped. The few revisits are stored first, so Spark knows their size when it joins
    them to the pages.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    ids = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n"))
    firsts = (ids.filter(F.col("n") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
              .filter((F.col("pages") > 1) & F.col("refers_to").isNotNull()).drop("pages"))
    revisits = stored(ids.join(firsts, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                      .select("page_id", "digest", "refers_to").distinct(), "revisits")
    whole = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    same = whole["page_id"].eqNullSafe(revisits["page_id"]) & (whole["digest"] == revisits["digest"])
    return (whole.join(revisits, same, "left")
            .select(whole["page_id"], "url", "payload", whole["digest"],
                    F.col("refers_to").isNotNull().alias("revisit"), "refers_to"))


def write_archives(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write (page_id, url, html) as bundles under ``folder``; returns the index of records.

    Each task writes one file of its own name, so a task that is run again leaves the file of
    its first run unused and the index names the one that counts. A null html is empty, a null
    url is replaced by the record's own name.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        store.create_dir(path, recursive=True)
        name, writer = f"{uuid.uuid4().hex}.warc.zst", None
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            writer = BundleWriter(out, frame_bytes)
            for batch in batches:
                for first, end in slices(batch.column("payload")):
                    entries = []
                    for row in batch.slice(first, end - first).to_pylist():
                        record = make_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                             row["refers_to"], row["revisit"])
                        entries.append((record_id(row["page_id"]), name, *writer.add(record), len(record)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*entries), (pa.string(), pa.string(), pa.int32(),
                                                                        pa.int64(), pa.int64()))],
                        ["record_id", "file", "frame", "start", "length"])
            writer.finish()

    return stored(for_texts(with_revisits(pages)).mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``index``, all or a few, from the bundles under ``folder``.

    Entries are dealt out by frame, and each frame that holds one is decompressed once. The
    number of tasks follows the bytes to read, which the small index itself doesn't show.
    Returns record_id, record_type, refers_to, payload_bytes, declared_digest and payload.
    """
    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = file_system(folder)
        name, reader, number, frame = None, None, None, b""
        for part in parts:
            for (file, frame_number), entries in part.groupby(["file", "frame"], sort=False):
                if file != name:
                    name, number = file, None
                    reader = BundleReader(store.open_input_file(f"{path}/{file}"))
                if frame_number != number:
                    number, frame = frame_number, reader.frame(frame_number)
                yield pd.DataFrame([parse_record(frame[at:at + n])
                                    for at, n in zip(entries["start"], entries["length"])])

    size = index.agg(F.sum("length")).first()[0] or 0
    return (index.repartition(1 + size // TASK_BYTES, "file", "frame").sortWithinPartitions("file", "frame", "start")
            .mapInPandas(read, "record_id string, record_type string, refers_to string, payload_bytes long, "
                               "declared_digest string, payload binary"))


def archive_and_read(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages' archives and describe every record as it is read back.

    The digest of a response is worked out from the payload read, that of a revisit is the one
    its record declares.
    """
    page = lambda name: F.expr(f"try_cast(substring({name}, 10) AS BIGINT)")
    return (read_records(write_archives(pages, folder), folder)
            .select(page("record_id").alias("page_id"), "payload_bytes",
                    F.coalesce(F.sha2("payload", 256), "declared_digest").alias("payload_digest"),
                    "record_type", page("refers_to").alias("refers_to")))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in the shared folder and read all records back."""
    return archive_and_read(read_table(spark, root, "pages"), scratch_path(spark, "archives"))
