"""Read and write WARC files (ISO 28500) using Spark's built-in file sources.

Each record is a row with two binary columns: ``head``, the header from the version line through the
blank line, and ``block``, the record's content block.
"""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat

from tallyhouse.llm.tasks import BATCH_BYTES, map_rows

Fields = list[tuple[str, str]]

RECORD_END = "\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
FIELD = re.compile(r"^([^\s:]+)[ \t]*:(.*(?:\n[ \t].*)*)", re.MULTILINE)
LINE_BREAK = re.compile(r"[\r\n]\s*")
SPLIT_SETTINGS = [
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
]
UNSPLIT_BYTES = 1 << 46


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the WARC files under a path, using one task per file.

    Returns ``file``, ``offset`` (in the uncompressed file), ``head``, ``block`` and ``problem``.
    A corrupt record yields a row with an error message and a null block. Parsing resumes at the
    next record, even if it starts within the corrupt record's declared length. Decompression errors
    fail the job, as with any Spark source.

    Record boundaries depend on Content-Length, so files are not splittable. Compressed or not, each
    file is streamed in chunks, so memory usage depends on record size rather than file size.
    """
    chunks = _session_without_file_splits(spark).read.text(path, lineSep=RECORD_END)
    chunks = chunks.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value)"
    )
    # A union inherits the session of its left side, so downstream steps use the caller's config.
    chunks = spark.createDataFrame([], chunks.schema).limit(0).union(chunks)

    def read_files(rows):
        for (file_path, file_size), file_rows in groupby(rows, itemgetter(0, 1)):
            stream = io.BufferedReader(
                _ReassembledStream(map(itemgetter(2), file_rows), file_size)
            )
            yield from ((file_path, *record) for record in split_records(stream))

    schema = "file string, offset long, head binary, block binary, problem string"
    return map_rows(chunks, read_files, schema)


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write rows with a non-null ``head`` and ``block`` to a new directory, one file per partition.

    The text writer passes bytes through unchanged. Compression is per file, not per record.
    """
    serialized = records.select(concat("head", "block").cast("string")).dropna()
    serialized.write.text(path, compression=compression, lineSep=RECORD_END)


def split_records(stream: BinaryIO) -> Iterator[tuple]:
    """Yield ``(offset, head, block, problem)`` for each record in a file."""
    cursor, skipping = _StreamCursor(stream), False
    while line := cursor.readline():
        offset = cursor.tell() - len(line)
        cursor.release()
        if VERSION_LINE.fullmatch(line):
            head, block, error = _read_record(line, cursor)
            skipping = error is not None
            yield offset, head, block, error
        elif line.strip() and not skipping:
            skipping = True
            yield offset, None, None, "bytes outside a record"


def parse_fields(head: bytes) -> Fields:
    """Parse a WARC or HTTP header into ordered (name, value) pairs, joining folded lines."""
    fields = FIELD.findall(head.decode(errors="replace"))
    return [(name, LINE_BREAK.sub(" ", value.strip())) for name, value in fields]


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with a ``sha1:`` prefix, the format used by crawlers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_head(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Build a record header from the non-null fields and the block's Content-Length."""
    lines = [
        f"{name}: {LINE_BREAK.sub(' ', value)}"
        for name, value in fields
        if value is not None
    ]
    return "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    ).encode()


def _session_without_file_splits(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, except that scans use exactly one task per file."""
    session = spark.newSession()
    overrides = dict.fromkeys(SPLIT_SETTINGS, str(UNSPLIT_BYTES))
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on ``RECORD_END``.

    A trailing delimiter can only be detected for uncompressed files, by checking the file size.
    """

    def __init__(self, chunks: Iterator[bytes], file_size: int) -> None:
        self._pieces = chunks
        self._unread = memoryview(next(chunks))
        self._left = file_size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        eof_chunk = b"" if self._left == len(RECORD_END) else None
        if not self._unread and (chunk := next(self._pieces, eof_chunk)) is not None:
            self._unread = memoryview(RECORD_END.encode() + chunk)
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        self._left -= size
        return size


class _StreamCursor:
    """A buffered stream reader that can seek back to any offset since the last ``release``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._held = io.BytesIO()
        self._start = 0
        self._end = 0

    def tell(self) -> int:
        return self._start + self._held.tell()

    def seek(self, offset: int) -> bool:
        """Seek to an offset. Return False if the stream ends before it."""
        while self._end < offset:
            if not self._hold(self._stream.read(min(offset - self._end, BATCH_BYTES))):
                return False
        self._held.seek(offset - self._start)
        return True

    def readline(self) -> bytes:
        line = self._held.readline()
        return (
            line if line.endswith(b"\n") else line + self._hold(self._stream.readline())
        )

    def between(self, start: int, end: int) -> bytes:
        """Return the already buffered bytes in ``[start, end)``, leaving the cursor at ``end``."""
        self.seek(start)
        return self._held.read(end - start)

    def release(self) -> None:
        if self.tell() == self._end:
            self._held, self._start = io.BytesIO(), self._end

    def _hold(self, content: bytes) -> bytes:
        self._held.seek(0, io.SEEK_END)
        self._end += self._held.write(content)
        return content


def _read_record(
    version_line: bytes, cursor: _StreamCursor
) -> tuple[bytes, bytes | None, str | None]:
    """Read a record. If corrupt, leave the cursor after its header, as its length is unreliable."""
    lines = [version_line]
    while lines[-1].strip(b"\r\n"):
        line = cursor.readline()
        if VERSION_LINE.fullmatch(line):
            cursor.seek(cursor.tell() - len(line))
            return b"".join(lines), None, "the head is cut short"
        lines.append(line)
    head = b"".join(lines)
    length = fields_to_dict(parse_fields(head)).get("content-length", "")
    if not re.fullmatch("[0-9]{1,10}", length):
        return head, None, "no valid Content-Length"

    start = cursor.tell()
    end = cursor.tell() + int(length)
    if error := _check_record_terminator(cursor, end):
        cursor.seek(start)
        return head, None, error
    return head, cursor.between(start, end), None


def _check_record_terminator(cursor: _StreamCursor, end: int) -> str | None:
    """Return an error unless two line breaks follow the block (or one, as some writers emit)."""
    if not cursor.seek(end):
        return "the file ends inside the block"
    first = cursor.readline()
    second = cursor.readline()
    if first.strip() or (second.strip() and not VERSION_LINE.fullmatch(second)):
        return "the block doesn't end at Content-Length"
    return None
