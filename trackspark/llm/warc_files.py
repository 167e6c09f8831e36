"""Read and write individual WARC files within a task, streaming to keep memory use bounded."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

from trackspark.llm.warc_records import build_corrupt_record, parse_records
from trackspark.sources.file_tree import Storage

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
# Deflate expands by at most about 1000x, so this also bounds the decompressed size of each read.
_READ_BYTES = 16 << 10
# On other file systems, an object becomes visible only once it is fully written.
_NON_ATOMIC_WRITE_FILESYSTEMS = ("local", "hdfs")


def write_file(
    storage: Storage, file_name: str, records: Iterable[bytes], compression_level: int
) -> None:
    """Write each record as a separate gzip member. The write is atomic, and a retry overwrites the file."""
    file_system, root = storage
    use_temp_file = file_system.type_name in _NON_ATOMIC_WRITE_FILESYSTEMS
    path = (
        f"{root}/.{uuid.uuid4().hex}.open" if use_temp_file else f"{root}/{file_name}"
    )
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            stream.write(zlib.compress(record, compression_level, _GZIP_WBITS))
    if use_temp_file:
        file_system.move(path, f"{root}/{file_name}")


def read_file(storage: Storage, file_name: str) -> Iterator[dict]:
    """Yield the records of a WARC file. Corrupt byte ranges in a compressed file are reported and skipped."""
    file_system, root = storage
    with file_system.open_input_file(f"{root}/{file_name}") as file:
        if not file_name.endswith(".gz"):
            yield from parse_records(iter(lambda: file.read(_READ_BYTES), b""))
            return
        reader = _GzipMemberReader(file)
        while reader.start < file.size():
            yield from parse_records(reader.inflate())
            if (corrupt_start := reader.start) < file.size():
                reader.skip_damage()
                yield build_corrupt_record(file_name, corrupt_start, reader.start)


class _GzipMemberReader:
    """Reader for the gzip members of a file, beginning at byte offset ``start``."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start = file, 0

    def inflate(self) -> Iterator[bytes]:
        """Yield decompressed chunks until EOF or the first error. On error, ``start`` points to the corrupt member."""
        position = self.file.seek(self.start)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while data := self.file.read(_READ_BYTES):
            position += len(data)
            while data:
                try:
                    content = decompressor.decompress(data)
                except zlib.error:
                    return
                yield content
                data = decompressor.unused_data
                if decompressor.eof:
                    self.start, decompressor = position - len(data), zlib.decompressobj(
                        _GZIP_WBITS
                    )

    def skip_damage(self) -> None:
        """Advance ``start`` to the next gzip magic number, or to EOF if there is none."""
        overlap = len(_GZIP_MAGIC) - 1
        for position in range(self.start + 1, self.file.size(), _READ_BYTES):
            if (
                magic_offset := self.file.read_at(_READ_BYTES + overlap, position).find(
                    _GZIP_MAGIC
                )
            ) >= 0:
                self.start = position + magic_offset
                return
        self.start = self.file.size()
