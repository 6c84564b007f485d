"""Record file format that a training data loader can read without Spark. Values are little-endian.

    <name>.records   per record: uint64 length, uint32 masked CRC-32 of those eight bytes,
                     the payload, uint32 masked CRC-32 of the payload
    payload          int64 doc_id, uint8 1 if the id is null, uint8 bytes per token, the tokens
    <name>.index     uint64 offset of every record, followed by the file size

Framing and checksum masking follow TFRecord, but with zlib's CRC-32 as the checksum.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
from pyarrow import fs

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
_FRAME_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 1 << 20


class Record(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


class CorruptRecordError(ValueError):
    """Raised when a record does not match its checksums or its index."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, rotated and offset so it stays reliable on data that embeds its own CRC."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def serialize_record(record: Record) -> bytes:
    header = _HEAD.pack(record.doc_id or 0, record.doc_id is None, record.ids.itemsize)
    payload = header + record.ids.tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def deserialize_record(frame: bytes) -> Record:
    length = frame[: _LENGTH.size]
    payload = frame[_FRAME_HEADER_BYTES : -_CHECKSUM.size]
    if frame[_LENGTH.size : _FRAME_HEADER_BYTES] != masked_checksum(length):
        raise CorruptRecordError("The length of a record fails its checksum")
    if _LENGTH.unpack(length)[0] != len(payload):
        raise CorruptRecordError("A record is not as long as its frame says")
    if frame[-_CHECKSUM.size :] != masked_checksum(payload):
        raise CorruptRecordError("The payload of a record fails its checksum")
    doc_id, is_null, bytes_per_token = _HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_token}", offset=_HEAD.size)
    return Record(None if is_null else doc_id, ids)


class RecordFile:
    """A record file and its index in `folder`, a local path or a URI that PyArrow can open."""

    def __init__(self, folder: str, name: str) -> None:
        if urlsplit(folder).scheme in ("", "file"):
            self._files = fs.LocalFileSystem()
            self._folder = folder.removeprefix("file:")
        else:
            self._files, self._folder = fs.FileSystem.from_uri(
                folder.replace("s3a:", "s3:", 1)
            )
        self._records = f"{self._folder}/{name}.records"
        self._index = f"{self._folder}/{name}.index"

    def write(self, records: Iterable[Record], file_bytes: int) -> tuple[int, int]:
        """Write records until the file reaches `file_bytes`; return the record and token counts."""
        self._files.create_dir(self._folder)
        offsets, n_tokens = array("Q", [0]), 0
        with self._files.open_output_stream(
            self._records, buffer_size=_BUFFER_BYTES
        ) as output:
            for record in records:
                offsets.append(offsets[-1] + output.write(serialize_record(record)))
                n_tokens += len(record.ids)
                if offsets[-1] >= file_bytes:
                    break
        with self._files.open_output_stream(self._index) as output:
            output.write(np.asarray(offsets, "<u8").tobytes())
        return len(offsets) - 1, n_tokens

    def read(
        self, indices: Iterable[int] | None = None
    ) -> Iterator[tuple[int, Record]]:
        """Read the records at `indices` with one seek each, or stream them all if it is None.

        Validates each record and yields `(token_offset, record)`, where the offset is the number
        of tokens that precede the record in the file.
        """
        with self._files.open_input_stream(self._index) as index_file:
            offsets = np.frombuffer(index_file.read(), "<u8").tolist()
        overhead = _FRAME_HEADER_BYTES + _HEAD.size + _CHECKSUM.size
        is_sequential = indices is None
        if is_sequential:
            indices = range(len(offsets) - 1)
            source = self._files.open_input_stream(
                self._records, buffer_size=_BUFFER_BYTES
            )
        else:
            source = self._files.open_input_file(self._records)
        with source:
            for i in indices:
                if not is_sequential:
                    source.seek(offsets[i])
                record = deserialize_record(source.read(offsets[i + 1] - offsets[i]))
                yield (offsets[i] - i * overhead) // record.ids.itemsize, record
