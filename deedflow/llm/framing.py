"""Binary format of a token record. All integers are little-endian.

======== ===========================================================
uint64   length of the payload
uint32   masked CRC-32 of the length field
payload  bool: has an id; int64: the id; uint8: bytes per token; tokens
uint32   masked CRC-32 of the payload
======== ===========================================================

The length has its own checksum, so a reader can detect a corrupt length before using it. Checksums
are masked because the plain CRC of any data followed by its own CRC is a constant. The layout
matches TFRecord, but uses zlib's CRC-32, so it is not compatible with TFRecord readers.
"""

import struct
import zlib

import numpy as np

_HEADER_FORMAT = "<?qB"
_MASK_DELTA = 0xA282EAD8


def pack(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a record, using two bytes per token if all token ids fit and four otherwise."""
    width = 2 if token_ids.max(initial=0) < 2**16 else 4
    header = struct.pack(_HEADER_FORMAT, doc_id is not None, doc_id or 0, width)
    payload = header + token_ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, _checksum(length), payload, _checksum(payload)))


def unpack(record: bytes) -> tuple[int | None, np.ndarray]:
    """Deserialize a record from :func:`pack`. Raise ``ValueError`` if corrupt or truncated."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != _checksum(length):
        raise ValueError("The length of the record fails its checksum")
    if length != len(payload).to_bytes(8, "little"):
        raise ValueError("The record does not have the length that it states")
    if record[-4:] != _checksum(payload):
        raise ValueError("The payload of the record fails its checksum")
    has_id, doc_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return doc_id if has_id else None, token_ids


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(4, "little")
