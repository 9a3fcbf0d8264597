"""Serialize many small integer records into one compressed binary value for shuffling.

N-gram processing produces a record for every word in the corpus. As Spark rows these would take several times the
space of the text itself, so each task packs all records for one destination into a single payload, a *parcel*.
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from daymill.llm.batches import lengths_to_offsets, find_runs

_HEADER = "<BIB"  # field count, record count, bytes per value
_HEADER_BYTES = struct.calcsize(_HEADER)


def pack(records: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers with one row per field and one column per record."""
    records = np.ascontiguousarray(records, "<i8")
    byte_width = (int(records.max(initial=1)).bit_length() + 7) // 8
    # Split into byte planes: bytes of equal significance are similar, so they compress best when contiguous.
    planes = (
        records.view(np.uint8)
        .reshape(*records.shape, 8)[:, :, :byte_width]
        .transpose(2, 0, 1)
    )
    return struct.pack(_HEADER, *records.shape, byte_width) + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def pack_runs(
    keys: np.ndarray, fields: Sequence[np.ndarray]
) -> tuple[np.ndarray, pa.Array]:
    """Pack each run of equal ``keys`` into a parcel, and return the key of each run along with the parcels."""
    runs = find_runs(keys)
    parcels = [pack(np.stack([field[run] for field in fields])) for run in runs]
    return keys[[run.start for run in runs]], pa.array(parcels, pa.binary())


def unpack(parcels: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decompress one or more parcels into a single matrix, and return it with each record's parcel index."""
    payloads = parcels.to_pylist()
    headers = [struct.unpack_from(_HEADER, payload) for payload in payloads]
    record_counts = [n_records for _, n_records, _ in headers]
    offsets = lengths_to_offsets(record_counts)
    records = np.zeros((headers[0][0], offsets[-1], 8), np.uint8)
    for payload, (n_fields, n_records, byte_width), start in zip(
        payloads, headers, offsets[:-1].tolist(), strict=True
    ):
        data = pa.decompress(
            payload[_HEADER_BYTES:], n_fields * n_records * byte_width, "zstd"
        )
        for byte_index, plane in enumerate(
            np.frombuffer(data, np.uint8).reshape(byte_width, n_fields, n_records)
        ):
            records[:, start : start + n_records, byte_index] = plane
    return records.view("<i8")[:, :, 0], np.repeat(
        np.arange(len(payloads)), record_counts
    )
