"""Serialize arrays of fixed-width records as compressed binary values, so a shuffle moves many records per row."""

import numpy as np
import pyarrow as pa
import zstandard

from tidewell.llm.arrays import find_run_starts
from tidewell.session import register_modules_by_value

register_modules_by_value(__name__)


def compress_records(records: np.ndarray) -> bytes:
    """Compress records with zstd. Bytes are first grouped by position, so small numbers compress very well."""
    byte_planes = (
        np.frombuffer(records.tobytes(), np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_records(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> list[np.ndarray]:
    """Decompress each binary value into an array of records."""
    buffers = (
        np.frombuffer(zstandard.decompress(blob), np.uint8)
        for blob in blobs.to_pylist()
    )
    return [
        np.frombuffer(buffer.reshape(dtype.itemsize, -1).T.tobytes(), dtype)
        for buffer in buffers
    ]


def hash_to_shard(hashes: np.ndarray, num_shards: int | np.ndarray) -> np.ndarray:
    """Map each unsigned 64-bit hash to one of ``num_shards`` equal-width hash ranges."""
    shift = np.uint64(32)
    return (
        (hashes >> shift) * np.asarray(num_shards).astype(np.uint64) >> shift
    ).astype(np.int64)


def split_into_shards(
    records: np.ndarray, hashes: np.ndarray, shards: int
) -> tuple[list[int], list[bytes]]:
    """Range-partition records sorted by ``hashes``, returning the non-empty shards' ids and compressed records."""
    shard_ids = hash_to_shard(hashes, shards)
    starts = find_run_starts(shard_ids)
    return shard_ids[starts].tolist(), [
        compress_records(part) for part in np.split(records, starts)[1:]
    ]
