"""Serialize integer arrays into one binary payload for shuffling, using a few bytes per element."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

MESSAGE_SCHEMA = "target int, source int, parcel binary"
_ARROW_SCHEMA = pa.schema(
    {"target": pa.int32(), "source": pa.int32(), "parcel": pa.binary()}
)


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Compress 64-bit integer arrays, flattening matrices and delta-encoding sorted arrays."""
    header, byte_planes = [len(arrays)], []
    for array in arrays:
        values = np.ravel(array).astype("<u8")
        is_sorted = bool((values[1:] >= values[:-1]).all())
        if is_sorted:
            values[1:] = np.diff(values)
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), byte_width, is_sorted]
        byte_planes.append(
            values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
        )
    uncompressed = b"".join([np.array(header, "<u4").tobytes(), *byte_planes])
    return len(uncompressed).to_bytes(4, "little") + pa.compress(
        uncompressed, "zstd", asbytes=True
    )


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Deserialize a payload into flat arrays of signed 64-bit integers."""
    uncompressed = pa.decompress(
        parcel[4:], int.from_bytes(parcel[:4], "little"), "zstd", asbytes=True
    )
    num_arrays = int.from_bytes(uncompressed[:4], "little")
    arrays, offset = [], 4 + 12 * num_arrays
    for size, byte_width, is_sorted in (
        np.frombuffer(uncompressed, "<u4", 3 * num_arrays, 4).reshape(-1, 3).tolist()
    ):
        padded = np.zeros((size, 8), np.uint8)
        for byte_index in range(byte_width):
            padded[:, byte_index] = np.frombuffer(uncompressed, np.uint8, size, offset)
            offset += size
        values = padded.view("<i8").ravel()
        arrays.append(np.cumsum(values) if is_sorted else values)
    return arrays


def build_message_table(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    """Build an Arrow table matching `MESSAGE_SCHEMA` from (target, source, payload) rows."""
    rows = list(rows)
    return pa.table(
        [[row[column] for row in rows] for column in range(3)], schema=_ARROW_SCHEMA
    )


def index_by_source(messages: pa.Table) -> dict[int, bytes]:
    """Index a single target's payloads by source. Assumes one message per source."""
    return dict(
        zip(messages["source"].to_pylist(), messages["parcel"].to_pylist(), strict=True)
    )


def group_indices_by_target(targets: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct target to the indices where it occurs, preserving input order."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    sorted_targets = targets[order]
    groups = np.split(
        order, np.flatnonzero(sorted_targets[1:] != sorted_targets[:-1]) + 1
    )
    return {int(targets[indices[0]]): indices for indices in groups if len(indices)}
