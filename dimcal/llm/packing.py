"""Deal numpy rows out to groups of keys, many rows in one binary value.

Steps that compare millions of text positions spend more on moving a row per position than on
comparing them. Here each task packs the rows it has for one group of keys into one value. Spark
shuffles these values by group, and each group is compared with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Columns of packed rows.
PACKED = "key_group int, packed binary"
#: Text whose positions one group of keys takes, on average.
GROUP_BYTES = 8 << 20
#: So many groups (as a power of two) there are at least, to keep all cores busy.
LEAST_BITS = 8


def group_bits(text_bytes: int) -> int:
    """How many leading bits of a key name its group, so that groups stay small on any corpus."""
    return max(LEAST_BITS, (text_bytes // GROUP_BYTES).bit_length())


def packed(rows: np.ndarray, keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """A structured array as one value per group; equal ``keys`` (evenly spread) share a group.

    The first bytes of all rows come first, then all second bytes and so on: bytes that are
    mostly zero then lie together and compress to almost nothing.
    """
    order = np.argsort(keys)
    groups = (keys[order] >> np.uint64(64 - bits)).astype(np.int32)
    heads = np.flatnonzero(np.diff(groups, prepend=-1))
    planes = rows.take(order).view(np.uint8).reshape(len(rows), rows.itemsize)
    ends = np.append(heads[1:], len(rows))
    values = [planes[a:b].T.tobytes() for a, b in zip(heads.tolist(), ends.tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array(groups[heads]), pa.array(values, pa.binary())], names=["key_group", "packed"]
    )


def unpacked(values: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    """The rows of all ``values`` as one structured array."""
    parts = [np.frombuffer(v.as_buffer(), np.uint8).reshape(kind.itemsize, -1) for v in values]
    return np.ascontiguousarray(np.concatenate(parts, axis=1).T).reshape(-1).view(kind)


def holders(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest and the largest id among the rows with its key."""
    if not len(keys):
        return ids, ids
    order = np.argsort(keys)
    ordered, held = keys[order], ids[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    heads, own = np.flatnonzero(new), np.empty(len(keys), np.int64)
    own[order] = np.cumsum(new) - 1
    return np.minimum.reduceat(held, heads)[own], np.maximum.reduceat(held, heads)[own]
