"""Binary keys that identify tree nodes and sort in creation order.

Ties between equal-cost merges are broken in favour of the oldest nodes, so tasks must be able to order
nodes without knowing their global sequence numbers. Points sort first, in input order. Merges follow,
ordered by cost and then by their older child. The key encoding is:

    point   0x00, the point's id
    merge   0x01, the cost, the key of the older child

Spark and Python both compare these keys byte by byte, and tasks can generate them without coordination.
"""

from __future__ import annotations

import math
import struct
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Keys = TypeVar("Keys", Column, np.ndarray)

_POINT_PREFIX = b"\x00"
_MERGE_PREFIX = b"\x01"
_HEADER_FORMAT = ">cd"
_SIGN_BIT = -(2**63)

MAX_KEY = b"\xff"
"""Sentinel that sorts after every node key. Used as the parent key of root nodes."""


def point_key(point_id: Column) -> Column:
    """Encode an integer point id as a node key."""
    unsigned_id = point_id.cast("long").bitwiseXOR(F.lit(_SIGN_BIT))
    return F.concat(F.lit(_POINT_PREFIX), F.unhex(F.lpad(F.hex(unsigned_id), 16, "0")))


def is_point(key: Keys) -> Keys:
    """Return whether each key in a column or array identifies a point rather than a merge."""
    return key < _MERGE_PREFIX


def merge_key(cost: float, older: bytes, younger: bytes) -> bytes:
    """Build a merge node's key, ensuring it sorts after both children even if rounding lowered its cost."""
    key = struct.pack(_HEADER_FORMAT, _MERGE_PREFIX, cost) + older
    if key > younger:
        return key
    _, child_cost = struct.unpack_from(_HEADER_FORMAT, younger)
    return (
        struct.pack(_HEADER_FORMAT, _MERGE_PREFIX, math.nextafter(child_cost, math.inf))
        + older
    )


def upper_bound_key(cost: float) -> bytes:
    """Return a key that sorts after all merges costing at most `cost` and before those costing more."""
    return struct.pack(_HEADER_FORMAT, _MERGE_PREFIX, cost + 0.0) + MAX_KEY
