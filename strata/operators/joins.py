"""Joins against small sides whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MAX_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows measure at most ``max_bytes`` as text, else as it is.

    The side is materialised once with ``checkpoint()`` (so measuring it does not compute it
    twice), then measured.  Beyond the bound the join stays a shuffle join, where adaptive
    execution still splits a partition that a hot key makes too large.
    """
    fixed = df.checkpoint()
    size = fixed.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(fixed) if size <= max_bytes else fixed
