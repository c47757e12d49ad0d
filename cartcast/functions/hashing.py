"""Deterministic pseudo-random values derived from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_to_uniform(seed: int, *key_cols: str) -> Column:
    """Return a value in [0, 1) from the first 32 bits of the MD5 digest of ``seed:key:key...``.

    Unlike ``rand``, the result is reproducible across task retries, partitionings and other tools.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *key_cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
