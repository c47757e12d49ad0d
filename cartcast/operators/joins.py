"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a hot key by itself when both sides of a join start with a plain
shuffle. The helpers here cover the cases that it misses: a side that is an aggregate on the join
key, and a key whose inputs are small but whose output is not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.limits import BROADCAST_ROWS, FAN_OUT_ROWS, MAX_HOT_KEYS
from cartcast.workspace import materialise

SALT = "salt"
_MAX_SALTS = 16_384


def broadcast_if_small(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Prepare a narrow table with one row per key as the small side of a join.

    It is broadcast only if its size allows that: ``max_rows`` where the caller knows a bound,
    else its count. A larger table is checkpointed, so that the join shuffles both sides and
    adaptive execution can split hot keys.
    """
    limit = BROADCAST_ROWS.of(rows)
    if max_rows is not None and max_rows <= limit:
        return F.broadcast(rows)
    rows = materialise(rows)
    return F.broadcast(rows) if rows.count() <= limit else rows


def aggregate_for_join(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """``aggregates`` per ``key``, prepared for a join with rows in which a key may be hot.

    A plain aggregate would enter the join without a shuffle of its own, and adaptive execution
    cannot split such a join. Grouping by the key's hash as well makes it plan that shuffle.
    """
    return rows.groupBy(key, F.xxhash64(key).alias(SALT)).agg(*aggregates).drop(SALT)


def build_key_filter(
    batch: DataFrame, *keys: str, size: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """A function that cuts a table down to the ``keys`` that occur in a stored ``batch``.

    The keys of a small batch are broadcast, so a large table is scanned but not shuffled. The
    batch is counted for that unless its ``size`` is given.
    """
    wanted = broadcast_if_small(
        batch.select(*keys).distinct(), batch.count() if size is None else size
    )
    return lambda rows: rows.join(wanted, list(keys), "left_semi").select(rows.columns)


class KeySalter:
    """Splits the keys that have many rows in ``rows`` over several salts.

    Join :meth:`dealt` with :meth:`copied` tables on ``keys``. The number of salts follows each
    key's row count, so an ordinary key has one salt and nothing of it is copied. At most
    ``MAX_HOT_KEYS`` keys are split, which bounds the broadcast of their salt counts.
    """

    def __init__(self, rows: DataFrame, key: str, deal_by: str):
        self.keys = [key, SALT]
        self._rows = rows
        self._key = key
        self._deal_by = deal_by
        salts = F.least(F.ceil(F.count("*") / FAN_OUT_ROWS.of(rows)), F.lit(_MAX_SALTS))
        sizes = (
            rows.where(F.col(key).isNotNull()).groupBy(key).agg(salts.alias("salts"))
        )
        largest = (
            sizes.where("salts > 1").orderBy(F.desc("salts"), key).limit(MAX_HOT_KEYS)
        )
        self._crowded = F.broadcast(largest)

    def dealt(self) -> DataFrame:
        """The rows, each under one of its key's salts by the hash of ``deal_by``."""
        salt = F.pmod(F.xxhash64(self._deal_by), F.col("salts"))
        return self._salted(self._rows, F.coalesce(salt, F.lit(0)))

    def copied(self, other: DataFrame) -> DataFrame:
        """The rows of ``other``, each under every one of its key's salts."""
        return self._salted(
            other, F.expr("explode(sequence(0, coalesce(salts, 1) - 1))")
        )

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(self._crowded, self._key, "left")
            .withColumn(SALT, salt)
            .drop("salts")
        )


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, deal_by: str, how: str = "inner"
) -> DataFrame:
    """An inner or left join on ``key`` in which no task gets all ``rows`` of a hot key."""
    salting = KeySalter(rows, key, deal_by)
    return salting.dealt().join(salting.copied(other), salting.keys, how).drop(SALT)
