"""Ordered admission: accept requests in arrival order under unique keys.

A request is accepted when none of its keys is already taken by the table
or by an earlier accepted request; a refused request never blocks a later
one. Done naively this is a loop over requests. Here it runs in rounds over
the whole batch:

1. a candidate that is the earliest (lowest ``seq``) on every one of its keys
   among the remaining candidates is accepted, because every earlier request
   sharing a key with it has already been refused;
2. every remaining candidate sharing a key with a request accepted in this
   round is refused;
3. repeat with what is left.

Each round accepts at least the earliest remaining candidate, so the loop
ends; the number of rounds is the length of the longest chain of requests
that conflict one after another, not the size of any group (all requests
sharing a hot key are settled in the round its first one is accepted). Each
round's survivors are checkpointed to keep the plan short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.session import checkpoint_dir


def _earliest_on_every_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Rows whose ``order`` is the minimum among all rows of ``df`` sharing
    each of their non-NULL keys (a NULL key never conflicts)."""
    flagged = df
    cond = F.lit(True)
    for k in keys:
        mins = df.filter(F.col(k).isNotNull()).groupBy(k).agg(F.min(order).alias(f"_min_{k}"))
        flagged = flagged.join(mins, k, "left")
        cond = cond & (F.col(f"_min_{k}").isNull() | (F.col(f"_min_{k}") == F.col(order)))
    return flagged.filter(cond).drop(*[f"_min_{k}" for k in keys])


def admit_in_order(candidates: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The candidates sequential admission would accept.

    ``candidates`` must already exclude requests that conflict with the
    stored table or are refused for reasons of their own; ``keys`` are the
    comparison forms of the unique keys (NULL never conflicts) and ``order``
    is unique.
    """
    spark = candidates.sparkSession
    checkpoint_dir(spark)
    remaining = candidates.checkpoint(eager=True)
    accepted_parts = []
    while not remaining.isEmpty():
        winners = _earliest_on_every_key(remaining, keys, order).checkpoint(eager=True)
        if winners.isEmpty():
            raise RuntimeError("ordered admission made no progress in a round")
        accepted_parts.append(winners)
        losers = reduce(
            DataFrame.unionByName,
            [
                remaining.join(winners.select(k).filter(F.col(k).isNotNull()), k, "left_semi").select(order)
                for k in keys
            ],
        )
        settled = winners.select(order).unionByName(losers)
        remaining = remaining.join(settled, order, "left_anti").checkpoint(eager=True)
    if not accepted_parts:
        return candidates.limit(0)
    return reduce(DataFrame.unionByName, accepted_parts)


def conflicts_before(rows: DataFrame, accepted: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """``rows`` with a flag ``_clash_<key>``: an accepted request with a lower
    ``order`` has the same non-NULL ``key``."""
    firsts = accepted.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_first"))
    j = rows.join(firsts, key, "left")
    return j.withColumn(
        f"_clash_{key}", F.coalesce(F.col("_first") < F.col(order), F.lit(False))
    ).drop("_first")
