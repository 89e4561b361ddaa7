"""The first few rows of a pool that are strong enough for each request, without pairing all with all."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group is thinned out in so many parts first, so that a very large one is shared by many tasks.
PARTS = 32


def thin_out(pool: DataFrame, on: Sequence[str], strength: str, order: Sequence[str], n: int, parts: int = PARTS) -> DataFrame:
    """``pool`` without the rows that can never be among the first ``n`` (by ``order``) of their group with at
    least some strength: those that ``n`` earlier rows match or beat. Of m rows about n * log(m) stay."""
    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        rows, best, kept = rows.sort_values(list(order)), [], []
        for value in rows[strength]:
            kept.append(len(best) < n or best[0] < value)
            if kept[-1]:
                heapq.heappush(best, value)
                if len(best) > n:
                    heapq.heappop(best)
        return rows[kept]

    rows = pool.filter(F.col(strength).isNotNull())
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    thinned = spread.groupBy(*on, "_part").applyInPandas(keep, spread.schema).drop("_part")
    return thinned.groupBy(*on).applyInPandas(keep, rows.schema)


def first_matches(requests: DataFrame, pool: DataFrame, on: Sequence[str], need: str, strength: str,
                  order: Sequence[str], n: int) -> DataFrame:
    """For each distinct (``on``, ``need``) of ``requests``: the first ``n`` rows of ``pool`` by ``order`` with equal
    ``on`` whose ``strength`` is at least ``need``, with their ``position`` from 1. ``order`` has no nulls and tells
    the rows of a group apart; nulls in ``on``, ``need`` or ``strength`` match nothing."""
    asked = requests.select(*on, need).distinct()
    pairs = asked.join(thin_out(pool, on, strength, order, n), list(on)).filter(F.col(strength) >= F.col(need))
    place = F.row_number().over(Window.partitionBy(*on, need).orderBy(*order))
    return pairs.withColumn("position", place).filter(F.col("position") <= n)
