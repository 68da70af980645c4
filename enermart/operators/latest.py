"""Latest-version resolution: keep one row per key, the one captured last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enermart.sources.tables import spread_by


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                   earliest: bool = False, count_as: str | None = None,
                   cluster_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order`` tuple.

    Implemented as a hash aggregate with ``max_by``/``min_by`` so duplicate
    versions collapse in the map-side partial aggregate before the shuffle; a
    key holding a large share of the rows never lands whole in one task.
    ``cluster_by`` (a subset of ``keys``) pre-partitions the input so that a
    following aggregate on that subset needs no second shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    pick = F.min_by if earliest else F.max_by
    ordering = F.struct(*[F.col(c) for c in order])
    aggs = [pick(F.struct(*[F.col(c) for c in others]), ordering).alias("_win")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    src = spread_by(df, *cluster_by) if cluster_by else df
    out = src.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_win.{c}").alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
