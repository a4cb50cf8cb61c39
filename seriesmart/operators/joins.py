"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 16


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    salt_from: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    how: str = "inner",
) -> DataFrame:
    """Equi-join `big` to `small` on `on`, spreading each key over `buckets` tasks.

    Each row of `big` gets a bucket from a hash of `salt_from`; each row of `small` is
    copied once per bucket. A key that holds a third of `big` is then joined by `buckets`
    tasks instead of one, at the cost of `buckets` copies of `small`, which is the side
    with few rows per key. The result equals the plain join on `on` (for `inner` and
    `left` joins, `big` being the left side).
    """
    if buckets <= 1:
        return big.join(small, list(on), how)
    salted_big = big.withColumn("_bucket", F.pmod(F.xxhash64(*salt_from), F.lit(buckets)))
    copied_small = small.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(copied_small, [*on, "_bucket"], how).drop("_bucket")
