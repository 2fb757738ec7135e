"""Join and filter helpers for skewed keys and expensive derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, pmod, when, xxhash64

from starsift.sources.sizes import fits_broadcast

SALT_BUCKETS = 1024
STREAM_SALT_BUCKETS = 64


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    A lookup table within the broadcast threshold is broadcast. Otherwise the join is salted with a hash of
    the high-cardinality column ``spread_by``, and each lookup row is replicated only to the salt buckets
    that contain its key. Those are not known in advance for a streaming DataFrame, so it uses fewer buckets
    and replicates the whole lookup table to each.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(lookup, join_keys, how)
    num_buckets = STREAM_SALT_BUCKETS if df.isStreaming else SALT_BUCKETS
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_buckets)))
    if df.isStreaming:
        salted_lookup = lookup.selectExpr(
            "*", f"explode(sequence(0L, {num_buckets - 1})) AS _salt"
        )
    else:
        salted_lookup = (
            salted.select(*join_keys, "_salt").distinct().join(lookup, join_keys)
        )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on an expensive derived column without recomputing it.

    With a plain filter, predicate pushdown would inline the column's expression and evaluate it twice.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
