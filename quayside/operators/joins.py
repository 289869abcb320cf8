"""Null-safe and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

BROADCAST_THRESHOLD_BYTES = 64 << 20
NUM_SALT_BUCKETS = 64
_ROW_OVERHEAD_BYTES = 64
_NESTED_BYTES_PER_CHARACTER = 4


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join on ``keys``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``key``, for joining back to ``df`` even when the key is heavily skewed.

    Spark splits a skewed key across tasks only when both sides of the join come directly from a
    shuffle. The no-op ``greatest`` hides the result's existing partitioning from the optimizer.
    """
    return df.groupBy(key).agg(*aggregates).withColumn(key, F.greatest(key, key))


def task_salt() -> Column:
    """Return one of ``NUM_SALT_BUCKETS`` salt values, constant within a task and stable across retries."""
    return F.pmod(F.spark_partition_id(), NUM_SALT_BUCKETS)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.octet_length(field.name)
    if isinstance(field.dataType, AtomicType):
        return F.lit(0)
    return F.octet_length(F.to_json(field.name)) * _NESTED_BYTES_PER_CHARACTER


def _estimate_row_bytes(df: DataFrame) -> Column:
    fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + 16 * len(df.columns)).cast("long")
    return sum(
        (F.coalesce(_estimate_field_bytes(field), F.lit(0)) for field in df.schema),
        fixed_bytes,
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    check_unique: bool = True,
    null_keys_match: bool = False,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join a small ``lookup`` table to the record-level ``df``, tolerating skewed join keys.

    The lookup's size is estimated first. Up to ``broadcast_bytes``, it is broadcast to avoid
    shuffling ``df``. Above that, the join keys are salted across ``NUM_SALT_BUCKETS`` buckets.

    Duplicate lookup keys would cause join fan-out, so they raise ``ValueError`` unless ``check_unique`` is false.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    sizes = lookup.select(
        *keys, _estimate_row_bytes(lookup).alias("bytes"), F.lit(1).alias("entries")
    )
    if check_unique:
        sizes = sizes.groupBy(*keys).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("entries")
        )
    total_bytes, duplicate_key_count = sizes.agg(
        F.sum("bytes"), F.count_if(F.col("entries") > 1)
    ).collect()[0]
    if duplicate_key_count:
        raise ValueError(
            f"{duplicate_key_count} values of {', '.join(keys)} occur more than once and would multiply rows"
        )

    join = join_on_keys if null_keys_match else DataFrame.join
    if (total_bytes or 0) <= broadcast_bytes:
        return join(df, F.broadcast(lookup), keys, how)
    salted_df = df.withColumn("_salt", task_salt())
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return join(salted_df, salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
