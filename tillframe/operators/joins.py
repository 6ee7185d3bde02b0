"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    log2,
    posexplode,
    sequence,
    spark_partition_id,
)

from tillframe.session import get_shuffle_partitions

JoinKey = tuple[str, ...]

# Fraction of rows sampled to detect hot keys. Sampling only affects how a join is partitioned; every row is joined.
PROBE_FRACTION = 0.01
# A key with fewer occurrences than this in the sample is too small to cause a straggler task.
MIN_SAMPLE_HITS = 10
# A hot key is split into salt buckets of at most this fraction of an average task's rows.
SALT_BUCKET_SIZE_RATIO = 0.25

ORIGIN, SALT = "_origin", "_salt"


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for the frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{column}`' for column in key)})"


def hot_values(rows: DataFrame, keys: Sequence[JoinKey]) -> DataFrame:
    """Find the key values that need salting. Return each one's `key` index, `hash` and salt bucket count (`pieces`).

    Each accounts for more than a fixed share of the rows, so the result is bounded by the task count, not the data size.
    """
    max_buckets = get_shuffle_partitions(rows.sparkSession) / SALT_BUCKET_SIZE_RATIO
    hashes = posexplode(array(*[expr(_hash_sql(key)) for key in keys])).alias(
        "key", "hash"
    )
    sample_counts = (
        rows.sample(PROBE_FRACTION, seed=0)
        .select(hashes)
        .groupBy("key", "hash")
        .count()
    )
    required_buckets = (
        col("count")
        / sample_counts.agg(F.sum("count") / (len(keys) * max_buckets)).scalar()
    )
    # Round up to a power of two, so that a few set lookups find any row's bucket count.
    n_buckets = F.pow(lit(2), ceil(log2(required_buckets))).cast("int").alias("pieces")
    return sample_counts.where(
        (col("count") >= MIN_SAMPLE_HITS) & (required_buckets > 1)
    ).select("key", "hash", n_buckets)


@dataclass(frozen=True)
class _Probe:
    """Cache key for hot key detection. Probes are equal if their keys, query plan, estimated size and settings match."""

    rows: DataFrame = field(compare=False)
    keys: tuple[JoinKey, ...]
    signature: tuple

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[JoinKey]) -> "_Probe":
        rows = rows.select(*sorted({column for key in keys for column in key}))
        settings = get_shuffle_partitions(rows.sparkSession), PROBE_FRACTION
        return cls(
            rows, tuple(keys), (rows.semanticHash(), _estimated_bytes(rows), *settings)
        )


@lru_cache(maxsize=32)
def _collect_cached(probe: _Probe) -> list[Row]:
    """Collect and cache hot values, as jobs join the same table repeatedly. A stale entry can only affect performance."""
    return hot_values(probe.rows, probe.keys).collect()


def _estimate_salt_buckets(
    rows: DataFrame, keys: Sequence[JoinKey]
) -> dict[JoinKey, Column]:
    """Map each join key that has hot values to an expression for the number of salt buckets per value."""
    hashes = defaultdict(lambda: defaultdict(list))
    for hot_value in _collect_cached(_Probe.of(rows, keys)):
        hashes[keys[hot_value.key]][hot_value.pieces].append(f"{hot_value.hash}L")

    def build_bucket_count_expr(key: JoinKey) -> Column:
        # Written as SQL, because the Column API makes several calls to the JVM for every value.
        cases = [
            f"WHEN {_hash_sql(key)} IN ({', '.join(literals)}) THEN {count}"
            for count, literals in hashes[key].items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")

    return {key: build_bucket_count_expr(key) for key in hashes}


def _salted_join(
    rows: DataFrame, dimension: DataFrame, key: JoinKey, how: str, n_buckets: Column
) -> DataFrame:
    """Join by splitting each hot key's rows into salt buckets and replicating its dimension row to every bucket.

    The salt is derived from `ORIGIN`, a row's input partition id. This splits even identical rows, and unlike a random
    salt it is deterministic across task retries.
    """
    salted = rows.withColumn(SALT, col(ORIGIN) % n_buckets)
    replicated = dimension.withColumn(SALT, explode(sequence(lit(0), n_buckets - 1)))
    return salted.join(replicated, [*key, SALT], how).drop(SALT)


def lookup(
    rows: DataFrame,
    dimensions: Mapping[str | JoinKey, DataFrame],
    how: str = "inner",
    *,
    unique: bool = False,
) -> DataFrame:
    """Join detail rows to dimensions, given as {key column or columns: table with one row per key}.

    A dimension is broadcast if it is small enough. Otherwise a shuffle join is used, with hot keys, including null,
    salted. Detecting them scans the key columns of `rows` once, on the first such call, so pass all dimensions of
    a table together. Filter `rows` first, as Spark cannot push predicates down past the salt. `how` is one of inner,
    left, left_semi and left_anti.

    Set `unique` if the keys in `rows` have no duplicates, to skip hot key detection. It doesn't affect the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps or drops detail rows, so it cannot be a {how} join"
        )
    dimensions_by_key = {
        (key,) if isinstance(key, str) else key: dimension
        for key, dimension in dimensions.items()
    }
    column_types = dict(rows.dtypes)
    for key, dimension in dimensions_by_key.items():
        # Equal values of different types have different hashes.
        if any(
            column_types[column] != dict(dimension.dtypes)[column] for column in key
        ):
            raise TypeError(
                f"{', '.join(key)} must have the same type on both sides of a lookup"
            )

    shuffle_keys = [
        key
        for key, dimension in dimensions_by_key.items()
        if not fits_broadcast(dimension)
    ]
    salt_buckets = (
        _estimate_salt_buckets(rows, shuffle_keys)
        if shuffle_keys and not unique
        else {}
    )
    if salt_buckets:
        rows = rows.withColumn(ORIGIN, spark_partition_id())
    for key, dimension in dimensions_by_key.items():
        if key in salt_buckets:
            rows = _salted_join(rows, dimension, key, how, salt_buckets[key])
        else:
            rows = rows.join(
                dimension if key in shuffle_keys else broadcast(dimension),
                list(key),
                how,
            )
    return rows.drop(ORIGIN)


def semi_join(rows: DataFrame, selection: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose `keys` appear in `selection`. Null keys never match."""
    return rows.join(selection.select(*keys), list(keys), "left_semi")


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, using null-safe equality to match keys as `groupBy` does.

    Intended for a small number of groups. AQE measures `aggregates` and broadcasts it, or else splits skewed partitions.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return rows.join(
        aggregates.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
