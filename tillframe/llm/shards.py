"""Helpers for querying a sharded model, stored as a table of `shard` (long) and `payload` (binary)."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillframe.operators.joins import lookup
from tillframe.sources.scratch import stage

ShardHandler = Callable[[bytes, pa.Table], pa.Table]


def collect_shards_if_small(
    shards: DataFrame, max_bytes: int
) -> dict[int, bytes] | None:
    """Collect the shard payloads for broadcasting, or return None if their total size exceeds `max_bytes`."""
    if (shards.agg(F.sum(length("payload"))).first()[0] or 0) > max_bytes:
        return None
    return {row.shard: bytes(row.payload) for row in shards.toLocalIterator()}


def probe_shards_by_shuffle(
    probes: DataFrame,
    shards: DataFrame,
    handler: ShardHandler,
    schema: str,
    group_size: int,
    row_size: Column | int = 1,
) -> DataFrame:
    """Cogroup probes and shards on `shard` and call `handler` with each payload and its probes.

    This works for models of any size. To handle skew, the probes of a hot shard are salted by hash into groups whose
    `row_size` sums to about `group_size`, and the payload is replicated to each group. A group may be empty. `probes`
    is read more than once.
    """
    n_groups = stage(
        probes.groupBy("shard").agg(
            ceil(F.sum(lit(row_size)) / group_size).alias("groups")
        ),
        "demand",
    )
    salted = lookup(probes, {"shard": n_groups}).withColumn(
        "group", pmod(xxhash64(*probes.columns), col("groups"))
    )
    replicas = shards.join(n_groups.toDF("shard", "copies"), "shard").select(
        col("shard").alias("copied_shard"),
        explode(sequence(lit(0).cast("long"), col("copies") - 1)).alias("copy"),
        "payload",
    )

    def process_group(group_probes: pa.Table, replica: pa.Table) -> pa.Table:
        return handler(
            replica["payload"][0].as_py() if replica.num_rows else b"", group_probes
        )

    grouped_probes = salted.drop("groups").groupBy("shard", "group")
    return grouped_probes.cogroup(
        replicas.groupBy("copied_shard", "copy")
    ).applyInArrow(process_group, schema)
