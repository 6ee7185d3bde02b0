"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from tillframe.llm.batches import make_text_udf
from tillframe.llm.hamming import TILE_SIZE, build_similarity_edges
from tillframe.llm.rows import MAX_DOC_ID, row_key
from tillframe.llm.screening import anti_join_keys
from tillframe.operators.components import connected_components
from tillframe.operators.joins import lookup
from tillframe.sources.scratch import stage

HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.split()
    shingles = map(
        b" ".join,
        zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of `text` as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. ASCII letters are lowercased first,
    and every occurrence of a shingle counts. A text with fewer than `shingle_words` words forms a single shingle. Null
    texts and texts with no words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in lowercased],
            pa.int64(),
        )

    return make_text_udf(compute_fingerprints, "long")(text)


def _with_component_keys(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `fingerprint` and `leader`, the minimum key in its connected component."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = stage(
        docs.select("doc_id", row_key(docs).alias("key"), fingerprint), "fingerprints"
    )
    # Deduplicate fingerprints so that any number of exact duplicates becomes a single vertex.
    distinct = stage(
        rows.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "distinct_fingerprints",
    )
    edges = build_similarity_edges(distinct.select("fingerprint"), radius, tile_size)
    components = connected_components(edges).toDF("fingerprint", "component")
    leaders = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    components_with_leaders = lookup(
        components, {"component": stage(leaders, "leaders")}
    )
    groups = distinct.join(components_with_leaders, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return lookup(rows, {"fingerprint": groups})


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (long) and `component_id`, the minimum id in its connected component.

    Rows are connected if the Hamming distance between their fingerprints is at most `radius`, and no such pair is
    missed. Null and empty texts have fingerprint zero and are matched like any other text. Rows with a null id are
    matched too, but `component_id` is null only if the component has no other id. `tile_size` affects performance only.
    """
    component_id = coalesce(nullif(col("leader.doc"), lit(MAX_DOC_ID)), col("doc_id"))
    groups = _with_component_keys(docs, shingle_words, radius, tile_size)
    return groups.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    If that row is itself duplicated, one copy is kept. Rows are removed with `anti_join_keys`, which shuffles as few
    texts as the number of duplicates allows.
    """
    groups = _with_component_keys(docs, shingle_words, radius, TILE_SIZE)
    key_counts = groups.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = stage(
        key_counts.where(~col("leads") | (col("count") > 1)).drop("count"),
        "surplus_keys",
    )
    rows = docs.select(row_key(docs).alias("key"), struct("*").alias("row"))
    deduped = anti_join_keys(rows, duplicate_keys)
    duplicate_leaders = duplicate_keys.where("leads")
    if not duplicate_leaders.isEmpty():
        deduped = deduped.unionByName(
            lookup(rows, {"key": duplicate_leaders}, "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")
