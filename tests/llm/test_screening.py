"""Test the Bloom filter anti join against plain set membership, above and below the size limits."""

from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from tillframe.llm.screening import BLOCK_BYTES, BloomFilter, anti_join_keys
from tillframe.sources.scratch import stage


@pytest.mark.parametrize(
    ("n_keys", "n_cells"), [(0, 0), (300, 0), (300, 11), (300, 10_000)]
)
def test_anti_join_result_is_independent_of_bloom_filter_size(
    spark_without_broadcasts, n_keys, n_cells
):
    spark = spark_without_broadcasts
    rows = [
        (key, f"text {key}") for key in [*range(1000), 5, 5, 700, 700, None, -(2**63)]
    ]
    keys_df = stage(
        spark.range(n_keys).union(spark.range(n_keys // 100)).toDF("key"), "keys"
    )
    result = anti_join_keys(
        spark.createDataFrame(rows, "key long, text string"),
        keys_df,
        n_cells * BLOCK_BYTES,
    )
    assert Counter(result.collect()) == Counter(
        row for row in rows if row[0] not in range(n_keys)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(
        spark.range(4000), xxhash64("id"), 4000, 1000 * BLOCK_BYTES
    )
    candidate_ids = {
        row.id for row in bloom_filter.suspects(spark.range(104_000)).collect()
    }
    assert candidate_ids >= set(range(4000))
    assert len(candidate_ids) < 5000
    assert bloom_filter.cleared(spark.range(104_000)).count() == 104_000 - len(
        candidate_ids
    )
