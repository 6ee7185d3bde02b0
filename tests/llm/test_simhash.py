"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
import xxhash

from tests.comparing import plan_of
from tests.llm.corpus import (
    create_docs_df,
    lower_ascii,
    make_edge_case_docs,
    generate_text,
    read_docs,
    split_on_whitespace,
)
from tillframe.llm import queries
from tillframe.llm.hamming import build_bucket_masks, build_similarity_edges
from tillframe.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillframe.llm.tables import read_documents


def reference_simhash(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        ),
        strict=True,
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def reference_near_pairs(fingerprints):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= 3
    ]


def groups_of(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_duplicate_groups(docs):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    distinct_fingerprints = {fingerprint for _, fingerprint in rows}
    groups = groups_of(
        distinct_fingerprints, reference_near_pairs(distinct_fingerprints)
    )
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in rows
                    if i is not None and other in groups[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    )


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    rows = queries.near_duplicate_components(spark, sample_dir).collect()
    expected = reference_duplicate_groups(read_docs(sample_dir))
    assert sorted(rows) == sorted(
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    )


def test_groups_match_reference_on_edge_cases(spark_without_broadcasts):
    rows = find_near_duplicate_groups(
        create_docs_df(spark_without_broadcasts, make_edge_case_docs(), clashing=True)
    ).collect()
    assert Counter(
        (doc_id, signed % 2**64, group) for doc_id, signed, group in rows
    ) == reference_duplicate_groups(make_edge_case_docs())


def test_dedup_keeps_one_row_per_group(spark):
    docs = create_docs_df(spark, make_edge_case_docs(), clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    representative_ids = [
        doc_id
        for doc_id, _, group in reference_duplicate_groups(make_edge_case_docs())
        if doc_id == group
    ]
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        representative_ids
    )


def test_dedup_shuffles_only_candidate_texts_and_only_once(
    spark_without_broadcasts, sample_dir
):
    plan = plan_of(
        drop_near_duplicates(read_documents(spark_without_broadcasts, sample_dir))
    )
    above_join, _, below_join = plan.rpartition("LeftAnti")
    assert "Exchange" not in plan.partition("LeftAnti")[0]
    assert "Exchange hashpartitioning" not in above_join
    assert "text#" in above_join
    assert "text#" not in below_join


def test_dedup_does_not_shuffle_text_when_duplicate_keys_can_be_broadcast(
    spark, sample_dir
):
    assert "Exchange hashpartitioning" not in plan_of(
        drop_near_duplicates(read_documents(spark, sample_dir))
    )


def test_skewed_duplicate_row_is_salted_and_kept_once(spark_without_broadcasts):
    unique_docs = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(2, 50)]
    deduplicated_df = drop_near_duplicates(
        create_docs_df(
            spark_without_broadcasts, [(1, generate_text(1, 30))] * 5000 + unique_docs
        )
    )
    assert "_salt" in plan_of(deduplicated_df)
    assert sorted(deduplicated_df.collect()) == [
        (1, generate_text(1, 30)),
        *unique_docs,
    ]


@pytest.mark.parametrize("tile_size", [16, 4096])
def test_edges_preserve_connected_components_in_skewed_buckets(spark, tile_size):
    rng = random.Random(3)
    clusters = [(rng.getrandbits(64), size) for size in (1200, 150, 20)]
    unsigned_fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(2, 9)))
        for centre, size in clusters
        for _ in range(size)
    }
    fingerprints = [value - 2**63 for value in unsigned_fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_similarity_edges(fingerprints_df, 3, tile_size).collect()
    expected = set(groups_of(fingerprints, reference_near_pairs(fingerprints)).values())
    assert 100 < len(expected) < len(fingerprints) - 100
    assert set(groups_of(fingerprints, edges).values()) == expected


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(0, 4), (10**9, 10), (10**11, 20)]
)
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(
    n_fingerprints, n_masks
):
    masks = build_bucket_masks(n_fingerprints, 3)
    rng = random.Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(2000)
    ]
    assert len(masks) == n_masks
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )
