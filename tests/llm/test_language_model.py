"""Check the Bloom filter against exact counts, and scores against reference implementations and held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    create_docs_df,
    lower_ascii,
    make_edge_case_docs,
    generate_text,
    read_docs,
    split_on_whitespace,
)
from tillframe.llm import bloom, language_model, queries
from tillframe.llm.language_model import score_texts, train_language_model


def reference_tokenize(text):
    return [*split_on_whitespace(lower_ascii(text)), None]


def reference_add_one_scores(train_docs, docs):
    counts = Counter(
        token for _, text in train_docs for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in docs:
        tokens = reference_tokenize(text)
        score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(token in counts for token in tokens), score


def reference_quantised_scores(train_docs, docs, order):
    def extract_ngrams(text):
        tokens = [None, *reference_tokenize(text)]
        return [
            [tuple(tokens[end - n : end + 1]) for n in range(min(order, end + 1))]
            for end in range(1, len(tokens))
        ]

    exact_counts = Counter(
        ngram
        for _, text in train_docs
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    )
    lower_bounds = {
        ngram: 2 ** (count.bit_length() - 1) for ngram, count in exact_counts.items()
    }
    counts = Counter(
        {ngram: math.sqrt(low * (2 * low - 1)) for ngram, low in lower_bounds.items()}
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in exact_counts.items() if len(ngram) == 1) + 1
    )
    for _, text in docs:
        log_probability = 0
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            probability = (counts[unigram] + 1) / smoothed_total
            for ngram in (ngram for ngram in higher_order_ngrams if counts[ngram[:-1]]):
                weight = 0.5 * counts[ngram[:-1]] / (counts[ngram[:-1]] + 30)
                probability = (
                    weight * counts[ngram] / counts[ngram[:-1]]
                    + (1 - weight) * probability
                )
            log_probability += math.log10(probability)
        yield log_probability


def assert_same_scores(actual_rows, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:3]), row[3]))
        for rows in (actual_rows, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    shard_ids = bloom.get_shard_ids(keys, 5)
    shards = {
        shard_id: bloom.build_shard(
            keys[shard_ids == shard_id], counts[shard_ids == shard_id]
        )
        for shard_id in range(5)
    }
    bloom_filter = bloom.LogFrequencyFilter.from_shards(shards, 5)
    level_errors = bloom_filter.levels(keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert level_errors.min() == 0
    assert np.mean(level_errors > 0) < 0.015
    assert np.mean(bloom_filter.levels(absent_keys) > 0) < 0.015


def test_sample_baseline_matches_reference_and_model_outperforms_it(spark, sample_dir):
    docs = read_docs(sample_dir)
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 7 != 2]
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_scores(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows],
        reference_add_one_scores(train_docs, docs),
    )
    assert {row.doc_id for row in rows if not row.held_out} == {
        doc_id for doc_id, _ in train_docs
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_scores_match_on_edge_cases(
    spark_without_broadcasts, order
):
    spark = spark_without_broadcasts
    docs = make_edge_case_docs()
    model = train_language_model(
        create_docs_df(spark, docs[:-3], clashing=True), order, shard_ngrams=10_000
    )
    docs_df = create_docs_df(spark, docs, clashing=True)
    broadcast_rows = score_texts(docs_df, model).collect()
    shuffle_rows = score_texts(
        docs_df, model, broadcast_bytes=0, frequent_tokens=20
    ).collect()
    assert_same_scores(broadcast_rows, reference_add_one_scores(docs[:-3], docs))
    assert_same_scores(shuffle_rows, reference_add_one_scores(docs[:-3], docs))
    scores = sorted(row.score for row in broadcast_rows)
    assert sorted(row.score for row in shuffle_rows) == pytest.approx(scores, rel=1e-12)
    assert scores == pytest.approx(
        sorted(reference_quantised_scores(docs[:-3], docs, order)), rel=0.01, abs=0.7
    )


def test_shuffle_scores_map_to_correct_rows_with_many_batches_and_hot_shards(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(language_model, "PROBES_PER_CALL", 100)
    docs_df = create_docs_df(
        session,
        [(doc_id, generate_text(doc_id % 60, doc_id % 90)) for doc_id in range(200)],
    )
    model = train_language_model(docs_df.where("doc_id < 50"), shard_ngrams=500)
    broadcast_scores, shuffle_scores = (
        dict(
            score_texts(docs_df, model, broadcast_bytes)
            .select("doc_id", "score")
            .collect()
        )
        for broadcast_bytes in (1 << 20, 0)
    )
    assert len(shuffle_scores) == 200
    assert shuffle_scores == pytest.approx(broadcast_scores, rel=1e-12)


def test_shuffle_scoring_handles_missing_shards_and_empty_input(spark):
    model = train_language_model(
        create_docs_df(spark, [(1, "la " * 20)]), shard_ngrams=1
    )
    assert model.shards.count() < model.n_shards
    unseen_df = create_docs_df(spark, [(2, generate_text(1, 40))])
    assert score_texts(unseen_df, model, broadcast_bytes=0).first() == pytest.approx(
        score_texts(unseen_df, model).first()
    )
    assert score_texts(create_docs_df(spark, []), model, broadcast_bytes=0).isEmpty()
