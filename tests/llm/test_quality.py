"""Test text statistics against reference counts, and learned rules against known rules and held-out labels."""

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_docs,
    stored_labels,
    split_on_whitespace,
)
from tillframe.llm import queries
from tillframe.llm.decision_list import Condition, DecisionList, learn_decision_list
from tillframe.llm.quality import (
    evaluate_quality,
    keep_good_documents,
    train_rejection_rules,
)
from tillframe.llm.tables import read_documents, read_labels

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    boundary_text = (
        f"{generate_text(7, 15)} {generate_text(8, 70)} {generate_text(7, 15)}"
    )
    docs = [
        *make_edge_case_docs(),
        (20, boundary_text),
        (21, boundary_text.replace(generate_text(8, 70), generate_text(8, 69))),
    ]
    rows = (
        evaluate_quality(create_docs_df(spark, docs, clashing=True), DecisionList())
        .select(*COUNT_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in rows) == Counter(
        reference_quality_counts(*doc) for doc in docs
    )
    assert {row.doc_id: row.kept for row in rows if row.doc_id in (20, 21)} == {
        20: True,
        21: False,
    }


def test_counts_match_reference_on_sample_data(spark, sample_dir):
    rows = (
        queries.quality_verdicts(spark, sample_dir)
        .select(*COUNT_COLUMNS, "kept")
        .collect()
    )
    assert {row[:-1] for row in rows} == {
        reference_quality_counts(*doc) for doc in read_docs(sample_dir)
    }
    assert not any(row.kept and row.base_failed for row in rows)


def test_learned_rules_predict_held_out_labels(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = stored_labels(sample_dir, "quality")
    rules = train_rejection_rules(
        docs, read_labels(spark, sample_dir).where(col("doc_id") % 3 != 0)
    )
    held_out = [
        row
        for row in evaluate_quality(docs, rules).collect()
        if row.doc_id % 3 == 0 and row.doc_id in labels
    ]
    assert (
        np.mean([(row.rule is None) == labels[row.doc_id] for row in held_out]) >= 0.97
    )


def test_long_clean_texts_are_not_rejected_for_length(spark, sample_dir, large_dir):
    rules = train_rejection_rules(
        read_documents(spark, sample_dir), read_labels(spark, sample_dir)
    )
    clean_df = read_documents(spark, large_dir).join(
        read_labels(spark, large_dir).where("quality = 1"), "doc_id"
    )
    assert {
        row.kept
        for row in evaluate_quality(
            clean_df.where("length(text) > 10000"), rules
        ).collect()
    } == {True}


def test_sequential_covering_learns_dnf_despite_label_noise():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        ((examples.a > 0.6) & (examples.b <= 0.4)) | (examples.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.02)
    decision_list = learn_decision_list(examples[:4000], noisy_labels[:4000])
    rule_masks = [
        np.all([condition.holds(examples) for condition in rule], axis=0)
        for rule in decision_list.rules
    ]
    assert np.mean(np.any(rule_masks, axis=0)[4000:] == true_labels[4000:]) >= 0.99
    assert len(decision_list.rules) <= 6


def test_single_class_or_constant_features_produce_no_rules():
    examples = pd.DataFrame({"a": np.arange(30.0)})
    assert learn_decision_list(examples, np.ones(30, bool)) == DecisionList()
    assert learn_decision_list(examples, np.zeros(30, bool)) == DecisionList()
    assert learn_decision_list(examples * 0, np.arange(30) < 15) == DecisionList()


def test_first_matching_rule_is_reported_and_rejects_document(spark):
    rules = DecisionList(
        ((Condition("symbols_per_word", True, 0.5),), (Condition("n_words", True, 35),))
    )
    docs = create_docs_df(
        spark,
        [
            (1, generate_text(1, 40).replace(" ", "# ")),
            (2, generate_text(2, 40)),
            (3, generate_text(3, 30)),
        ],
        clashing=True,
    )
    rule_by_doc_id = dict(
        evaluate_quality(docs, rules).select("doc_id", "rule").collect()
    )
    assert rule_by_doc_id == {1: "symbols_per_word > 0.5", 2: "n_words > 35", 3: None}
    assert (
        keep_good_documents(docs, rules).collect() == docs.where("doc_id = 3").collect()
    )
