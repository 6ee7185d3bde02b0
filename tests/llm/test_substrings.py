"""Test substring deduplication against a reference that tracks every previously seen n-gram."""

import random
from collections import Counter

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split_on_whitespace,
)
from tillframe.definitions import get_sql_definition
from tillframe.llm import queries
from tillframe.llm.substrings import remove_repeated_passages
from tillframe.llm.suffix_automaton import SuffixAutomaton


def reference_repeated_positions(texts, window):
    seen = set()
    for words in texts:
        repeated_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                repeated_positions.update(range(start, start + window))
            seen.add(ngram)
        yield repeated_positions


def assert_dedup_matches_reference(spark, docs, window, **options):
    sorted_docs = sorted(set(docs), key=lambda doc: 2**63 if doc[0] is None else doc[0])
    removed_by_doc = dict(
        zip(
            sorted_docs,
            reference_repeated_positions(
                [split_on_whitespace(text) for _, text in sorted_docs], window
            ),
            strict=True,
        )
    )
    expected = Counter()
    for doc in docs:
        words = split_on_whitespace(doc[1])
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_by_doc[doc]
        )
        expected[doc[0], len(words), len(removed_by_doc[doc]), remaining_words] += 1
    rows = remove_repeated_passages(
        create_docs_df(spark, docs, clashing=True), window, **options
    ).collect()
    assert (
        Counter(
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                tuple(split_on_whitespace(row.text)),
            )
            for row in rows
        )
        == expected
    )
    return rows


@settings(max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25), max_size=5),
    st.integers(1, 5),
)
def test_suffix_automaton_spans_match_reference(texts, window):
    original = SuffixAutomaton.build(
        ((doc_id,), words) for doc_id, words in enumerate(texts)
    )
    automaton = SuffixAutomaton.from_bytes(original.to_bytes())
    for doc_id, expected in enumerate(reference_repeated_positions(texts, window)):
        spans = automaton.earlier_spans((doc_id,), texts[doc_id], window)
        assert [
            position for start, end in spans for position in range(start, end)
        ] == sorted(expected)


def test_dedup_handles_edge_cases_and_preserves_whitespace(spark):
    rows = assert_dedup_matches_reference(
        spark,
        [*make_edge_case_docs(), (50, f"Title\n\n{generate_text(1, 60)} the\tend")],
        20,
    )
    assert [(row.removed, row.text) for row in rows if row.doc_id == 50] == [
        ([[1, 61]], "Title\n\nthe\tend")
    ]


@pytest.mark.parametrize(("window", "broadcast_bytes"), [(20, 0), (9, 1 << 30)])
def test_overlapping_texts_match_reference_across_shards(
    spark_without_broadcasts, window, broadcast_bytes
):
    rng = random.Random(window)
    source_words = generate_text(9, 3000).split()

    def generate_fragment():
        start = rng.randrange(len(source_words))
        repeat_unit = generate_text(rng.random(), rng.randint(1, 12)).split()
        periodic_words = (repeat_unit * 40)[: window + rng.randint(0, 13)]
        return rng.choice(
            [
                source_words[start : start + rng.choice([19, 20, 21, 700])],
                periodic_words,
                rng.choices("ab", k=30),
            ]
        )

    docs = [
        (
            doc_id,
            " ".join(generate_fragment() + generate_fragment() + generate_fragment()),
        )
        for doc_id in rng.sample(range(1000), 150)
    ]
    assert_dedup_matches_reference(
        spark_without_broadcasts,
        docs,
        window,
        shard_bytes=8000,
        broadcast_bytes=broadcast_bytes,
    )


def test_dedup_matches_sql_definition_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            get_sql_definition(queries.texts_without_repeats)
        ).fetchall()
    assert sorted(queries.texts_without_repeats(spark, sample_dir).collect()) == sorted(
        expected
    )
