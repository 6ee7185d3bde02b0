"""Test indexed secret scans against a brute-force scan of every text with every rule. All credentials are fake."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import plan_of
from tests.llm.corpus import create_docs_df, make_edge_case_docs, read_docs
from tillframe.llm import queries
from tillframe.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    scan_for_secrets,
)
from tillframe.llm.tables import read_documents
from tillframe.llm.trigram_index import attach_candidates, build_index, find_candidates
from tillframe.llm.trigram_query import MATCH_ALL, build_trigram_query

PLAIN_BASE_RULES = (
    BASE_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", "[0-9a-f]+", 0, 16),
)
SECRET_TEXTS = [
    '😀 é PassWord = \'abcdefabcdef0123456789\' and API_KEY":"Zm9v/YmFy+Zm9v==" apikey:short',
    "token=password=elevenchars secret:elevenchars passwd:twelve_chars ſecret=not.a.secret.at.all",
    f"AKIA{'X' * 13} AKIA{'X' * 14} akia{'X' * 20} {'a' * 15} {'0' * 16}",
    f"ghp_{'Z' * 36} xoxb-{'Z' * 12} sk_live_{'Z' * 16} AIza{'Z' * 35} Bearer  eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9}",
    "db://user:madeup@host -----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- end",
    f"{'f' * 16} ñ " * 1000,
]

REGEX_ATOMS = st.sampled_from(
    ["a", "B", "ab", "abc", "Cab", "é", "[ab]", "[^a]", "[a-z]", ".", r"\b"]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"]),
        ),
    ),
    max_leaves=6,
)


def reference_secret_spans(text, rules):
    matches = [
        (
            match.start(0 if rule.kind == "assign" else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(matches))


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.every else any)(
        matches_query(part, text) for part in query.parts
    )


@settings(max_examples=500)
@given(
    REGEX_PATTERNS,
    st.lists(
        st.sampled_from(["a", "B", "b", "ab", "abc", "Cab", "é", " "]), max_size=10
    ).map("".join),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert all(
        matches_query(build_trigram_query(pattern), match[0])
        for match in re.finditer(pattern, text)
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "abc|x", "(abc)*", r"\p{Lu}abc", "[a[bcd]efg]", "[a-z&&[^b]]abc"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_index_prunes_candidates_for_all_rules_except_hex(spark):
    assert [
        rule.kind
        for rule in BASE_RULES + FORMAT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    docs = create_docs_df(
        spark,
        [
            (0, "a TOKEN"),
            (1, "tok ken"),
            (2, "Nakia"),
            (63, "api_key"),
            (64, "nothing"),
        ],
    )
    candidates = find_candidates(
        build_index(docs),
        [build_trigram_query(rule.pattern) for rule in BASE_RULES[:2]],
    )
    assert candidates.collect() == [(0, [1 - 2**63, 4])]


@pytest.mark.parametrize(
    ("broadcast_bytes", "expected"),
    [(1 << 20, [[1, 0], [4, 2], None]), (0, [[5, 2]] * 3)],
)
def test_block_bitmaps_are_merged_only_above_broadcast_limit(
    spark, broadcast_bytes, expected
):
    candidates = spark.createDataFrame(
        [(0, [1, 0]), (1, [4, 2])], "block long, candidates array<long>"
    )
    rows = attach_candidates(
        spark.range(3).toDF("block"), candidates, 2, broadcast_bytes
    ).collect()
    assert [row.candidates for row in sorted(rows)] == expected


@pytest.mark.parametrize(
    ("full_index", "broadcast_bytes"), [(False, 1 << 20), (True, 1 << 20), (False, 0)]
)
def test_spans_match_reference_on_edge_cases(
    spark_without_broadcasts, full_index, broadcast_bytes
):
    docs = [
        *make_edge_case_docs(),
        *enumerate(SECRET_TEXTS, start=60),
        (None, SECRET_TEXTS[0]),
        (-1, SECRET_TEXTS[2]),
        (7, SECRET_TEXTS[1]),
    ]
    docs_df = create_docs_df(spark_without_broadcasts, docs, clashing=True)
    index = build_index(docs_df) if full_index else None
    rows = scan_for_secrets(
        docs_df, index=index, broadcast_bytes=broadcast_bytes
    ).collect()
    expected = Counter(
        (doc_id, reference_secret_spans(text, PLAIN_BASE_RULES + FORMAT_RULES))
        for doc_id, text in docs
    )
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in rows) == expected
    )
    assert {span.kind for row in rows for span in row.spans} == {
        rule.kind for rule in BASE_RULES + FORMAT_RULES
    }


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    docs = [
        (1, f'😀 Token = "{"0" * 16}"'),
        (2, "password = elevenchars"),
        (3, f"{'f' * 15}api_key:twelve_chars"),
    ]
    create_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = ["assign:2:27,hex:11:27", "", "hex:0:16,assign:15:35"]
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == expected_spans
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert [(row.n_assign, row.n_access, row.n_hex) for row in rows] == [
        (1, 0, 1),
        (0, 0, 0),
        (1, 0, 1),
    ]


def test_scan_without_indexable_rules(spark):
    rows = scan_for_secrets(
        create_docs_df(spark, [(1, "ab 12")]), [SecretRule("number", r"\d+")]
    ).collect()
    assert rows == [(1, [("number", 3, 5)])]


def test_text_is_not_shuffled_when_candidates_exceed_broadcast_limit(
    spark_without_broadcasts, sample_dir
):
    spans_df = scan_for_secrets(
        read_documents(spark_without_broadcasts, sample_dir), broadcast_bytes=0
    )
    assert "Exchange hashpartitioning" not in plan_of(spans_df)


def test_findings_and_digests_match_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_docs(sample_dir):
        base_spans, all_spans = reference_secret_spans(
            text, PLAIN_BASE_RULES
        ), reference_secret_spans(text, PLAIN_BASE_RULES + FORMAT_RULES)
        base_serialised, all_serialised = (
            ",".join("{}:{}:{}".format(*span) for span in spans)
            for spans in (base_spans, all_spans)
        )
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_spans) for rule in BASE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(base_serialised.encode()).hexdigest(),
                all_serialised,
            )
        )
    assert sorted(queries.secret_findings(spark, sample_dir).collect()) == sorted(
        expected
    )
