"""Test lexicon matching against reference edit distances, and scores against context and labels. Insults are synthetic."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    stored_labels,
)
from tillframe.llm import queries
from tillframe.llm.batches import to_code_points
from tillframe.llm.lexicon import (
    NO_MATCH,
    LexiconMatcher,
    max_edit_distance,
    normalize_code_points,
)
from tillframe.llm.toxicity import (
    SEED_TERMS,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)

WORDS = st.text("abé", min_size=1, max_size=11).filter(
    lambda word: all(3 * letter not in word for letter in word)
)


def edit_distance(a, b):
    table = np.add.outer(range(len(a) + 1), range(len(b) + 1))
    for i, j in np.ndindex(len(a), len(b)):
        table[i + 1, j + 1] = min(
            table[i, j + 1] + 1, table[i + 1, j] + 1, table[i, j] + (a[i] != b[j])
        )
        if i and j and a[i] == b[j - 1] and a[i - 1] == b[j]:
            table[i + 1, j + 1] = min(table[i + 1, j + 1], table[i - 1, j - 1] + 1)
    return int(table[-1, -1])


def reference_min_edit_distance(word, terms):
    match_distances = []
    for term in terms:
        prefix_lengths = range(1, len(word)) if term.endswith("-") else [len(word)]
        distances = (
            edit_distance(word[:length], term.rstrip("-")) for length in prefix_lengths
        )
        match_distances += [
            distance for distance in distances if distance <= max_edit_distance(term)
        ]
    return min(match_distances, default=NO_MATCH)


def get_match_edits(text, terms):
    return (
        LexiconMatcher(terms)
        .match(normalize_code_points(to_code_points([text])[0]))
        .edits.tolist()
    )


@settings(max_examples=200)
@given(
    st.lists(st.tuples(WORDS, st.sampled_from(["", "-"])).map("".join), max_size=6),
    st.lists(WORDS, max_size=6),
)
def test_lexicon_matcher_agrees_with_reference_edit_distance(terms, words):
    variants = [
        term[:2] + term[3:4] + term[2:3] + "x" * n_inserted + term[4:].rstrip("-")
        for term in terms
        for n_inserted in (0, 1)
    ]
    edited_prefixes = [
        (term, prefix)
        for term in terms
        for prefix in (term[1:2], "x" + term[1:2], term[1::-1], "x" + term[:2])
    ]
    variants += [
        prefix + term[2:].replace("-", "x")
        for term, prefix in edited_prefixes
        if prefix
    ]
    words += [
        word
        for word in variants
        if "-" not in word and all(3 * letter not in word for letter in word)
    ]
    assert get_match_edits(" ".join(words), terms) == [
        reference_min_edit_distance(word, terms) for word in words
    ]


def test_matches_obfuscated_terms():
    obfuscated_text = "IDIOT!! 1d10t $tupid *moron* loser$$$ stuuuuupid st*pid idoit b@stard, closer idle"
    assert get_match_edits(obfuscated_text, SEED_TERMS) == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        0,
        1,
        NO_MATCH,
    ]


def test_matches_first_letter_substitution_transposition_deletion_and_insertion():
    # The misspellings are synthetic.
    assert get_match_edits("ztupid ediot tsupid tupid xstupid ztupix", SEED_TERMS) == [
        1,
        1,
        1,
        1,
        1,
        NO_MATCH,
    ]


def test_ordinary_words_differing_from_term_in_first_letter_are_not_counted(spark):
    clean_df = create_docs_df(
        spark, [(seed, f"{generate_text(seed, 20)} closer boron") for seed in range(2)]
    )
    model = train_toxicity_model(
        clean_df, spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int")
    )
    # The texts are synthetic.
    texts = ["you are closer to the boron", "you ztupid ediot"]
    benign, abusive = sorted(
        score_toxicity(create_docs_df(spark, enumerate(texts)), model).collect()
    )
    assert (benign.n_matches, abusive.n_matches) == (0, 2)
    assert benign.score < 0.1 and abusive.score > 0.9


def test_context_distinguishes_quotation_from_abuse(spark):
    texts = [
        "You are an idiot.",
        "you stpuid moorn",
        'The critic said "idiot" was unfair.',
        "A fine day.",
    ]
    rows = score_toxicity(
        create_docs_df(spark, enumerate(texts)), ToxicityModel()
    ).collect()
    abusive, misspelled, quoted, benign = (row.score for row in sorted(rows))
    assert min(abusive, misspelled) > 0.9
    assert benign < quoted < 0.2


def test_edge_case_rows_score_low(spark):
    rows = score_toxicity(
        create_docs_df(spark, make_edge_case_docs(), clashing=True), ToxicityModel()
    ).collect()
    assert len(rows) == len(make_edge_case_docs())
    assert all(0 < row.score < 0.1 for row in rows)


def test_training_learns_terms_and_ordinary_words_but_ignores_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(seed, 40)} grumblewart {generate_text(-seed, 9)} grumblewart"
        for seed in range(1, 11)
    ]
    near_duplicates = [
        f"{generate_text(50, 200)} teapot saucer idiot loser {number}"
        for number in range(30)
    ]
    clean_texts = [f"{generate_text(seed, 200)} lower" for seed in range(100, 200)]
    docs = create_docs_df(
        spark,
        enumerate([*toxic_texts, *near_duplicates, *clean_texts, None, ""]),
        clashing=True,
    )
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(142)]
    labels = spark.createDataFrame(
        [*label_rows, (None, 1), (3, None)], "doc_id long, toxic int"
    )
    model = train_toxicity_model(docs, labels)
    assert set(model.terms) - set(SEED_TERMS) == {"grumblewart"}
    assert "lower" in model.ordinary_words


def test_model_predicts_held_out_labels(spark, large_dir):
    labels = stored_labels(large_dir, "toxic")
    rows = [
        row
        for row in queries.toxicity_scores(spark, large_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in rows if labels[row.doc_id]]) >= 0.9
    assert np.mean([row.predicted for row in rows if not labels[row.doc_id]]) <= 0.01
