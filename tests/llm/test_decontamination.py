"""Tests for detecting verbatim and re-parameterised benchmark leaks. The questions are synthetic."""

import re
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_docs,
)
from tillframe.llm import decontamination, queries
from tillframe.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tillframe.operators.joins import lookup

QUESTION_TEMPLATE = "{} walks {} {} to the mill and {} rides {} {} to the lake, so how far is {} behind if {} stops after {} {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Ben", 7, "miles", "Ada", "Ben", 5, "miles"
)
SHORT_QUESTION = "Name the deepest lake on earth."
MULTIWORD_SLOT_QUESTION = "Did Ana Sofía Ruiz sell three hundred plums or pears?"
EDGE_CASE_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (4, None),
    (5, ""),
    (6, "la la"),
    (None, generate_text(71, 20)),
]
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, generate_text(70, 80)),
    (7, MULTIWORD_SLOT_QUESTION),
    *EDGE_CASE_ITEMS,
]

# Maps each text to its expected (item_id, reparameterised), or None if it must not be flagged.
CASES = {
    ORIGINAL_QUESTION: (1, False),
    ORIGINAL_QUESTION.upper().replace(" ", " \n"): (1, False),
    ORIGINAL_QUESTION.title(): (1, False),
    QUESTION_TEMPLATE.format(
        "Zoë", "1,200.5", "km", "Ravi", "nine", "km", "Zoë", "Ravi", 8, "km"
    ): (1, True),
    QUESTION_TEMPLATE.format(
        "Ben", 1, "yard", "Ada", 2, "yards", "Ben", "Ada", 3, "yards"
    ): (1, True),
    QUESTION_TEMPLATE.format(
        "Jo Ann",
        "twenty-five",
        "km",
        "Li-Na",
        "two hundred",
        "km",
        "Jo Ann",
        "Li-Na",
        8,
        "km",
    ): (1, True),
    f"Question: {QUESTION_TEMPLATE.format('Zoë', 1, 'km', 'Ravi', 2, 'km', 'Zoë', 'Ravi', 8, 'km')}": (
        1,
        True,
    ),
    f"Today {QUESTION_TEMPLATE.format('Zoë', 1, 'km', 'Ravi', 2, 'km', 'Zoë', 'Ravi', 8, 'km')}": (
        1,
        True,
    ),
    f"Today {ORIGINAL_QUESTION}": (1, False),
    QUESTION_TEMPLATE.format(
        "Jo Lee", 1, "km", "Al Lee", 2, "km", "Jo Lee", "Al Lee", 8, "km"
    ): (1, True),
    QUESTION_TEMPLATE.format(
        "Jo Lee", 1, "km", "Al Fox", 2, "km", "Al Fox", "Jo Lee", 8, "km"
    ): None,
    "Did Bo sell 4 plums or pears?": (7, True),
    QUESTION_TEMPLATE.format(
        "Zoë", 1, "km", "Ravi", 2, "km", "Omar", "Lena", 8, "km"
    ): None,
    QUESTION_TEMPLATE.format(
        "Zoë", 1, "km", "Zoë", 2, "km", "Zoë", "Zoë", 8, "km"
    ): None,
    QUESTION_TEMPLATE.format(
        "Zoë", 1, "km", "Ravi", 2, "hours", "Zoë", "Ravi", 8, "euros"
    ): None,
    SHORT_QUESTION: (2, False),
    " ".join(generate_text(70, 80).split()[30:43]): (3, False),
    " ".join(generate_text(70, 80).split()[30:42]): None,
    generate_text(71, 20): (None, False),
}


@pytest.mark.parametrize("broadcast_bytes", [0, 4096, 1 << 20])
def test_flags_and_drops_leaks_and_keeps_edge_case_rows(
    spark_without_broadcasts, broadcast_bytes
):
    spark = spark_without_broadcasts
    case_docs = [
        (100 + index, f"before it {text} after it") for index, text in enumerate(CASES)
    ]
    docs = create_docs_df(
        spark, [*make_edge_case_docs(), *case_docs, case_docs[0]], clashing=True
    )
    leaks = find_leaks(
        docs,
        create_docs_df(spark, BENCHMARK_ITEMS).toDF("item_id", "text"),
        broadcast_bytes=broadcast_bytes,
    )
    rows = flag_contamination(docs, leaks).collect()

    expected = {100 + index: leak for index, leak in enumerate(CASES.values()) if leak}
    assert len(rows) == len(make_edge_case_docs()) + len(case_docs) + 1
    assert {
        row.doc_id: (row.item_id, row.reparameterised)
        for row in rows
        if row.contaminated
    } == expected
    assert {row.item_share for row in rows if row.item_id == 7} == {1.0}
    clean_rows = [row for row in docs.collect() if row.doc_id not in expected]
    assert Counter(drop_contaminated(docs, leaks).collect()) == Counter(clean_rows)


@pytest.mark.parametrize("broadcast_bytes", [4096, 1 << 20])
def test_detects_slot_heavy_items_without_false_positives(spark, broadcast_bytes):
    def format_number_list(start):
        return ", ".join(map(str, range(start, start + 40)))

    race_template = "{} drives {} miles in {} hours and {} drives {} miles in {} hours. Who is faster?"
    pace_template = (
        "{} runs {} miles in {} hours. How many miles does {} run in {} hours?"
    )
    trip_template = (
        "{} walks along the old canal to the mill and back, {} miles in {} hours. {}"
    )
    items = [
        race_template.format("John", 60, 2, "Mary", 90, 3),
        pace_template.format("Tom", 5, 2, "Tom", 7),
        f"Find the mean of {format_number_list(0)} and round it.",
        "Ada: 3 miles, Ben: 7 miles, Cy: 9 miles. Who won?",
        "Who wrote Hamlet in 1600?",
        "What is 12 plus 30?",
        trip_template.format(
            "Ada", 3, 2, "Ada rests a while, so when is it time for supper?"
        ),
    ]
    # Maps each text to its expected (item_id, matched_tokens), or None if it must not be flagged.
    cases = {
        race_template.format("Omar", 80, 4, "Lena", 50, 5): (0, 18),
        race_template.format("Omar", 80, 4, "Omar", 50, 5): None,
        pace_template.format("Ravi", 8, 3, "Ravi", 9): (1, 16),
        pace_template.format("Ravi", 8, 3, "Lena", 9): None,
        f"Find the mean of {format_number_list(100)} and round it.": (2, 47),
        f"a table of {format_number_list(100)} and more": None,
        "Zoë: 1 km, Ravi: 2 km, Omar: 8 km. Who won?": (3, 11),
        "Tolstoy wrote Resurrection in 1899.": None,
        "What is 7 plus 9?": (5, 5),
        trip_template.format("Omar", 5, 4, "Nothing else happens."): (6, 16),
    }
    docs = create_docs_df(
        spark, enumerate(f"before it {text} after it" for text in cases)
    )
    benchmark = create_docs_df(spark, enumerate(items)).toDF("item_id", "text")
    rows = find_leaks(docs, benchmark, broadcast_bytes=broadcast_bytes).collect()
    expected = [(doc_id, *leak) for doc_id, leak in enumerate(cases.values()) if leak]
    assert (
        sorted((row.key.doc, row.item_id, row.matched_tokens) for row in rows)
        == expected
    )
    assert all(row.reparameterised for row in rows)


def test_prefilters_windows_before_shuffle_when_benchmark_is_too_large_to_broadcast(
    spark,
):
    items = [(item_id, generate_text(500 + item_id, 27)) for item_id in range(50)]
    docs = [
        *((doc_id, generate_text(doc_id, 1000)) for doc_id in range(20)),
        (20, items[7][1]),
    ]
    join_input_counts = []

    def counting_lookup(windows, dimensions):
        join_input_counts.append(windows.count())
        return lookup(windows, dimensions)

    with patch.object(decontamination, "lookup", counting_lookup):
        benchmark = create_docs_df(spark, items).toDF("item_id", "text")
        leaks = find_leaks(
            create_docs_df(spark, docs), benchmark, broadcast_bytes=32_000
        )
    assert [
        (row.key.doc, row.item_id, row.matched_tokens) for row in leaks.collect()
    ] == [(20, 7, 27)]
    # The leaked item accounts for 20 of roughly 40,000 windows.
    assert 20 <= join_input_counts[0] < 200


def test_flags_sample_docs_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = {
        doc_id
        for doc_id, text in read_docs(sample_dir)
        if benchmark_ngrams & extract_ngrams(text)
    }
    assert expected
    rows = queries.contamination_flags(spark, sample_dir).collect()
    assert {row.doc_id for row in rows if row.contaminated} == expected
