"""Test that pseudonyms are valid, format-preserving, consistent and reversible. All personal data is synthetic."""

import ipaddress
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, length

from tests.llm.corpus import create_docs_df, make_edge_case_docs, read_docs
from tillframe.llm import queries
from tillframe.llm.feistel import FeistelPermutation
from tillframe.llm.pseudonyms import pseudonymise_documents, pseudonymise_text

KEY = b"made up for the test"
PII_KIND_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.33": "ipv4",
    "Jo.Doe7@mail.example.com": "email",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "29.02.2020": "date",
    "February 29, 2020": "date",
    "29 February 2020": "date",
}


def run_pseudonymisation(spark, texts, key=KEY, reverse=False):
    df = create_docs_df(spark, enumerate(texts)).select(
        "doc_id", pseudonymise_text(col("text"), key, reverse)
    )
    return [result for _, result in sorted(df.collect())]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    results = run_pseudonymisation(
        spark, [f"😀 see {value}." for value in PII_KIND_BY_VALUE]
    )
    assert [result.spans for result in results] == [
        [(kind, 6, 6 + len(value))] for value, kind in PII_KIND_BY_VALUE.items()
    ]
    return {
        value: result.text[6:-1]
        for value, result in zip(PII_KIND_BY_VALUE, results, strict=True)
    }


@pytest.mark.parametrize("size", [2, 3, 10, 26, 257, 1000])
def test_advance_is_invertible_permutation_without_fixed_points(size):
    permutation = FeistelPermutation(KEY, "tweak", size)
    permuted = [permutation.advance(number, 1) for number in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(
        output != number == permutation.advance(output, -1)
        for number, output in enumerate(permuted)
    )


def test_pseudonyms_change_value_and_preserve_format(pseudonyms):
    assert all(
        new != old and (shape(new) == shape(old) or "February" in old)
        for old, new in pseudonyms.items()
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.33"])
    card_digits = [int(digit) for digit in pseudonyms["4111111111111111"]]
    assert (
        sum(card_digits[1::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[::2])
    ) % 10 == 0
    iban = pseudonyms["GB82WEST12345698765432"]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_cards_are_replaced_regardless_of_first_digit(spark):
    def passes_luhn(number):
        reversed_digits = [int(digit) for digit in reversed(extract_digits(number))]
        return (
            sum(reversed_digits[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
        ) % 10 == 0

    # The card and phone numbers are synthetic.
    templates = [
        "{}23456789012345{}",
        "{}234 5678 9012 345{}",
        "{}234-567890-1234{}",
        "{}2345678901234{}",
    ]
    numbers = (
        template.format(first, last)
        for template in templates
        for first in range(10)
        for last in range(10)
    )
    cards = list(filter(passes_luhn, numbers))
    results = run_pseudonymisation(spark, cards)
    assert len(cards) == 40
    for old, (new, spans) in zip(cards, results, strict=True):
        assert spans == [("card", 0, len(old))]
        assert (
            new != old
            and new[0] == old[0]
            and shape(new) == shape(old)
            and passes_luhn(new)
        )
    assert [
        result.text
        for result in run_pseudonymisation(
            spark, [new for new, _ in results], reverse=True
        )
    ] == cards

    (phone,) = run_pseudonymisation(
        spark, filter(passes_luhn, (f"+861380000000{last}" for last in range(10)))
    )
    assert phone.spans == [("phone", 0, 14)] and phone.text.startswith("+86")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert (
        len(
            {
                datetime.strptime(pseudonyms[date(2020, 2, 29).strftime(fmt)], fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    assert {
        result.text
        for result in run_pseudonymisation(spark, PII_KIND_BY_VALUE, b"another")
    }.isdisjoint(pseudonyms.values())


def test_invalid_values_and_non_pii_numbers_are_unchanged(spark):
    text = "4111111111111112 2021-02-29 300.1.1.1 1.2.3.4.5 000-12-3456 DE00370400440532013000 v4.0 a4111111111111111"
    assert run_pseudonymisation(spark, [text]) == [(text, [])]


def test_adjacent_values_are_detected_separately(spark):
    text = "+1 (202) 555-0143 4111111111111111 192.0.2.33 jo@example.com BE68 5390 0754 7034 EUR"
    assert [span.kind for span in run_pseudonymisation(spark, [text])[0].spans] == [
        "phone",
        "card",
        "ipv4",
        "email",
        "iban",
    ]


def test_sample_data_round_trips(spark, sample_dir):
    original = [text for _, text in sorted(read_docs(sample_dir))]
    rows = sorted(queries.pseudonymised_texts(spark, sample_dir).collect())
    assert [row.n_replaced > 0 for row in rows] == [
        row.text != old for row, old in zip(rows, original, strict=True)
    ]
    assert sum(row.n_replaced for row in rows) > 20
    restored = run_pseudonymisation(
        spark,
        [row.text for row in rows],
        queries.get_pseudonym_key(spark),
        reverse=True,
    )
    assert [result.text for result in restored] == original


def test_edge_case_rows_and_extra_columns_pass_through(spark, pseudonyms):
    docs = create_docs_df(
        spark, [*make_edge_case_docs(), (99, "February 29, 2020")], clashing=True
    )
    docs = docs.withColumn("n_chars", length("text"))
    result = pseudonymise_documents(docs, KEY)
    (changed_row,) = Counter(result.collect()) - Counter(docs.collect())
    assert result.dtypes == docs.dtypes
    assert (changed_row.text, changed_row.n_chars) == (
        pseudonyms["February 29, 2020"],
        len(changed_row.text),
    )
