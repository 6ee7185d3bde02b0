"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each valid value is replaced with another valid value of the same format. The mapping depends only on the value and a
key, so it is consistent across documents, formatting variants and runs without a lookup table or a shuffle.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, lit, struct, when

from tillframe.llm.batches import to_struct_array, make_text_udf
from tillframe.llm.feistel import FeistelPermutation

DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTH_NAMES = "January February March April May June July August September October November December".split()
# Valid values for each part of a US Social Security number.
SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
OCTET_RANGES_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# One- and two-digit country calling codes are listed explicitly. All others have three digits.
CALLING_CODE_PATTERN = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|..."
)

SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


@dataclass(frozen=True)
class _Cipher:
    key: bytes
    steps: int

    def fields(self, tweak: str, values: Sequence, domains: Sequence[Sequence]) -> list:
        """Permute several values as one mixed-radix integer. Raises ValueError if a value is outside its domain."""
        number = 0
        for value, domain in zip(values, domains, strict=True):
            number = number * len(domain) + domain.index(value)
        number = FeistelPermutation(
            self.key, tweak, math.prod(map(len, domains))
        ).advance(number, self.steps)
        permuted = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def characters(self, tweak: str, value: str) -> str:
        """Permute a string of digits and lowercase letters, preserving the character class at each position."""
        domains = [
            string.digits if character.isdigit() else string.ascii_lowercase
            for character in value
        ]
        return "".join(self.fields(tweak, value, domains))


def _require_valid(is_valid: bool) -> None:
    if not is_valid:
        raise ValueError("not a valid value of its format")


def _strip_formatting(formatted: str) -> str:
    return "".join(filter(str.isalnum, formatted)).lower()


def _restore_formatting(template: str, normalized: str) -> str:
    """Apply the separators and letter case of `template` to a normalized alphanumeric string."""
    chars = iter(normalized)
    return re.sub(
        "[A-Za-z0-9]",
        lambda match: next(chars).upper() if match[0].isupper() else next(chars),
        template,
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country)) * 100 % 97:02}"


def _pseudonymise_email(match: re.Match, cipher: _Cipher) -> str:
    local_part, domain = match[0].split("@")
    return f"{_restore_formatting(local_part, cipher.characters(f'email {domain.lower()}', _strip_formatting(local_part)))}@{domain}"


def _pseudonymise_iban(match: re.Match, cipher: _Cipher) -> str:
    normalized = _strip_formatting(match[0])
    country = normalized[:2]
    check_digits = normalized[2:4]
    account = normalized[4:]
    _require_valid(
        len(account) >= 11 and check_digits == _iban_check_digits(country, account)
    )
    account = cipher.characters(f"iban {country}", account)
    return _restore_formatting(
        match[0], country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_card(match: re.Match, cipher: _Cipher) -> str:
    digits = _strip_formatting(match[0])
    _require_valid(digits[-1] == _luhn_check_digit(digits[:-1]))
    payload = digits[0] + cipher.characters(f"card {digits[0]}", digits[1:-1])
    return _restore_formatting(match[0], payload + _luhn_check_digit(payload))


def _pseudonymise_phone(match: re.Match, cipher: _Cipher) -> str:
    digits = _strip_formatting(match[0])
    _require_valid(8 <= len(digits) <= 15)
    calling_code = (
        CALLING_CODE_PATTERN.match(digits)[0]
        if match[0].startswith("+")
        else digits[:-10]
    )
    return _restore_formatting(
        match[0],
        calling_code
        + cipher.characters(f"phone {calling_code or 1}", digits[len(calling_code) :]),
    )


def _pseudonymise_ssn(match: re.Match, cipher: _Cipher) -> str:
    return "{:03}-{:02}-{:04}".format(
        *cipher.fields(
            "ssn", [int(part) for part in match[0].split("-")], SSN_PART_RANGES
        )
    )


def _pseudonymise_ipv4(match: re.Match, cipher: _Cipher) -> str:
    raw_octets = match[0].split(".")
    octets = [int(octet) for octet in raw_octets]
    permuted = cipher.fields(
        "ipv4", octets, [OCTET_RANGES_BY_LENGTH[len(str(octet))] for octet in octets]
    )
    return ".".join(
        str(new).zfill(len(old)) for new, old in zip(permuted, raw_octets, strict=True)
    )


def _pseudonymise_date(match: re.Match, cipher: _Cipher) -> str:
    has_month_name = match["month"] in MONTH_NAMES
    month = (
        MONTH_NAMES.index(match["month"]) + 1 if has_month_name else int(match["month"])
    )
    old_date = date(int(match["year"]), month, int(match["day"]))
    new_date = date.fromordinal(
        *cipher.fields("date", [old_date.toordinal()], [DATE_ORDINAL_RANGE])
    )
    width = (
        2
        if match["day"].startswith("0") or len(match["day"]) == len(match["month"]) == 2
        else 1
    )
    parts = {
        "year": new_date.year,
        "month": MONTH_NAMES[new_date.month - 1] if has_month_name else new_date.month,
        "day": new_date.day,
    }
    ordered_parts = (
        str(parts[name]).zfill(width) for name in sorted(parts, key=match.start)
    )
    return re.sub(r"\w+", lambda _: next(ordered_parts), match[0])


def _compile_with_boundaries(
    pattern: str, end_boundary: str = r"(?![A-Za-z0-9]|\.\d)"
) -> re.Pattern:
    return re.compile(
        rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern}){end_boundary}", re.ASCII
    )


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(MONTH_NAMES)})"
_CARD_PATTERN = r"\d{4}(?:\d{9,15}|([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
# Excluded from card matches, since one in ten long international phone numbers passes the Luhn check by chance.
_INTL_PHONE_PATTERN = r"(?<=\+)(?<![A-Za-z0-9]\+)(?<!\d\.\+)[1-9]\d{12,14}(?![(-]?\d)"

# (kind, pattern, replacement function). When valid matches overlap, the earlier entry takes precedence.
PII_FORMATS: tuple[tuple[str, re.Pattern, Callable[[re.Match, _Cipher], str]], ...] = (
    (
        "email",
        _compile_with_boundaries(
            r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
            "",
        ),
        _pseudonymise_email,
    ),
    (
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _pseudonymise_iban,
    ),
    (
        "card",
        _compile_with_boundaries(f"(?!{_INTL_PHONE_PATTERN}){_CARD_PATTERN}"),
        _pseudonymise_card,
    ),
    ("ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymise_ipv4),
    ("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    (
        "date",
        _compile_with_boundaries(rf"{_YEAR}([-/]){_MONTH}\2{_DAY}", r"(?!\d)"),
        _pseudonymise_date,
    ),
    ("date", _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"), _pseudonymise_date),
    (
        "date",
        _compile_with_boundaries(rf"{_DAY}([./-]){_MONTH}\2{_YEAR}"),
        _pseudonymise_date,
    ),
    (
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}"),
        _pseudonymise_date,
    ),
    (
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _pseudonymise_date,
    ),
    (
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        ),
        _pseudonymise_phone,
    ),
    (
        "phone",
        _compile_with_boundaries(
            r"\+[1-9]\d{0,14}+(?: ?\(\d{1,4}\))?(?:[ .-]?\d{1,12}+){0,5}"
        ),
        _pseudonymise_phone,
    ),
)


def _replace_pii(text: str, cipher: _Cipher) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and the (kind, start, end) span of each replaced value in the original."""
    replacements, masked_text = [], text
    for kind, pattern, replace_fn in PII_FORMATS:
        valid_matches, position = [], 0
        while match := pattern.search(masked_text, position):
            position = match.start() + 1
            if valid_match := _find_longest_valid_match(match, replace_fn, cipher):
                valid_matches.append(valid_match)
                position = valid_match[1]
        replacements += [(*entry, kind) for entry in valid_matches]
        masked_text = _apply_replacements(
            masked_text,
            [(start, end, "\0" * (end - start)) for start, end, _ in valid_matches],
        )
    replacements.sort()
    return _apply_replacements(text, [entry[:3] for entry in replacements]), [
        (kind, start, end) for start, end, _, kind in replacements
    ]


def _find_longest_valid_match(
    match: re.Match | None, replace_fn: Callable, cipher: _Cipher
) -> tuple[int, int, str] | None:
    """Return (start, end, pseudonym) for the longest valid prefix of a match, or None.

    A greedy match of a space-separated value can include the words after it, so these are dropped one at a time.
    """
    while match:
        try:
            return *match.span(), replace_fn(match, cipher)
        except ValueError:
            match = match.re.fullmatch(
                match.string, match.start(), match.start() + max(match[0].rfind(" "), 0)
            )
    return None


def _apply_replacements(text: str, replacements: Sequence[tuple[int, int, str]]) -> str:
    parts, position = [], 0
    for start, end, replacement in replacements:
        parts += [text[position:start], replacement]
        position = end
    return "".join([*parts, text[position:]])


def pseudonymise_text(text: Column, key: bytes, reverse: bool = False) -> Column:
    """Return a struct of the pseudonymised `text` and the replaced `spans` (kind, start, end).

    Span offsets are in code points of the original text. Replaces payment card numbers and IBANs with valid check
    digits, Social Security numbers, phone numbers, IPv4 addresses, valid dates from 1900 to 2099 and the local part of
    email addresses. Separators, case, a card's first digit, country codes and email domains are preserved, and no value
    maps to itself. Null text stays null.

    With the same key, `reverse` restores the original values, although a date's zero-padding may differ. Day-first
    dates with slashes may not round-trip, because slashed dates are parsed month-first whenever that is valid.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    cipher = _Cipher(key, -1 if reverse else 1)

    def pseudonymise_batch(texts: pa.Array) -> pa.StructArray:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]")
        replaced = [
            _replace_pii(original, cipher)
            for original in texts.filter(candidate_mask).to_pylist()
        ]
        spans = (text_spans for _, text_spans in replaced)
        return to_struct_array(
            text=pc.replace_with_mask(
                texts,
                candidate_mask,
                pa.array([new_text for new_text, _ in replaced], texts.type),
            ),
            spans=pa.array(
                [
                    next(spans) if is_candidate else []
                    for is_candidate in candidate_mask.to_pylist()
                ],
                pa.list_(SPAN_TYPE),
            ),
        )

    result = make_text_udf(
        pseudonymise_batch,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )(text)
    return struct(
        when(text.isNotNull(), result["text"]).alias("text"),
        result["spans"].alias("spans"),
    )


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise the full `text`, keeping all rows and columns. Adjust `n_chars`, if present, for length changes."""
    new_text = pseudonymise_text(docs["text"], key)["text"]
    updated_columns = {"text": new_text}
    if (length_type := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        length_delta = coalesce(length(new_text) - length(docs["text"]), lit(0))
        updated_columns["n_chars"] = (docs["n_chars"] + length_delta).cast(length_type)
    return docs.withColumns(updated_columns)
