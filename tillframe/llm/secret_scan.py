"""Secret detection in text, using a trigram index to run each rule only on documents it could match.

Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    concat,
    element_at,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillframe.llm.trigram_index import (
    attach_candidates,
    block_and_bit,
    build_index,
    find_candidates,
)
from tillframe.llm.trigram_query import MATCH_ALL, build_trigram_query

# Prefix sums are computed in chunks of this size because each aggregation step copies the accumulator array.
PREFIX_SUM_CHUNK_SIZE = 256


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a JVM regular expression.

    Capture group `group` holds the secret. It must end the match and have at least `min_length` characters. The
    reported span covers the secret or, with `whole_match`, the entire match, including e.g. the variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"\bBearer +([A-Za-z0-9._~+/=-]{20,})", 1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 4),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,31}-----)?",
    ),
)


def _prefix_sums(values: Column) -> Column:
    def append_chunk_sums(totals: Column, chunk: Column) -> Column:
        carry = F.slice(totals, -1, 1)
        chunk_sums = aggregate(
            chunk, carry, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )
        return concat(totals, F.slice(chunk_sums, 2, PREFIX_SUM_CHUNK_SIZE))

    def sum_in_chunks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers), lit(PREFIX_SUM_CHUNK_SIZE))
        chunks = transform(
            starts, lambda start: F.slice(numbers, start, PREFIX_SUM_CHUNK_SIZE)
        )
        return F.slice(
            aggregate(chunks, array(lit(0)), append_chunk_sums), 2, size(numbers)
        )

    # Bind `values` to a lambda argument so that it is evaluated only once.
    return transform(array(values), sum_in_chunks)[0]


def _find_rule_spans(
    text: Column, rule: SecretRule, rank: int, is_candidate: Column
) -> Column:
    """Return the spans matched by `rule`. End offsets are prefix sums of the gap and match lengths."""
    pattern = lit(rule.pattern)
    gaps = split(text, rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    ends = _prefix_sums(
        zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
    )

    def build_span(hit: Column, end: Column) -> Column:
        span_text = hit["match" if rule.whole_match else "secret"]
        fields = {
            "start": end - length(span_text),
            "rank": lit(rank),
            "end": end,
            "kind": lit(rule.kind),
        }
        span = struct(*(value.alias(name) for name, value in fields.items()))
        return when(length(hit["secret"]) >= rule.min_length, span)

    secrets = regexp_extract_all(text, pattern, rule.group)
    hits = zip_with(
        matches,
        secrets,
        lambda match, secret: struct(match.alias("match"), secret.alias("secret")),
    )
    spans = array_compact(zip_with(hits, ends, build_span))
    return when(is_candidate & text.rlike(rule.pattern), spans).otherwise(array())


def _drop_rank_field(span: Column) -> Column:
    return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def scan_for_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Return `doc_id` and the detected secret `spans` (kind, start, end) for each row.

    Offsets are in code points, and spans are sorted by start, then by rule order. Each rule finds its leftmost
    non-overlapping matches in the whole text and must not match the empty string. Null and empty texts have no spans.
    Rows with a duplicate or null id each get their own result. A rule with no required trigram runs on every text.
    Pass a precomputed `index` of these documents to avoid building one for the rules' trigrams.

    The texts are never shuffled: candidates are joined to them with a broadcast of at most `broadcast_bytes`. A lower
    limit means more texts are checked against the regexes, but does not change the result.
    """
    if not rules:
        raise ValueError("there is no rule to scan with")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        index = build_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    texts = docs.select("doc_id", "text", *block_and_bit(docs))
    rows = attach_candidates(
        texts,
        find_candidates(index, list(queries.values())),
        len(queries),
        broadcast_bytes,
    )

    prefilters = {
        rule: col("candidates")[slot].bitwiseAND(col("bit")) != 0
        for slot, rule in enumerate(queries)
    }
    rule_spans = [
        _find_rule_spans(col("text"), rule, rank, prefilters.get(rule, lit(True)))
        for rank, rule in enumerate(rules)
    ]
    spans = transform(sort_array(concat(*rule_spans)), _drop_rank_field)
    return rows.select("doc_id", spans.alias("spans"))
