"""Learn a lexicon of toxic words and stems from labelled texts."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    sqrt,
    substring,
    when,
    xxhash64,
)

from tillframe.llm import batches
from tillframe.llm.lexicon import (
    STEM_WILDCARD,
    MAX_LETTERS,
    LexiconMatcher,
    code_points_to_text,
    normalize_code_points,
)
from tillframe.sources.scratch import temporary_staging

STEM_LENGTHS = (3, 10)
# Maximum number of occurrences of a term counted per toxic text.
MAX_VOTES_PER_TERM = 3
# The toxic share of a term's occurrences must exceed 50% by this many standard errors.
WILSON_Z_SCORE = 2.5
# Texts that share half of their MinHash values over five-word shingles are near-duplicates and count only once.
SIGNATURE_SIZE, SHINGLE_WORDS = 8, 5


def _split_normalized_words(texts: pa.Array) -> batches.TokenizedTexts:
    code_points, offsets = batches.to_code_points(texts.fill_null("").to_pylist())
    return batches.split_words(
        pa.array(
            [
                code_points_to_text(text)
                for text in np.split(normalize_code_points(code_points), offsets[1:-1])
            ],
            pa.string(),
        )
    )


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = _split_normalized_words(batch["text"])
    return pa.record_batch(
        {
            "word": words.vocabulary,
            "count": np.bincount(words.ids, minlength=len(words.vocabulary)),
        }
    )


def _extract_words_and_signature(texts: pa.Array) -> pa.StructArray:
    words = _split_normalized_words(texts)
    signatures = []
    for hashes in np.split(words.hashes(), words.bounds[1:-1]):
        shingles = batches.hash_windows(hashes, SHINGLE_WORDS)
        permuted_hashes = batches.mix_hashes(
            shingles + np.arange(SIGNATURE_SIZE, dtype=np.uint64)[:, None]
        )
        signatures.append(permuted_hashes.max(axis=1, initial=0).view(np.int64))
    word_lists = pa.ListArray.from_arrays(
        words.bounds.astype(np.int32), words.vocabulary.take(words.ids)
    )
    return batches.to_struct_array(
        words=word_lists, signature=pa.array(signatures, pa.list_(pa.int64()))
    )


def _find_near_duplicates(signatures: Iterable[list[int]]) -> list[list[int]]:
    seen, duplicates = set(), []
    for signature in signatures:
        if 2 * len(seen.intersection(signature)) >= SIGNATURE_SIZE:
            duplicates.append(signature)
        seen.update(signature)
    return duplicates


def _explode_terms(word: Column) -> Column:
    """Explode a word into one row for the word itself and one for each of its stems."""
    min_length, max_length = STEM_LENGTHS
    stems = [
        when(
            F.length(word) > length,
            concat(substring(word, 1, length), lit(STEM_WILDCARD)),
        )
        for length in range(min_length, max_length + 1)
    ]
    return explode(array(when(F.length(word) < MAX_LETTERS, word), *stems)).alias(
        "term"
    )


def _count_toxic_votes(toxic_df: DataFrame) -> DataFrame:
    """Count each term's occurrences in toxic texts as `votes`, capped per text.

    Texts are deduplicated first, since many copies of one text would inflate the counts of all its words.
    """
    signatures = [
        row.signature for row in toxic_df.select("signature").distinct().collect()
    ]
    duplicates = pa.table(
        {
            "signature": pa.array(
                _find_near_duplicates(sorted(signatures)), pa.list_(pa.int64())
            )
        }
    )
    filtered_df = toxic_df.join(
        toxic_df.sparkSession.createDataFrame(duplicates), "signature", "left_anti"
    )
    deduplicated_df = filtered_df.groupBy("signature").agg(
        F.min("words").alias("words")
    )
    words_df = deduplicated_df.select(
        xxhash64("signature").alias("text"), explode("words").alias("word")
    )
    term_counts_df = (
        words_df.select("text", _explode_terms(col("word")))
        .dropna()
        .groupBy("term", "text")
        .count()
    )
    return term_counts_df.groupBy("term").agg(
        F.sum(least("count", lit(MAX_VOTES_PER_TERM))).alias("votes")
    )


def _drop_overlapping_terms(ranked_terms: Iterable[str]) -> list[str]:
    """Drop terms that are a broader or narrower form of a higher-ranked term. Expects the best term first."""
    selected, broader_stems = {}, set()
    for term in ranked_terms:
        stems = {term[:length] + STEM_WILDCARD for length in range(1, len(term))}
        if term not in broader_stems and stems.isdisjoint(selected):
            selected[term] = None
            broader_stems |= stems
    return list(selected)


def _select_top_terms(
    votes_df: DataFrame, clean_words_df: DataFrame, max_terms: int
) -> list[str]:
    """Select the top terms by the Wilson lower bound of their toxic share. More specific terms win ties."""
    clean_terms_df = clean_words_df.select(_explode_terms(col("word")), "count")
    grouped = (
        votes_df.where(col("votes") >= WILSON_Z_SCORE**2)
        .join(clean_terms_df, "term", "left")
        .groupBy("term", "votes")
    )
    n_toxic = col("votes")
    n_total = col("votes") + coalesce(F.sum("count"), lit(0))
    z = WILSON_Z_SCORE
    lower_bound = (
        n_toxic + z**2 / 2 - z * sqrt(n_toxic * (1 - n_toxic / n_total) + z**2 / 4)
    ) / (n_total + z**2)
    significant_df = grouped.agg(lower_bound.alias("bound")).where(col("bound") >= 0.5)
    ranked_df = significant_df.orderBy(
        desc("bound"),
        col("term").endswith(STEM_WILDCARD),
        F.length("term").desc(),
        "term",
    )
    return _drop_overlapping_terms(
        row.term for row in ranked_df.limit(max_terms).collect()
    )


def _find_allowlist_words(
    clean_words_df: DataFrame, terms: list[str], max_words: int
) -> frozenset[str]:
    """Find words that fuzzy-match a term but recur in clean texts, such as 'lower' for the term 'loser'."""
    matcher = LexiconMatcher(terms)

    def is_fuzzy_match(words: pa.Array) -> pa.Array:
        code_points, offsets = batches.to_code_points(words.to_pylist())
        matches = matcher.match(code_points)
        return pa.array(np.isin(offsets[:-1], matches.starts[matches.edits > 0]))

    false_positives_df = clean_words_df.where(
        (col("count") > 1) & batches.make_text_udf(is_fuzzy_match, "boolean")("word")
    )
    return frozenset(
        row.word
        for row in false_positives_df.orderBy(desc("count"), "word")
        .limit(max_words)
        .collect()
    )


def learn_lexicon(
    sample_df: DataFrame, seed_terms: Iterable[str], max_terms: int
) -> tuple[list[str], frozenset[str]]:
    """Learn a lexicon from a bounded sample with `text` and `label` columns.

    Returns the seed and learned terms, and an allowlist of similar non-toxic words. At most `max_terms` of each are
    learned. Words are counted in Spark; only an eight-value signature per toxic text is collected to the driver.
    """
    extract_udf = batches.make_text_udf(
        _extract_words_and_signature, "words array<string>, signature array<long>"
    )
    clean_texts_df = sample_df.where(~col("label")).select("text")
    partial_counts_df = batches.map_text_batches(
        clean_texts_df, _count_words, "word string, count long"
    )
    with temporary_staging(sample_df.sparkSession, "lexicon") as materialize:
        toxic_df = materialize(
            sample_df.where("label")
            .select(extract_udf("text").alias("text"))
            .select("text.*")
        )
        clean_words_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # Without clean texts as a baseline, every frequent word would look toxic.
        learned_terms = (
            []
            if clean_words_df.isEmpty()
            else _select_top_terms(
                _count_toxic_votes(toxic_df), clean_words_df, max_terms
            )
        )
        terms = list(dict.fromkeys([*seed_terms, *learned_terms]))
        return terms, _find_allowlist_words(clean_words_df, terms, max_terms)
