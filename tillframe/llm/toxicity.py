"""Lexicon-based toxicity scoring, with each match weighted by whether its context suggests abuse or quotation."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, lit, log1p, sqrt

from tillframe.llm import batches
from tillframe.llm.lexicon import (
    NO_MATCH,
    LexiconMatcher,
    code_points_to_text,
    normalize_code_points,
)
from tillframe.llm.lexicon_learning import learn_lexicon
from tillframe.llm.rows import sample_labelled_docs
from tillframe.sources.scratch import temporary_staging

# Seed lexicon of English insults. Further terms, in any language, are learned from labelled texts.
SEED_TERMS = (
    *("asshole", "bastard", "cretin", "dimwit", "dumbass", "halfwit", "idiot"),
    *("imbecile", "jackass", "loser", "moron", "scumbag", "stupid"),
)
# Words that address the reader, and words that report or discuss speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself u ur du dich dir dein tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    """said says called calling wrote quoted word term slur insult
    sagte nannte wort dit appelé mot dijo llamó palabra""".split()
)
QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)"(?=\S)[^"\n]*"|(?<!\w)'(?=\S)[^'\n]*'(?!\w)|„[^“\n]*“|“[^”\n]*”|«[^»\n]*»"""
)

# Search radius around a match: in words for context cues, and in characters for quotation marks.
CONTEXT_WORDS, QUOTATION_REACH = 5, 200
# Multipliers applied to a match's weight, by context.
ADDRESSED, REPORTED, QUOTED = 2.0, 0.4, 0.25

# Intercept, exact-match, misspelled-match and density weights. Training starts from these and regularizes toward them.
PRIOR_WEIGHTS = (-3.0, 2.5, 2.0, 4.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase lexicon terms, an allowlist of words not to treat as misspellings, and logistic regression weights."""

    terms: tuple[str, ...] = SEED_TERMS
    ordinary_words: frozenset[str] = frozenset()
    weights: tuple[float, ...] = PRIOR_WEIGHTS


def _context_weight(text: str, start: int, context_words: list[str]) -> float:
    quotations = QUOTATION_PATTERN.finditer(
        text, max(start - QUOTATION_REACH, 0), start + QUOTATION_REACH
    )
    is_quoted = any(
        quotation.start() < start < quotation.end() for quotation in quotations
    )
    is_reported = not REPORTED_SPEECH_WORDS.isdisjoint(context_words)
    if is_quoted or is_reported:
        return QUOTED**is_quoted * REPORTED**is_reported
    return 1.0 if SECOND_PERSON_WORDS.isdisjoint(context_words) else ADDRESSED


def _compute_match_stats(text: str, model: ToxicityModel) -> Column:
    """Return a struct of `n_words`, `n_matches`, and the summed context weights of `exact` and `misspelled` matches."""
    matcher = LexiconMatcher(model.terms)
    ordinary_words = model.ordinary_words

    def compute_batch_stats(column: pa.Array) -> pa.StructArray:
        texts = column.to_pylist()
        code_points, bounds = batches.to_code_points(texts)
        normalized = normalize_code_points(code_points)
        starts, ends, edit_distances = matcher.match(normalized)
        word_bounds = np.searchsorted(starts, bounds)
        n_matches = np.zeros(len(texts), np.int64)
        weights = np.zeros((2, len(texts)))
        match_indices = np.flatnonzero(edit_distances != NO_MATCH)
        for word_idx, row in zip(
            match_indices,
            np.searchsorted(word_bounds, match_indices, "right") - 1,
            strict=True,
        ):
            is_misspelled = int(edit_distances[word_idx] > 0)
            if (
                is_misspelled
                and code_points_to_text(normalized[starts[word_idx] : ends[word_idx]])
                in ordinary_words
            ):
                continue
            first_idx = max(word_idx - CONTEXT_WORDS, word_bounds[row])
            last_idx = min(word_idx + CONTEXT_WORDS, word_bounds[row + 1] - 1)
            context_words = code_points_to_text(
                normalized[starts[first_idx] : ends[last_idx]]
            ).split()
            weights[is_misspelled, row] += _context_weight(
                texts[row], starts[word_idx] - bounds[row], context_words
            )
            n_matches[row] += 1
        n_words = np.diff(word_bounds)
        return batches.to_struct_array(
            n_words=n_words,
            n_matches=n_matches,
            exact=weights[0],
            misspelled=weights[1],
        )

    return batches.make_text_udf(
        compute_batch_stats,
        "n_words long, n_matches long, exact double, misspelled double",
    )(text)


def _build_features(match_stats: Column) -> list[Column]:
    density = (match_stats["exact"] + match_stats["misspelled"] / 2) / greatest(
        match_stats["n_words"], lit(1)
    )
    return [
        lit(1.0),
        log1p(match_stats["exact"]),
        log1p(match_stats["misspelled"]),
        sqrt(density),
    ]


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, steps: int = 50
) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a unit-variance Gaussian prior around `PRIOR_WEIGHTS`."""
    weights = prior = np.array(PRIOR_WEIGHTS)
    for _ in range(steps):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + prior - weights
        )
        weights = weights + step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    sample_size: int = 20_000,
    max_terms: int = 10_000,
) -> ToxicityModel:
    """Extend the lexicon and fit the weights on at most `sample_size` documents whose `toxic` label is 0 or 1.

    If no documents are labelled, the model has the seed terms and the prior weights.
    """
    with temporary_staging(docs.sparkSession, "toxicity_sample") as stage_temp:
        sample = stage_temp(sample_labelled_docs(docs, labels, "toxic", sample_size))
        terms, ordinary_words = learn_lexicon(sample, seed_terms, max_terms)
        model = ToxicityModel(tuple(terms), ordinary_words)
        match_stats = sample.select(
            "label", _compute_match_stats("text", model).alias("evidence")
        )
        rows = match_stats.select("label", *_build_features(col("evidence"))).collect()
    examples = np.array(sorted(rows), float).reshape(-1, 1 + len(PRIOR_WEIGHTS))
    return replace(model, weights=_fit_weights(examples[:, 1:], examples[:, 0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1, and `n_matches` for each row, without a shuffle.

    The score depends only on the row's full text, so duplicate rows get the same score. Null and empty texts score the
    same as any text with no matches.
    """
    features = _build_features(col("evidence"))
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.weights, features, strict=True)
    )
    match_stats = docs.select(
        "doc_id", _compute_match_stats("text", model).alias("evidence")
    )
    return match_stats.select(
        "doc_id", (1 / (1 + exp(-log_odds))).alias("score"), "evidence.n_matches"
    )
