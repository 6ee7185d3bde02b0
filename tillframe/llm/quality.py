"""Quality filtering with two fixed rules and a learned, interpretable decision list.

Training collects only the statistics of a bounded labelled sample. The rules are applied in one pass without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tillframe.llm.decision_list import DecisionList, learn_decision_list
from tillframe.llm.rows import sample_labelled_docs
from tillframe.llm.text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Features available to the rules in addition to the word count, as name -> (numerator, denominator).
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "word_variety": ("n_fresh_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
}


def _build_features(statistics: Column) -> dict[str, Column]:
    ratios = {
        name: statistics[num] / greatest(statistics[denom], lit(1))
        for name, (num, denom) in RATIO_FEATURES.items()
    }
    return {**ratios, "n_words": statistics["n_words"]}


def _fails_fixed_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def train_rejection_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> DecisionList:
    """Learn rules that reject documents with `quality` 0, using at most `sample_size` labelled documents.

    Unless both classes are present, the decision list is empty and only the fixed rules apply.
    """
    sample_df = sample_labelled_docs(docs, labels, "quality", sample_size)
    statistics_df = sample_df.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    features = _build_features(col("statistics"))
    features_df = statistics_df.withColumns(features).drop("statistics").distinct()
    train_pdf = (
        features_df.orderBy(*features_df.columns)
        .limit(sample_size)
        .toArrow()
        .to_pandas()
    )
    return learn_decision_list(
        train_pdf[list(features)], ~train_pdf["label"].to_numpy(bool)
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed`, first matching rejection `rule` and `kept` flag.

    `base_failed` flags texts with fewer than 20 words (including null and empty texts) or with over 30% of their words
    in repeated windows. Texts are never truncated, and duplicate rows get the same result.
    """
    statistics = col("statistics")
    evaluated_df = docs.select(
        "doc_id", text_statistics("text").alias("statistics")
    ).select(
        "doc_id",
        "statistics.*",
        _fails_fixed_rules(statistics).alias("base_failed"),
        rules.first_match(_build_features(statistics)).alias("rule"),
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def keep_good_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to the rows that `evaluate_quality` marks as `kept`, preserving all columns."""
    statistics = text_statistics(docs["text"])
    return docs.where(
        ~_fails_fixed_rules(statistics)
        & rules.first_match(_build_features(statistics)).isNull()
    )
