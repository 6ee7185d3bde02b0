"""Queries that run each operator with its production settings on the full tables of a corpus directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillframe.llm import (
    decontamination,
    html_text,
    language_model,
    packing,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
    substrings,
    toxicity,
)
from tillframe.llm.rows import in_fold
from tillframe.llm.tables import read_benchmark, read_documents, read_labels, read_pages

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.tillframe.pseudonyms.secret"
DEMO_KEY = "trial key, known to everyone"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key configured in `PSEUDONYM_KEY_CONF`. If unset, warn and fall back to the insecure demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or DEMO_KEY).encode()


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a position in a 1,024-token sequence, along with the CRC-32 of its token IDs.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = packing.split_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the fixed and learned quality rules, with the underlying counts."""
    docs = read_documents(spark, data_dir)
    evaluated_df = quality.evaluate_quality(
        docs, quality.train_rejection_rules(docs, read_labels(spark, data_dir))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the number of PII values replaced."""
    pseudonymised = pseudonyms.pseudonymise_text(
        col("text"), get_pseudonym_key(spark)
    ).alias("changed")
    texts_df = read_documents(spark, data_dir).select("doc_id", pseudonymised)
    return texts_df.select(
        "doc_id", "changed.text", size("changed.spans").cast("long").alias("n_replaced")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_documents(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words removed per document as duplicates, and the SHA-256 of the rest joined by spaces."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_documents(spark, data_dir)
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs = read_documents(spark, data_dir)
    return decontamination.flag_contamination(
        docs, decontamination.find_leaks(docs, read_benchmark(spark, data_dir))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The labels of one fifth of the documents are `held_out` from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity_model(
        docs, read_labels(spark, data_dir).where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = toxicity.score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on the corpus, with one seventh `held_out`."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = language_model.train_language_model(docs.where(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scored_df = language_model.score_texts(docs, model)
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    return html_text.extract_text(read_pages(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end` spans, plus counts and a SHA-256 for the three base kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.scan_for_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
