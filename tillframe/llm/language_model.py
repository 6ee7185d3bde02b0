"""An n-gram language model that stores quantised counts in a log-frequency Bloom filter.

Texts are tokenised into ASCII-lowercased words followed by an end token. No training n-grams are pruned.
An add-one unigram score, computed from exact counts, is reported alongside the model's score as a baseline.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from tillframe.llm import batches, bloom
from tillframe.llm.batches import TokenizedTexts
from tillframe.llm.shards import probe_shards_by_shuffle, collect_shards_if_small
from tillframe.operators.joins import lookup
from tillframe.sources.scratch import releasing_shuffle_files, stage, temporary_staging

# Words never contain a newline, so this cannot collide with one. It also serves as the context of a text's first word.
END_TOKEN = "\n"
# The maximum interpolation weight of the next longer context, and the context count at which it gets half that weight.
CONTEXT_TRUST, HALF_TRUST_COUNT = 0.5, 30.0
# Approximate maximum number of probes handled per call when probes are shuffled to the filter's shards.
PROBES_PER_CALL = 2_000_000
KEY_BYTES = 8

SUMMARY_SCHEMA = "n_tokens long, known long, log_counts double, rare array<struct<token: string, times: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: staged tables of the exact `count` per `token` and of the filter's shards, plus their totals."""

    order: int
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    shards: DataFrame
    n_shards: int

    @property
    def outcomes(self) -> int:
        """The add-one smoothing denominator, including one extra type for all out-of-vocabulary tokens."""
        return self.n_tokens + self.n_distinct + 1


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words, padded with `END_TOKEN` on both sides. The leading one is only used as context."""
    words = batches.split_words(pc.ascii_lower(texts))
    ids = np.insert(words.ids, np.repeat(words.bounds, 2)[1:-1], len(words.vocabulary))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    return TokenizedTexts(
        vocabulary, ids, words.bounds + 2 * np.arange(len(words.bounds))
    )


def _get_token_positions(bounds: np.ndarray) -> np.ndarray:
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def _hash_vocabulary(tokens: TokenizedTexts) -> np.ndarray:
    """Return the hash key of each word in the vocabulary."""
    return tokens._replace(ids=np.arange(len(tokens.vocabulary))).hashes()


def _hash_ngrams(token_keys: np.ndarray, order: int) -> np.ndarray:
    """Return a matrix whose row n holds the hash keys of the (n + 1)-grams ending at each position.

    Keys of n-grams that would extend past the start of a text are meaningless.
    """
    keys = [token_keys]
    while len(keys) < order:
        keys.append(batches.mix_hashes(np.roll(keys[-1], 1)) + keys[0])
    return np.stack(keys)


def _group_keys_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shards that the keys belong to, and the bounds of each shard's keys."""
    shard_ids = bloom.get_shard_ids(sorted_keys, n_shards)
    bounds = np.append(
        np.flatnonzero(batches.run_start_mask(shard_ids)), len(shard_ids)
    ).astype(np.int32)
    return shard_ids[bounds[:-1]], bounds


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = _tokenize(batch["text"])
    counts = np.bincount(np.delete(tokens.ids, tokens.bounds[:-1]))
    return pa.record_batch({"token": tokens.vocabulary, "count": counts}).filter(
        counts > 0
    )


def _count_ngrams(batch: pa.RecordBatch, order: int, n_shards: int) -> pa.RecordBatch:
    """Pre-aggregate the batch's n-gram counts by shard, so that a frequent n-gram is shuffled only once per batch."""
    tokens = _tokenize(batch["text"])
    is_complete = (
        _get_token_positions(tokens.bounds) >= np.maximum(np.arange(order), 1)[:, None]
    )
    keys, counts = np.unique(
        _hash_ngrams(tokens.hashes(), order)[is_complete], return_counts=True
    )
    shard_ids, bounds = _group_keys_by_shard(keys, n_shards)
    columns = [
        pa.ListArray.from_arrays(bounds, values)
        for values in (keys.view(np.int64), counts.astype(np.int32))
    ]
    return pa.record_batch([pa.array(shard_ids), *columns], ["shard", "keys", "counts"])


def _merge_counts(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys across all batches and their summed counts."""
    keys, counts = (pc.list_flatten(parts[column]) for column in ("keys", "counts"))
    keys = np.concatenate([chunk.to_numpy() for chunk in keys.chunks])
    counts = counts.to_numpy()[np.argsort(keys)]
    keys.sort()
    run_starts = np.flatnonzero(batches.run_start_mask(keys))
    keys = keys[run_starts].view(np.uint64)
    return keys, np.add.reduceat(counts, run_starts, dtype=np.int64)


def _build_shard(parts: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": parts["shard"][:1],
            "payload": [bloom.build_shard(*_merge_counts(parts))],
        }
    )


def train_language_model(
    docs: DataFrame, order: int = 2, shard_ngrams: int = 4_000_000
) -> LanguageModel:
    """Train a model on all n-grams of up to `order` tokens. Null texts count as empty, and duplicate rows all count.

    The filter is built in shards of about `shard_ngrams` n-gram occurrences each, which bounds memory use per task.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = docs.select("text")
    token_counts = batches.map_text_batches(
        texts, _count_tokens, "token string, count long"
    )
    with releasing_shuffle_files(docs.sparkSession):
        vocabulary = stage(
            token_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
    n_tokens, n_distinct = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()

    n_shards = max(1, math.ceil(order * n_tokens / shard_ngrams))
    count_ngrams = partial(_count_ngrams, order=order, n_shards=n_shards)
    ngram_counts = batches.map_text_batches(
        texts, count_ngrams, "shard long, keys array<long>, counts array<int>"
    )
    shards = ngram_counts.groupBy("shard").applyInArrow(
        _build_shard, "shard long, payload binary"
    )
    with releasing_shuffle_files(docs.sparkSession):
        return LanguageModel(
            order,
            vocabulary,
            n_tokens,
            n_distinct,
            stage(shards, "ngram_filter"),
            n_shards,
        )


def _compute_log_probabilities(
    levels: np.ndarray, bounds: np.ndarray, denominator: int
) -> np.ndarray:
    """Compute each text's log10 probability from the filter's levels for the keys returned by `_hash_ngrams`.

    Add-one unigram probabilities are interpolated with each longer context, with a weight that grows with the context's
    count. An n-gram's count is capped at those of its prefix and suffix, which removes many of the filter's errors.
    """
    positions = _get_token_positions(bounds)
    counts = bloom.levels_to_counts(levels[0])
    probabilities = np.minimum((counts + 1) / denominator, 1)
    for n in range(1, len(levels)):
        context_counts = np.where(positions >= n, np.roll(counts, 1), 0)
        counts = np.minimum(
            np.minimum(counts, context_counts), bloom.levels_to_counts(levels[n])
        )
        probabilities += (
            CONTEXT_TRUST
            * (counts - context_counts * probabilities)
            / (context_counts + HALF_TRUST_COUNT)
        )
    probabilities[bounds[:-1]] = 1
    return batches.segment_sums(np.log10(probabilities), bounds)


def _get_frequent_tokens(vocabulary: DataFrame, max_tokens: int) -> pa.Table:
    """Collect the most frequent tokens of up to 32 bytes.

    The count threshold is the lowest power of two that selects at most `max_tokens` tokens.
    """
    short_tokens = vocabulary.where(octet_length("token") <= 32).withColumn(
        "level", floor(log2("count"))
    )
    level_sizes = sorted(short_tokens.groupBy("level").count().collect(), reverse=True)
    running_totals = np.cumsum([size for _, size in level_sizes])
    levels = [
        level
        for (level, _), total in zip(level_sizes, running_totals, strict=True)
        if total <= max_tokens
    ]
    return (
        short_tokens.where(col("level").isin(levels))
        .drop("level")
        .toArrow()
        .combine_chunks()
    )


def _summarise_tokens(
    tokens: TokenizedTexts, frequent_vocab: pa.Table
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the `SUMMARY_SCHEMA` fields for each text: sums over its frequent tokens and a list of its rare ones."""
    token_ids = (
        pc.index_in(frequent_vocab["token"], tokens.vocabulary).fill_null(-1).to_numpy()
    )
    counts = np.zeros(len(tokens.vocabulary), np.int64)
    counts[token_ids[token_ids >= 0]] = frequent_vocab["count"].to_numpy()[
        token_ids >= 0
    ]
    scored_ids = np.delete(tokens.ids, tokens.bounds[:-1])
    scored = TokenizedTexts(
        tokens.vocabulary, scored_ids, tokens.bounds - np.arange(len(tokens.bounds))
    )
    is_known = (counts > 0)[scored.ids]
    rare_keys, rare_counts = np.unique(
        scored.owners()[~is_known] << 32 | scored.ids[~is_known], return_counts=True
    )
    rare_bounds = np.searchsorted(
        rare_keys >> 32, np.arange(len(scored.bounds))
    ).astype(np.int32)
    rare_tokens = batches.to_struct_array(
        token=scored.vocabulary.take(rare_keys & 0xFFFFFFFF), times=rare_counts
    )
    return {
        "n_tokens": np.diff(scored.bounds),
        "known": batches.segment_sums(is_known, scored.bounds),
        "log_counts": batches.segment_sums(
            np.log10(counts + 1)[scored.ids], scored.bounds
        ),
        "rare": pa.ListArray.from_arrays(rare_bounds, rare_tokens),
    }


def _stage_summaries(
    docs: DataFrame, summarise: Callable[[pa.Array], pa.StructArray], extra_field: str
) -> DataFrame:
    """Stage each row's summary with a generated `row` id, which is a stable join key once written."""
    summary = batches.make_text_udf(summarise, f"{SUMMARY_SCHEMA}, {extra_field}")(
        "text"
    ).alias("summary")
    summaries = docs.select("doc_id", summary).select("doc_id", "summary.*")
    return stage(
        summaries.withColumn("row", monotonically_increasing_id()), "text_summaries"
    )


def _score_with_broadcast(
    docs: DataFrame,
    model: LanguageModel,
    frequent_vocab: pa.Table,
    shards: dict[int, bytes],
) -> DataFrame:
    order, denominator = model.order, model.outcomes
    merged_filter = bloom.LogFrequencyFilter.from_shards(shards, model.n_shards)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(tuple(merged_filter))

    def summarise(texts: pa.Array) -> pa.StructArray:
        tokens = _tokenize(texts)
        ngram_filter = bloom.LogFrequencyFilter(*broadcast_filter.value)
        word_keys = _hash_vocabulary(tokens)
        keys = _hash_ngrams(word_keys[tokens.ids], order)
        # Frequent words need the most probes, so look up each distinct word only once.
        levels = np.stack(
            [
                ngram_filter.levels(word_keys)[tokens.ids],
                *map(ngram_filter.levels, keys[1:]),
            ]
        )
        scores = _compute_log_probabilities(levels, tokens.bounds, denominator)
        return batches.to_struct_array(
            **_summarise_tokens(tokens, frequent_vocab), score=scores
        )

    try:
        return _stage_summaries(docs, summarise, "score double")
    finally:
        broadcast_filter.destroy()


def _stage_summaries_with_blocks(
    docs: DataFrame, frequent_vocab: pa.Table
) -> DataFrame:
    """Stage the summaries, storing the tokens of each slice of texts in the `block` column of its first row."""

    def summarise(texts: pa.Array) -> pa.StructArray:
        tokens = _tokenize(texts)
        block = {
            "word_keys": _hash_vocabulary(tokens).tobytes(),
            "ids": tokens.ids.astype(np.int32).tobytes(),
            "bounds": tokens.bounds.tobytes(),
        }
        return batches.to_struct_array(
            **_summarise_tokens(tokens, frequent_vocab),
            block=pa.array([block] + [None] * (len(texts) - 1)),
        )

    return _stage_summaries(
        docs, summarise, "block struct<word_keys: binary, ids: binary, bounds: binary>"
    )


def _hash_block_ngrams(block: pa.StructScalar, order: int) -> np.ndarray:
    word_keys = np.frombuffer(block["word_keys"].as_py(), np.uint64)
    return _hash_ngrams(word_keys[np.frombuffer(block["ids"].as_py(), np.int32)], order)


def _score_with_shuffle(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the `score` of each `row` from the blocks produced by `_stage_summaries_with_blocks`.

    Each block sends one request per shard with its sorted, deduplicated keys and gets back one byte per key. This
    avoids shuffling positions with the keys, and a frequent n-gram is looked up only once per block.
    """
    order = model.order
    denominator = model.outcomes
    n_shards = model.n_shards

    def build_probes(
        block_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in block_batches:
            for row, block in zip(batch["row"], batch["block"], strict=True):
                keys = np.sort(_hash_block_ngrams(block, order), axis=None)
                keys = keys[batches.run_start_mask(keys)]
                shard_ids, bounds = _group_keys_by_shard(keys, n_shards)
                requests = [
                    keys[start:end].tobytes() for start, end in pairwise(bounds)
                ]
                yield pa.record_batch(
                    {
                        "row": pa.repeat(row, len(shard_ids)),
                        "shard": shard_ids,
                        "keys": requests,
                    }
                )

    def probe_shard(payload: bytes, requests: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(requests["keys"].to_pylist()), np.uint64)
        bounds = batches.sizes_to_bounds(
            pc.binary_length(requests["keys"]).to_numpy() // KEY_BYTES
        )
        levels = (
            bloom.LogFrequencyFilter.from_shards({0: payload}, 1).levels(keys).tobytes()
        )
        responses = pa.array(
            [levels[start:end] for start, end in pairwise(bounds)], pa.binary()
        )
        return requests.select(["row", "shard"]).append_column("levels", responses)

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = block_table["block"][0]
        levels = np.frombuffer(
            b"".join(responses.sort_by("shard")["levels"].to_pylist()), np.int8
        )
        ranks = np.unique(_hash_block_ngrams(block, order), return_inverse=True)[
            1
        ].reshape(order, -1)
        scores = _compute_log_probabilities(
            levels[ranks], np.frombuffer(block["bounds"].as_py(), np.int64), denominator
        )
        return pa.table(
            {
                "row": block_table["row"][0].as_py() + np.arange(len(scores)),
                "score": scores,
            }
        )

    blocks = rows.select("row", "block").where(col("block").isNotNull())
    probes = blocks.mapInArrow(build_probes, "row long, shard long, keys binary")
    n_keys = length("keys") / KEY_BYTES
    with releasing_shuffle_files(rows.sparkSession), temporary_staging(
        rows.sparkSession, "levels"
    ) as stage_temp:
        schema = "row long, shard long, levels binary"
        responses = stage_temp(
            probe_shards_by_shuffle(
                probes, model.shards, probe_shard, schema, PROBES_PER_CALL, n_keys
            )
        )
        scores = (
            blocks.groupBy("row")
            .cogroup(responses.groupBy("row"))
            .applyInArrow(score_block, "row long, score double")
        )
        return stage(scores, "scores")


def _with_base_score(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_known` and `base_score` to the summaries by joining their rare tokens with the vocabulary."""
    rare_by_row = lookup(
        rows.select("row", inline("rare")), {"token": model.vocabulary}
    ).groupBy("row")
    log_counts = col("times") * log10(col("count") + 1)
    rare_totals = rare_by_row.agg(
        F.sum("times").alias("rare_known"), F.sum(log_counts).alias("rare_log_counts")
    )
    joined = (
        rows.drop("rare")
        .join(rare_totals, "row", "left")
        .fillna(0, ["rare_known", "rare_log_counts"])
    )
    base_score = (
        col("log_counts")
        + col("rare_log_counts")
        - col("n_tokens") * math.log10(model.outcomes)
    )
    return joined.withColumns(
        {"n_known": col("known") + col("rare_known"), "base_score": base_score}
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_bytes: int = 256 << 20,
    frequent_tokens: int = 300_000,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, the add-one `base_score` and the model's `score` for each row.

    Both scores are log10 probabilities. A null or empty text is scored as the end token alone, duplicate rows get
    identical scores, and a model trained on an empty corpus scores zero.

    The filter is broadcast if it fits in `broadcast_bytes`; otherwise the probes are shuffled to its shards. Exact
    counts for up to `frequent_tokens` common tokens are shipped in the task closure, and the rest are joined.
    Neither setting affects the result.
    """
    frequent_vocab = _get_frequent_tokens(model.vocabulary, frequent_tokens)
    shards = collect_shards_if_small(model.shards, broadcast_bytes)
    if shards is None:
        summaries = _stage_summaries_with_blocks(docs, frequent_vocab)
        scored = _with_base_score(summaries, model).join(
            _score_with_shuffle(summaries, model), "row"
        )
    else:
        scored = _with_base_score(
            _score_with_broadcast(docs, model, frequent_vocab, shards), model
        )
    return scored.select("doc_id", "n_tokens", "n_known", "base_score", "score")
