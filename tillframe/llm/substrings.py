"""Exact substring deduplication using suffix automata over shards of reference text.

Passages that occur earlier in the corpus are removed. Matching every document against automata of the whole corpus
would be quadratic, so hashing narrows down the candidates first:

1. Each window has an *anchor* (minimizer), the minimum hash of the shorter windows it contains. A window with a unique
   anchor cannot be a duplicate. The text of all other windows is extracted as *passages* of bounded length.
2. A passage that contains an earlier occurrence of another passage's window hash is *reference* text. The reference
   text is sharded, and one automaton is built per shard.
3. Each passage is matched against the automata of the shards it was linked to. Only these matches, which compare words
   rather than hashes, determine what is removed.
"""

import json
import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tillframe.llm import batches
from tillframe.llm.batches import TokenizedTexts
from tillframe.llm.rows import row_key
from tillframe.llm.shards import probe_shards_by_shuffle
from tillframe.llm.suffix_automaton import SuffixAutomaton
from tillframe.sources.scratch import releasing_shuffle_files, stage, temporary_staging

# Maximum number of windows that start in one passage.
WINDOWS_PER_PASSAGE = 512
# Number of adjacent passages assigned to the same shard, so that a duplicated document usually needs one automaton.
COLOCATED_PASSAGES = 32
# Approximate maximum number of passages matched against an automaton in one call.
PASSAGES_PER_BATCH = 4096

LOCATION_COLUMNS = ["doc", "text_hash", "start"]
SPAN_SCHEMA = "doc long, text_hash long, start long, end long"


def _compute_anchors(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window start positions, their anchors, and the hash of the shorter window at every position."""
    anchor_words = math.ceil(window * 0.4)
    hashes = batches.mix_hashes(
        batches.hash_windows(words.hashes(), anchor_words)
    ).view(np.int64)
    starts = np.flatnonzero(words.starts_window(window))
    return (
        starts,
        batches.reduce_sliding_windows(hashes, window - anchor_words + 1, np.minimum)[
            starts
        ],
        hashes,
    )


def _emit_anchor_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Emit one row per run of windows with the same anchor. Duplicates within the batch are flagged and salted."""
    words = batches.split_words(batch["text"])
    starts, anchors, hashes = _compute_anchors(words, window)
    # A run also ends when its anchor slides out of the window and an equal hash replaces it, as in periodic text.
    is_run_start = (
        batches.run_start_mask(anchors)
        | (np.diff(starts, prepend=-2) > 1)
        | (hashes[starts - 1] == anchors)
    )
    order = np.argsort(anchors[is_run_start])
    anchors = anchors[is_run_start][order]
    doc_ids = batch["doc"].to_numpy()[words.owners()[starts[is_run_start][order]]]
    is_dup = ~batches.run_start_mask(anchors)
    salt = np.where(is_dup, doc_ids, 0)
    return pa.record_batch(
        {
            "anchor": anchors,
            "salt": salt,
            "doc": doc_ids,
            "repeated": is_dup | np.roll(is_dup, -1),
        }
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract the text of the windows whose anchor is among their document's duplicated `anchors`."""
    words = batches.split_words(batch["text"])
    starts, anchors, _ = _compute_anchors(words, window)
    starts = starts[
        pc.is_in(anchors, batch["anchors"].flatten()).to_numpy(zero_copy_only=False)
    ]
    row_ids = words.owners()[starts]
    word_offsets = starts - words.bounds[row_ids]
    is_first = (np.diff(starts, prepend=-2) > 1) | (
        word_offsets % WINDOWS_PER_PASSAGE == 0
    )
    passage_starts = starts[is_first]
    sizes = np.diff(np.flatnonzero(is_first), append=len(starts)) + window - 1
    bounds = batches.sizes_to_bounds(sizes)
    positions = np.arange(bounds[-1]) + np.repeat(passage_starts - bounds[:-1], sizes)
    texts = pc.binary_join(
        pa.LargeListArray.from_arrays(
            bounds, words.vocabulary.take(words.ids[positions])
        ),
        " ",
    )
    passages = batch.select(["doc", "text_hash"]).take(row_ids[is_first])
    return passages.append_column(
        "start", pa.array(word_offsets[is_first])
    ).append_column("text", texts)


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the location, `text` and `passage` id (stable only once materialized) of each possible duplicate."""
    schema = "anchor long, salt long, doc long, repeated boolean"
    anchors = batches.map_text_batches(
        texts.select("doc", "text"), partial(_emit_anchor_runs, window=window), schema
    )
    # Salting avoids skew by limiting a frequent anchor to one row per batch in any window partition.
    anchor_counts = anchors.withColumn(
        "seen", count("*").over(Window.partitionBy("anchor", "salt"))
    )
    duplicates = anchor_counts.where(col("repeated") | (col("seen") > 1))
    candidates = texts.join(
        duplicates.groupBy("doc").agg(collect_list("anchor").alias("anchors")), "doc"
    )
    schema = "doc long, text_hash long, start long, text string"
    passages = batches.map_text_batches(
        candidates, partial(_extract_passages, window=window), schema
    )
    return passages.withColumn("passage", monotonically_increasing_id())


def _emit_window_hashes(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Emit the batch's first occurrence of each window hash, plus rows linking later occurrences to their `source`."""
    batch = batch.sort_by([(column, "ascending") for column in LOCATION_COLUMNS])
    words = batches.split_words(batch["text"])
    starts = np.flatnonzero(words.starts_window(window))
    row_ids = words.owners()[starts]
    hashes = batches.hash_windows(words.hashes(), window)[starts]
    hashes, first_idx, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    is_dup = first_idx[inverse] != np.arange(len(starts))
    dup_rows, sources = np.divmod(
        np.unique(row_ids[is_dup] * len(batch) + row_ids[first_idx[inverse[is_dup]]]),
        len(batch),
    )
    rows = batch.select([*LOCATION_COLUMNS, "passage"]).take(
        np.concatenate([row_ids[first_idx], dup_rows])
    )
    passage_ids = batch["passage"].to_numpy()
    hashes = np.concatenate(
        [hashes, batches.mix_hashes(passage_ids[dup_rows].view(np.uint64))]
    ).view(np.int64)
    sources = pa.concat_arrays(
        [pa.nulls(len(first_idx), pa.int64()), pa.array(passage_ids[sources])]
    )
    return rows.append_column("hash", pa.array(hashes)).append_column("source", sources)


def _link_source_passages(passages: DataFrame, window: int) -> DataFrame:
    """Return (`passage`, `source`) pairs such that each duplicate window occurs earlier in one of the sources."""
    schema = (
        "doc long, text_hash long, start long, passage long, hash long, source long"
    )
    windows = batches.map_text_batches(
        passages, partial(_emit_window_hashes, window=window), schema
    )
    window_spec = (
        Window.partitionBy("hash")
        .orderBy(*LOCATION_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    earliest = first("passage").over(window_spec)
    source = coalesce("source", nullif("earliest", "passage")).alias("source")
    return (
        windows.withColumn("earliest", earliest)
        .select("passage", source)
        .dropna()
        .distinct()
    )


def _build_automaton(payload: bytes) -> SuffixAutomaton:
    return SuffixAutomaton.build(
        (tuple(row["place"]), row["text"].encode().split())
        for row in json.loads(payload)
    )


def _match_passages(
    automaton: SuffixAutomaton, passages: pa.Table, window: int
) -> pa.Table:
    rows = zip(
        *(passages[column].to_pylist() for column in [*LOCATION_COLUMNS, "text"]),
        strict=True,
    )
    spans = [
        (doc, text_hash, offset + start, offset + end)
        for doc, text_hash, offset, text in rows
        for start, end in automaton.earlier_spans(
            (doc, text_hash, offset), text.encode().split(), window
        )
    ]
    return pa.table(
        list(np.array(spans, np.int64).reshape(-1, 4).T), [*LOCATION_COLUMNS, "end"]
    )


def _match_by_broadcast(probes: DataFrame, shards: DataFrame, window: int) -> DataFrame:
    def build_automata(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [_build_automaton(payload.as_py()).to_bytes() for payload in payloads],
            pa.binary(),
        )

    automata = shards.select(
        "shard", arrow_udf(build_automata, "binary")("payload")
    ).collect()
    broadcast_automata = probes.sparkSession.sparkContext.broadcast(dict(automata))

    def match_partition(
        sorted_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sorted_batches:
            shard_ids = batch["shard"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(batches.run_start_mask(shard_ids)), len(shard_ids)]
            ):
                automaton = SuffixAutomaton.from_bytes(
                    broadcast_automata.value[shard_ids[start]]
                )
                yield from _match_passages(
                    automaton, pa.table(batch[start:end]), window
                ).to_batches()

    return probes.sortWithinPartitions("shard").mapInArrow(match_partition, SPAN_SCHEMA)


def _match_by_shuffle(probes: DataFrame, shards: DataFrame, window: int) -> DataFrame:
    """Shuffle shards as text and build each automaton in the task that uses it, as it is over ten times larger."""

    def match_shard(payload: bytes, passages: pa.Table) -> pa.Table:
        return _match_passages(_build_automaton(payload), passages, window)

    return probe_shards_by_shuffle(
        probes, shards, match_shard, SPAN_SCHEMA, PASSAGES_PER_BATCH
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Return the word `spans` to remove from each text that contains duplicates. Spans may overlap."""
    with releasing_shuffle_files(texts.sparkSession), temporary_staging(
        texts.sparkSession, "substrings"
    ) as stage_temp:
        passages = stage_temp(_find_candidate_passages(texts, window))
        links = stage_temp(_link_source_passages(passages, window))
        reference = stage_temp(
            passages.join(
                links.select(col("source").alias("passage")), "passage", "left_semi"
            )
        )
        reference_bytes = reference.agg(F.sum(octet_length("text"))).first()[0] or 1
        n_shards = math.ceil(reference_bytes / shard_bytes)

        def get_shard_id(passage_col: str) -> Column:
            block_id = expr(f"{passage_col} div {COLOCATED_PASSAGES}")
            return pmod(xxhash64(block_id), lit(n_shards)).alias("shard")

        payload = to_json(
            collect_list(struct(array(*LOCATION_COLUMNS).alias("place"), "text"))
        ).cast("binary")
        sharded_reference = reference.withColumn("shard", get_shard_id("passage"))
        passage_shards = links.select("passage", get_shard_id("source")).distinct()
        if reference_bytes <= broadcast_bytes:
            shards = (
                sharded_reference.repartition(n_shards, "shard")
                .groupBy("shard")
                .agg(payload.alias("payload"))
            )
            spans = _match_by_broadcast(
                passages.join(passage_shards, "passage"), shards, window
            )
        else:
            shards = sharded_reference.groupBy("shard").agg(payload.alias("payload"))
            spans = _match_by_shuffle(
                stage_temp(passages.join(passage_shards, "passage")), shards, window
            )
        spans_by_text = spans.groupBy("doc", "text_hash").agg(
            collect_set(array("start", "end")).alias("spans")
        )
        return stage(spans_by_text, "repeated_spans")


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[int, int, list[list[int]], bytes]:
    if not spans:
        return len(text.split()), 0, [], text
    words = re.findall(rb"\S+\s*", text)
    removed_mask = np.zeros(len(words), bool)
    for start, end in spans:
        removed_mask[start:end] = True
    merged_spans = (
        np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    remaining_words = [
        word
        for word, is_removed in zip(words, removed_mask.tolist(), strict=True)
        if not is_removed
    ]
    return (
        len(words),
        len(words) - len(remaining_words),
        merged_spans,
        b"".join(remaining_words).rstrip(),
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    long = pa.int64()
    fields = {
        "n_words": long,
        "n_removed": long,
        "removed": pa.list_(pa.list_(long)),
        "text": pa.string(),
    }
    results = map(
        _remove_spans,
        (text.as_py() or b"" for text in texts.cast(pa.binary())),
        spans.to_pylist(),
    )
    return pa.array(results, pa.struct(fields), size=len(texts))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    shard_bytes: int = 512 << 10,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove passages that occur earlier in the corpus.

    Each output row has `doc_id`, `n_words`, `n_removed`, the maximal [start, end) word spans `removed`, and the
    remaining `text`.

    A word and its trailing whitespace are removed if it is part of a sequence of `window` words that also starts
    earlier, either in a document with a smaller id or in the same text. Windows are evaluated on the original input.
    Null texts are treated as empty and null ids sort last. Identical rows count as one document but each gets a result;
    different texts with the same id are ordered by hash.

    Each automaton indexes about `shard_bytes` of text, and its size is linear in that. The automata are broadcast if
    they index at most `broadcast_bytes` in total; otherwise each shard is shuffled only to the tasks that need it.
    Neither setting changes the result. A hash collision never causes a word to be removed. It can cause a duplicate
    window to be missed, with probability 2**-64 per other candidate window.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed = docs.select("doc_id", row_key(docs).alias("key"), "text").select(
        "doc_id", "key.*", "text"
    )
    spans = _find_repeated_spans(
        keyed.drop("doc_id"), window, shard_bytes, broadcast_bytes
    )
    remove_udf = arrow_udf(
        _remove_spans_batch,
        "n_words long, n_removed long, removed array<array<long>>, text string",
    )
    joined = keyed.join(spans, ["doc", "text_hash"], "left")
    return joined.select("doc_id", remove_udf("text", "spans").alias("cut")).select(
        "doc_id", "cut.*"
    )
