"""An inverted index from trigrams to documents, built and queried with built-in Spark functions only.

A posting list is stored as rows of `trigram`, `block` and `members`: a bitmap of the 64 ids in that block. This
distributes a frequent trigram across all blocks, and lists are intersected block by block with bitwise operations.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from tillframe.llm.rows import doc_id_or_max
from tillframe.llm.trigram_query import TrigramQuery
from tillframe.sources.scratch import stage

# Size estimate for a broadcast row of bitmaps: the maximum per-row overhead, and the size of each bitmap.
ROW_BYTES, BITMAP_BYTES = 96, 8


def block_and_bit(docs: DataFrame) -> tuple[Column, Column]:
    """Return each row's `block` and its `bit` mask in that block's bitmaps. Rows with the same id share a bit."""
    doc_id = doc_id_or_max(docs)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    return shiftright(doc_id, 6).alias("block"), bit.alias("bit")


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build postings from the lower-cased texts, for all ASCII trigrams (a reusable index) or only for `trigrams`."""
    # Slicing bytes takes constant time, whereas slicing characters scans from the start of the text.
    texts = docs.select(
        *block_and_bit(docs), lower(docs["text"]).cast("binary").alias("bytes")
    )
    last_position = length("bytes") - 2
    positions = texts.withColumn(
        "position", explode(when(last_position > 0, sequence(lit(1), last_position)))
    )
    occurrences = positions.withColumn(
        "trigram", substring("bytes", col("position"), 3).cast("string")
    )
    if trigrams is not None:
        occurrences = occurrences.where(col("trigram").isin(sorted(trigrams)))
    postings = occurrences.groupBy("trigram", "block").agg(
        bit_or("bit").alias("members")
    )
    return (
        postings.where(F.hex("trigram").rlike("^([0-7].){3}$"))
        if trigrams is None
        else postings
    )


def _evaluate_query(query: TrigramQuery | str, postings: Column) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at(postings, lit(query)), lit(0))
    bitmaps = [_evaluate_query(part, postings) for part in query.parts]
    if query.every:
        return reduce(lambda a, b: a.bitwiseAND(b), bitmaps, lit(-1).cast("long"))
    return reduce(lambda a, b: a.bitwiseOR(b), bitmaps)


def find_candidates(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return `candidates` for each `block` with a match: one bitmap per query, of the ids whose trigrams satisfy it."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    entries = collect_list(struct("trigram", "members"))
    query_postings = index.where(col("trigram").isin(query_trigrams))
    blocks = query_postings.groupBy("block").agg(
        map_from_entries(entries).alias("postings")
    )
    bitmaps = array(
        *[_evaluate_query(query, col("postings")) for query in queries]
    ).cast("array<long>")
    return blocks.select("block", bitmaps.alias("candidates")).where(
        exists("candidates", lambda bitmap: bitmap != 0)
    )


def attach_candidates(
    df: DataFrame, candidates: DataFrame, n_queries: int, broadcast_bytes: int
) -> DataFrame:
    """Add `candidates` to each row: a superset of those of its `block`, or null if there are none. `df` is not shuffled.

    Blocks are hashed into as many buckets as fit in `broadcast_bytes`, and the bitmaps in each bucket are ORed. This
    causes no false negatives, and verifying a false positive is cheaper than shuffling the texts to join their bitmaps.
    """
    n_buckets = max(1, broadcast_bytes // (ROW_BYTES + BITMAP_BYTES * n_queries))
    bucket = pmod(xxhash64("block"), lit(n_buckets))
    merged_bitmaps = array(
        *[bit_or(col("candidates")[i]) for i in range(n_queries)]
    ).cast("array<long>")
    buckets = stage(
        candidates.groupBy(bucket.alias("cell")).agg(
            merged_bitmaps.alias("candidates")
        ),
        "candidate_cells",
    )
    return (
        df.withColumn("cell", bucket)
        .join(broadcast(buckets), "cell", "left")
        .drop("cell")
    )
