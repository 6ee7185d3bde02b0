"""Pack documents into training sequences without splitting those that fit in one (Ding et al., ICML 2024)."""

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode_outer,
    shiftleft,
    struct,
    xxhash64,
)

from tillframe.llm.batches import make_text_udf
from tillframe.llm.tokenizing import BatchEncoder
from tillframe.sources.scratch import stage

TOKEN_ID_BYTES = 4
# Larger slices encode more efficiently because a higher share of their words are duplicates.
ENCODING_SLICE_BYTES = 16 << 20


class BestFitBins:
    """Best-fit bin packer. Open bins are indexed by free space, and a segment tree finds the tightest fit."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._first_leaf = 1 << capacity.bit_length()
        # Each node stores the maximum free space of any open bin in its range.
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._first_leaf + free_space
        tree[node] = free_space if self._bins_by_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin. Return the bin ID and the item's offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if self._most_room[1] >= length:
            free_space = self._least_room(length)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        else:
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > length:
            self._bins_by_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self.capacity - free_space


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Only documents longer than `capacity` are split, and every
    piece but the first is full. `start` is the piece's token offset in the document, and `ids` holds little-endian
    uint32 token IDs. A null or empty text yields one piece with only the EOS token. Duplicate rows yield duplicate
    pieces.
    """
    encoder = BatchEncoder(tokenizer_path)
    eos_bytes = eos_token_id.to_bytes(TOKEN_ID_BYTES, "little")
    piece_bytes = capacity * TOKEN_ID_BYTES
    piece_type = pa.struct(
        [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )

    def split_ids(ids: bytes) -> list[tuple[int, int, bytes]]:
        spans = [
            (max(stop - piece_bytes, 0), stop)
            for stop in range(len(ids), 0, -piece_bytes)
        ][::-1]
        return [
            (start // TOKEN_ID_BYTES, (stop - start) // TOKEN_ID_BYTES, ids[start:stop])
            for start, stop in spans
        ]

    def encode(texts: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = (
            ids.values.to_numpy().astype("<u4").tobytes() + eos_bytes
            for ids in encoder.encode(texts)
        )
        return pa.array(map(split_ids, encoded), pa.list_(piece_type), size=len(texts))

    encode_udf = make_text_udf(
        encode,
        "array<struct<start: long, length: long, ids: binary>>",
        ENCODING_SLICE_BYTES,
    )
    exploded_df = docs.select(
        "doc_id", posexplode_outer(encode_udf("text")).alias("piece", "content")
    )
    return exploded_df.select("doc_id", "piece", "content.*")


def pack_pieces(
    pieces_df: DataFrame, capacity: int, shard_pieces: int = 65_536
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, overwriting existing columns of those names.

    Requires `doc_id`, `piece` and a `length` between 1 and `capacity`. Pieces are hash-partitioned into shards of about
    `shard_pieces` rows, so each shard has the length distribution of the corpus. Each shard is packed with best-fit
    decreasing, breaking ties by `doc_id` and `piece`. Tasks stream their rows and keep only one shard's open bins in
    memory.
    """
    pieces_df = stage(pieces_df.drop("sequence_id", "offset"), "pieces")
    n_shards = max(1, math.ceil(pieces_df.count() / shard_pieces))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, current_base_id = None, None
        for batch in batches:
            base_ids = batch["sequence_id"].to_numpy()
            placements = []
            for base_id, length in zip(
                base_ids.tolist(), batch["length"].to_pylist(), strict=True
            ):
                if base_id != current_base_id:
                    bins = BestFitBins(capacity)
                    current_base_id = base_id
                placements.append(bins.place(length))
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            packed_batch = batch.drop_columns("sequence_id").append_column(
                "sequence_id", pa.array(base_ids + bin_ids)
            )
            yield packed_batch.append_column("offset", pa.array(offsets))

    # Each shard is keyed by the first sequence ID in its reserved range.
    sharded_df = pieces_df.withColumn(
        "sequence_id", shiftleft(pmod(xxhash64("doc_id", "piece"), lit(n_shards)), 32)
    )
    sorted_df = sharded_df.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "piece"
    )
    return sorted_df.mapInArrow(
        pack_partition, sharded_df.withColumn("offset", col("sequence_id")).schema
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with the pieces' `doc_ids` and `offsets` for building an attention mask."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
