"""Check pieces against the reference tokenizer, and best-fit placements against a linear scan of all open bins."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_docs_df, make_edge_case_docs, read_docs
from tillframe.llm import queries
from tillframe.llm.packing import (
    BestFitBins,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tillframe.llm.tokenizing import BatchEncoder

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1f",
    "a",
    "the",
    "É",
    "'s",
    "'",
    "7",
    "!",
    "😀",
    "あ",
]


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def make_reference_encoder(filename=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_split_into_pieces(docs, capacity):
    encode = make_reference_encoder()
    for doc_id, text in docs:
        token_ids, start = [*encode(text), 2], 0
        for piece_index, stop in enumerate(
            range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity)
        ):
            yield doc_id, piece_index, start, stop - start, struct.pack(
                f"<{stop - start}I", *token_ids[start:stop]
            )
            start = stop


def get_contiguous_sequence_lengths(rows):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return BatchEncoder(get_tokenizer_path(request.param)), make_reference_encoder(
        request.param
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    batch_encoder, reference_encode = encoders
    assert batch_encoder.encode(pa.array(["sliced off", *texts])[1:]).to_pylist() == [
        reference_encode(text) for text in texts
    ]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 16)), st.integers(16, 19))
def test_best_fit_selects_fullest_bin_that_fits(lengths, capacity):
    bins = BestFitBins(capacity)
    bin_loads = defaultdict(int)
    for length in lengths:
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = bins.place(length)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


def test_packs_sample_with_minimal_padding(spark, sample_dir):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_split_into_pieces(read_docs(sample_dir), 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = get_contiguous_sequence_lengths(rows)
    assert max(lengths) <= 1024
    assert len(lengths) <= 1.01 * sum(lengths) / 1024


def test_multi_shard_packing_preserves_token_ids_of_edge_case_rows(spark):
    docs = [*make_edge_case_docs(), (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)]
    pieces_df = split_into_pieces(
        create_docs_df(spark, docs, clashing=True), get_tokenizer_path(), 64, 2
    )
    packed_df = pack_pieces(pieces_df, 64, shard_pieces=100)
    rows = packed_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(
        reference_split_into_pieces(docs, 64)
    )
    assert max(get_contiguous_sequence_lengths(rows)) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        == row.ids
        for row in rows
    )
