"""Batch tokenization that encodes each distinct word only once per batch when the tokenizer allows it."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillframe.llm.batches import sizes_to_bounds

# Maximum number of distinct words concatenated into one string, and of strings passed to one tokenizer call.
WORDS_PER_STRING = 64
STRINGS_PER_BATCH = 256

# Lookup table of the bytes that never start a whitespace character in UTF-8.
IS_NON_SPACE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE, in which no token crosses the boundary before a word's leading space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_starts(
    strings: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings, their offsets, and a mask of the spaces that precede a word."""
    _, offsets_buffer, data_buffer = strings.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[spaces] = IS_NON_SPACE_LEAD_BYTE[data[spaces + 1]]
    is_word_start[bounds - 1] = False
    return data, bounds, is_word_start


def _build_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


class BatchEncoder:
    """Encodes texts using a `tokenizers` tokenizer file, which is loaded once and serialized with the tasks.

    No special tokens are added, and there is no padding or truncation. Special-token strings in the input are encoded
    as ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = None
        if _is_plain_byte_level_bpe(self._tokenizer):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_plainly(self, texts: pa.Array) -> pa.LargeListArray:
        # This setting is lost when the tokenizer is serialized for a task.
        self._tokenizer.encode_special_tokens = True
        sizes, ids = [], [np.empty(0, np.uint32)]
        for start in range(0, len(texts), STRINGS_PER_BATCH):
            batch = texts[start : start + STRINGS_PER_BATCH].to_pylist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            sizes += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        return pa.LargeListArray.from_arrays(
            sizes_to_bounds(sizes), np.concatenate(ids)
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode concatenated runs of words, then split the token ids by word using the tokens' byte lengths."""
        data, bounds, is_word_start = _find_word_starts(words)
        is_run_start = ~is_word_start[bounds] | (
            np.arange(len(bounds)) % WORDS_PER_STRING == 0
        )
        ids = self._encode_plainly(
            _build_string_array(data, bounds[is_run_start])
        ).values
        token_bounds = sizes_to_bounds(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(np.searchsorted(token_bounds, bounds), ids)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the uint32 token ids of each text. `texts` must not contain nulls."""
        if self._token_bytes is None:
            return self._encode_plainly(texts)
        data, bounds, is_word_start = _find_word_starts(texts.cast(pa.large_string()))
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = _build_string_array(data, word_bounds).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            tokens.offsets.take(np.searchsorted(word_bounds, bounds)), tokens.values
        )
