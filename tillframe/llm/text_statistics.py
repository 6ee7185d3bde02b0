"""Character-, word- and line-level text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillframe.llm import batches
from tillframe.llm.batches import TokenizedTexts

REPEAT_WINDOW = 8
# Distinct words are counted per segment of this many words, because the type-token ratio falls with text length.
DIVERSITY_SEGMENT_WORDS = 200
SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_fresh_words",
    "n_stutters",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_punctuation",
)

OTHER, SPACE, SYMBOL, EXCLAMATION, DIGIT, CAPITAL, OTHER_LETTER = CLASSES = range(7)


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with one row per character class and one column per text."""
    code_points, bounds = batches.to_code_points(texts.to_pylist())
    characters = batches.all_unicode_characters()[: max(code_points.max(), 127) + 1]
    class_lookup = np.full(len(characters), OTHER, np.uint8)
    class_lookup[np.strings.isalpha(characters)] = OTHER_LETTER
    class_lookup[np.strings.isupper(characters)] = CAPITAL
    class_lookup[np.strings.isdigit(characters)] = DIGIT
    for class_chars, character_class in (
        (" \t\n\v\f\r", SPACE),
        (SYMBOLS, SYMBOL),
        ("!?", EXCLAMATION),
    ):
        class_lookup[list(class_chars.encode())] = character_class
    classes_by_text = np.split(class_lookup.take(code_points), bounds[1:-1])
    return np.stack(
        [np.bincount(classes, minlength=len(CLASSES)) for classes in classes_by_text],
        axis=1,
    )


def _count_distinct_per_text(
    row_ids: np.ndarray, token_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(row_ids << 32 | token_ids)
    return np.bincount(pairs[batches.run_start_mask(pairs)] >> 32, minlength=n_texts)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    lines = batches.dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    row_ids = lines.owners()[has_word]
    return np.bincount(row_ids, minlength=len(texts)), _count_distinct_per_text(
        row_ids, lines.ids[has_word], len(texts)
    )


def _count_distinct_segment_words(
    words: TokenizedTexts, row_ids: np.ndarray
) -> np.ndarray:
    segment_bounds = batches.sizes_to_bounds(
        -(-np.diff(words.bounds) // DIVERSITY_SEGMENT_WORDS)
    )
    segment_ids = (
        segment_bounds[row_ids]
        + (np.arange(len(row_ids)) - words.bounds[row_ids]) // DIVERSITY_SEGMENT_WORDS
    )
    return batches.segment_sums(
        _count_distinct_per_text(segment_ids, words.ids, segment_bounds[-1]),
        segment_bounds,
    )


def _repeated_window_mask(words: TokenizedTexts, row_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
    row_word_hashes = batches.mix_hashes(
        (row_ids << 32 | words.ids).view(np.uint64) + 1
    )
    hashes = batches.hash_windows(row_word_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(hashes)
    is_dup = ~batches.run_start_mask(hashes[order])
    window_ends = np.zeros(len(row_ids), bool)
    window_ends[starts[order[is_dup | np.roll(is_dup, -1)]] + REPEAT_WINDOW - 1] = True
    return batches.reduce_sliding_windows(window_ends, REPEAT_WINDOW, np.logical_or)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = batches.split_words(texts)
    row_ids = words.owners()
    char_counts = _count_char_classes(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    return batches.to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=char_counts.sum(axis=0) - char_counts[SPACE],
        n_symbols=char_counts[SYMBOL],
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=batches.segment_sums(
            _repeated_window_mask(words, row_ids), words.bounds
        ),
        n_lines=n_lines,
        n_fresh_words=_count_distinct_segment_words(words, row_ids),
        n_stutters=batches.segment_sums(
            ~batches.run_start_mask(row_ids << 32 | words.ids), words.bounds
        ),
        n_letters=char_counts[CAPITAL] + char_counts[OTHER_LETTER],
        n_capitals=char_counts[CAPITAL],
        n_digits=char_counts[DIGIT],
        n_exclamations=char_counts[EXCLAMATION],
        n_punctuation=char_counts[OTHER],
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the `STATISTICS` for a whole text. All fields are zero for a null or empty text.

    - `word_chars`: code points in words.
    - `n_lines`: non-blank lines.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in eight-word windows that occur more than once, including the first occurrence.
    - `n_stutters`: words equal to the previous word.
    - `n_punctuation`: characters other than whitespace, letters, digits, `SYMBOLS`, and exclamation or question marks.
    - `n_fresh_words`: distinct words per 200-word segment, summed over all segments.
    """
    return batches.make_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )(text)
