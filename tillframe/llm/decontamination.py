"""Detect benchmark contamination in documents, including copies with substituted numbers, names or units.

Texts are tokenized into words and numbers, ignoring case, punctuation and whitespace. A text's *template* replaces
each number, name and unit with a typed placeholder (slot). Numbers or capitalized words separated by a single space or
hyphen share one slot, so "Mary Ann" can match "Ben" and "twenty-five" can match "7". Sliding windows (n-grams) of both
template tokens and verbatim words are hashed and joined to those of the benchmark items. Only built-in Spark functions
are used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    sort_array,
    stack,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillframe.llm.rows import row_key
from tillframe.llm.screening import BloomFilter, anti_join_keys
from tillframe.operators.joins import lookup
from tillframe.sources.scratch import Materializer, stage, temporary_staging

TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}"
# Group 1 captures a space or hyphen only if it is the sole separator between a token and the previous one.
JOINED_TOKEN_PATTERN = rf"(\G[ -])?(?:{TOKEN_PATTERN})"
NUMBER, NAME, UNIT = SLOTS = "<number>", "<name>", "<unit>"

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million""".split()
# Units of length, mass, volume, time and currency, split by whether they have a regular plural.
PLURALIZABLE_UNITS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram kilogram
ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon second minute hour day week month year
cent dollar euro rupee peso""".split()
OTHER_UNITS = "mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph kph yen".split()
UNITS = [
    *PLURALIZABLE_UNITS,
    *(f"{unit}s" for unit in PLURALIZABLE_UNITS),
    *OTHER_UNITS,
]

# Template spans with fewer fixed (non-slot) words, and items with fewer tokens, would cause too many false positives.
MIN_FIXED_WORDS = 4
MIN_ITEM_TOKENS = 5


def _to_placeholder(written: Column, word: Column) -> Column:
    return (
        when((word < ":") | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .when((written != word) & written.rlike(r"^\p{Lu}\p{Ll}"), NAME)
        .otherwise(word)
    )


def _token_start(joint: Column, position: Column) -> Column:
    """Return the word's position, or null if it continues the preceding name or number."""
    kind = get("kinds", position)
    is_continuation = (
        (kind == get("kinds", position - 1)) & kind.isin(NUMBER, NAME) & (joint != "")
    )
    return when(is_continuation, None).otherwise(position)


def _canonicalize(df: DataFrame, id_col: Column) -> DataFrame:
    """Tokenize each text into `id`, lowercase `words`, `kinds` (slot or word) and `edges` (template token offsets)."""
    tokenized_df = df.select(
        id_col.alias("id"),
        regexp_extract_all(df["text"], lit(TOKEN_PATTERN), 0).alias("written"),
        regexp_extract_all(df["text"], lit(JOINED_TOKEN_PATTERN), 1).alias("joints"),
    )
    lowercased_df = tokenized_df.withColumn(
        "words", transform("written", lambda token: lower(token))
    )
    tagged_df = lowercased_df.withColumn(
        "kinds", zip_with("written", "words", _to_placeholder)
    )
    token_offsets = array_append(
        array_compact(transform("joints", _token_start)), F.size("words")
    )
    return tagged_df.select("id", "words", "kinds", token_offsets.alias("edges"))


def _hash_windows(canonical_df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Hash sliding windows, emitting one `verbatim` row and one template row for each `start` and `size`.

    Each row has the window's `hash`, its words (`covered`), its token offsets (`cuts`), and the number of verbatim or
    template tokens in the text (`n_tokens`).
    """
    start = col("start")
    size = col("size")
    verbatim = col("verbatim")

    def window_columns(length: int, is_verbatim: bool) -> list[Column]:
        hashes = [
            get("word_hashes" if is_verbatim else "template_hashes", start + i)
            for i in range(length)
        ]
        return [
            lit(length),
            lit(is_verbatim),
            xxhash64(lit(length), lit(is_verbatim), *hashes),
        ]

    hashed_df = canonical_df.withColumns(
        {
            "word_hashes": transform("words", lambda word: xxhash64(word)),
            "template_hashes": transform(
                "edges", lambda offset: xxhash64(get("kinds", offset))
            ),
        }
    )
    last_start = F.size("words") - min(sizes)
    exploded_df = hashed_df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    stack_args = [
        c
        for length in sizes
        for is_verbatim in (True, False)
        for c in window_columns(length, is_verbatim)
    ]
    stacked = stack(lit(2 * len(sizes)), *stack_args).alias("size", "verbatim", "hash")
    n_tokens = when(verbatim, F.size("words")).otherwise(F.size("edges") - 1)
    first, end = (
        when(verbatim, index).otherwise(get("edges", index))
        for index in (start, start + size)
    )
    offsets = when(verbatim, sequence(start, start + size)).otherwise(
        F.slice("edges", start + 1, size + 1)
    )
    windows_df = exploded_df.select(*canonical_df.columns, "start", stacked).where(
        start + size <= n_tokens
    )
    return windows_df.withColumns(
        {
            "n_tokens": n_tokens,
            "covered": F.slice("words", first + 1, end - first),
            "cuts": offsets,
        }
    )


def _map_window_tokens(func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func` to the start (inclusive) and end (exclusive) word offsets of each token in a window."""
    n_tokens = F.size("cuts") - 1
    return zip_with(F.slice("cuts", 1, n_tokens), F.slice("cuts", 2, n_tokens), func)


def _get_token_text(first: Column, end: Column) -> Column:
    return array_join(F.slice("covered", first - col("cuts")[0] + 1, end - first), " ")


def _build_benchmark_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Build the benchmark windows to match against. An item shorter than `window` forms a single window.

    Template windows without slots are dropped because the verbatim window finds the same matches. Those with too few
    fixed words are not `distinctive`, and are kept as possible parts of a longer match.
    """
    item_key = struct(
        benchmark_df["item_id"], xxhash64(benchmark_df["text"]).alias("text_hash")
    )
    windows_df = _hash_windows(
        _canonicalize(benchmark_df, item_key), range(MIN_ITEM_TOKENS, window + 1)
    )
    kinds = _map_window_tokens(lambda first, _: get("kinds", first))
    item_windows_df = windows_df.where(
        col("size") == least("n_tokens", lit(window))
    ).select(
        "hash",
        "verbatim",
        col("id").alias("item"),
        F.size("words").alias("item_tokens"),
        (F.size("edges") - 1).alias("template_tokens"),
        col("start").alias("item_start"),
        _map_window_tokens(lambda first, _: first).alias("position"),
        _map_window_tokens(_get_token_text).alias("item_word"),
        when(col("verbatim"), col("covered")).otherwise(kinds).alias("token"),
    )
    n_fixed = F.size(F.filter("token", lambda token: ~token.isin(*SLOTS)))
    filtered_df = item_windows_df.where(col("verbatim") | (n_fixed < F.size("token")))
    return filtered_df.withColumn("distinctive", n_fixed >= MIN_FIXED_WORDS).drop(
        "verbatim"
    )


def _align_tokens(
    docs_df: DataFrame, items_df: DataFrame, broadcast_bytes: int, keep: Materializer
) -> DataFrame:
    """Collect `pairs` of item tokens and their aligned document words, per document, item and offset (`shift`)."""
    # Size estimate: each window stores its words twice, and the rest of the row takes under 64 bytes per token.
    window_bytes = 2 * octet_length(array_join("item_word", " ")) + 64 * F.size("token")
    sizes, total_bytes, n_windows = items_df.agg(
        collect_set(F.size("token")), F.sum(window_bytes), count("*")
    ).first()
    windows_df = _hash_windows(
        _canonicalize(docs_df, row_key(docs_df)), sizes or [MIN_ITEM_TOKENS]
    )
    projected_df = windows_df.select(
        "id", "start", "verbatim", "hash", "covered", "cuts"
    )
    if (total_bytes or 0) <= broadcast_bytes:
        matches_df = projected_df.join(broadcast(items_df), "hash")
    else:
        bloom_filter = BloomFilter(items_df, col("hash"), n_windows, broadcast_bytes)
        # The join key is not unique, as items can share a window. Like any inner join, `lookup` emits a row per match.
        matches_df = lookup(
            keep(bloom_filter.suspects(projected_df)), {"hash": items_df}
        )
    token_indices = sequence("item_start", col("item_start") + F.size("token") - 1)
    indexed_df = matches_df.withColumns(
        {"index": token_indices, "word": _map_window_tokens(_get_token_text)}
    )
    tokens_df = indexed_df.withColumn(
        "pair", explode(arrays_zip("index", "token", "item_word", "word", "position"))
    )
    pair = struct("pair.*", "verbatim", "distinctive")
    shift = (col("start") - col("item_start")).alias("shift")
    return tokens_df.groupBy("id", "item", "item_tokens", "template_tokens", shift).agg(
        collect_set(pair).alias("pairs")
    )


def _drop_spurious_runs(aligned_df: DataFrame, window: int) -> DataFrame:
    """Merge template windows into contiguous runs, and drop the `pairs` of runs too generic to identify the item."""

    def run_start(pair: Column, index: Column) -> Column:
        return when(
            get("ordered", index - 1)["index"] >= pair["index"] - 1, None
        ).otherwise(index)

    def identifies_item(run: Column) -> Column:
        def count_tokens(condition: Callable[[Column], Column]) -> Column:
            return F.size(array_distinct(F.filter(run, condition)["index"]))

        n_tokens = F.size(array_distinct(run["index"]))
        n_fixed = count_tokens(lambda pair: ~pair["token"].isin(*SLOTS))
        n_unchanged = count_tokens(lambda pair: pair["word"] == pair["item_word"])
        n_renamed = count_tokens(
            lambda pair: (pair["token"] == NAME)
            & ~pair["word"].endswith(pair["item_word"])
        )
        is_full_match = (n_tokens == col("template_tokens")) & (n_fixed > 0)
        # Short templates can match by chance: "Who wrote Hamlet in 1600?" and "Tolstoy wrote Resurrection in 1899".
        is_significant = (
            (n_tokens >= window) | (n_unchanged >= MIN_FIXED_WORDS) | (n_renamed == 0)
        )
        return (n_fixed >= MIN_FIXED_WORDS) | (is_full_match & is_significant)

    sorted_pairs_df = aligned_df.withColumn(
        "ordered", sort_array(F.filter("pairs", lambda pair: ~pair["verbatim"]))
    )
    run_offsets = array_append(
        array_compact(transform("ordered", run_start)), F.size("ordered")
    )
    runs = _map_window_tokens(
        lambda first, end: F.slice("ordered", first + 1, end - first)
    )
    pairs = concat(
        F.filter("pairs", lambda pair: pair["verbatim"]),
        flatten(F.filter(runs, identifies_item)),
    )
    return (
        sorted_pairs_df.withColumn("cuts", run_offsets)
        .withColumn("pairs", pairs)
        .select(*aligned_df.columns)
    )


def _slots_are_consistent(pairs: Column) -> Column:
    """Check that names map one-to-one and that each unit always maps to the same unit. Numbers are unconstrained.

    A name's replacements are compared by last word only, since a capitalized sentence-initial word may have been
    merged into one of them.
    """

    def has_unique_mapping(slot: str, source_field: str, target_field: str) -> Column:
        def count_distinct(*fields: str) -> Column:
            def comparison_key(pair: Column) -> Column:
                source, *targets = (
                    rtrim(pair[field], lit("s")) if slot == UNIT else pair[field]
                    for field in fields
                )
                return array(
                    source, *[substring_index(target, " ", -1) for target in targets]
                )

            return F.size(
                array_distinct(
                    transform(
                        F.filter(pairs, lambda pair: pair["token"] == slot),
                        comparison_key,
                    )
                )
            )

        return count_distinct(source_field, target_field) == count_distinct(
            source_field
        )

    return (
        has_unique_mapping(NAME, "item_word", "word")
        & has_unique_mapping(NAME, "word", "item_word")
        & has_unique_mapping(UNIT, "item_word", "word")
    )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.7,
    broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Return a row per document `key` and leaked `item_id`, with `matched_tokens`, `item_share` and `reparameterised`.

    An item has leaked if matching windows cover at least `min_tokens` of its tokens or, for a short item, at least
    `min_share` of them. Verbatim windows always count. Template windows at the same offset count as a group, provided
    their slot substitutions are consistent. Each must be part of a contiguous match of any length that either has at
    least four fixed words, or spans the item's full template and has at least one. In the latter case, if the template
    is shorter than `window`, the copy must also leave four tokens or all names unchanged.

    Null texts and items with fewer than five tokens never match, and duplicate items count once. The benchmark windows
    are broadcast if they fit in `broadcast_bytes`, so only matches are shuffled. Otherwise, a broadcast Bloom filter
    of that size prefilters the document windows for a salted shuffle join. Both strategies give the same result.
    """
    if window < MIN_ITEM_TOKENS:
        raise ValueError(f"a window needs at least {MIN_ITEM_TOKENS} tokens")
    with temporary_staging(docs_df.sparkSession, "benchmark_windows") as materialize:
        aligned_df = _align_tokens(
            docs_df,
            materialize(_build_benchmark_windows(benchmark_df, window)),
            broadcast_bytes,
            materialize,
        )
        # A run can extend a few slots past a partial copy. Those slots must not invalidate its distinctive windows.
        core_pairs = F.filter("pairs", lambda pair: pair["distinctive"])
        checked_df = _drop_spurious_runs(aligned_df, window).withColumns(
            {
                "consistent": _slots_are_consistent(col("pairs")),
                "core_consistent": _slots_are_consistent(core_pairs),
            }
        )
        tokens_df = checked_df.select(
            "id",
            "item",
            "item_tokens",
            "consistent",
            "core_consistent",
            inline("pairs"),
        )
        is_valid = (
            col("verbatim")
            | col("consistent")
            | (col("distinctive") & col("core_consistent"))
        )
        is_changed = col("word") != col("item_word")
        valid_df = tokens_df.where(is_valid & (~is_changed | col("token").isin(*SLOTS)))
        positions = sequence(
            "position", col("position") + regexp_count("item_word", lit(" "))
        )
        n_matched = F.size(collect_set("position"))
        n_unchanged = F.size(collect_set(when(~is_changed, col("position"))))
        matches_df = (
            valid_df.withColumn("position", explode(positions))
            .groupBy("id", "item", "item_tokens")
            .agg(
                n_matched.cast("long").alias("matched_tokens"),
                (n_matched > n_unchanged).alias("reparameterised"),
            )
        )
        share = col("matched_tokens") / col("item_tokens")
        leaks_df = matches_df.where(
            (col("matched_tokens") >= min_tokens) | (share >= min_share)
        ).select(
            col("id").alias("key"),
            "item.item_id",
            "matched_tokens",
            share.alias("item_share"),
            "reparameterised",
        )
        return stage(leaks_df, "leaks")


def flag_contamination(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the columns of the longest leak for each input row.

    `leaks_df` is the output of `find_leaks`. Ties are broken by the lowest `item_id`. Uncontaminated rows have zero
    counts and a null `item_id`, and duplicate rows get identical results.
    """
    ranked_leak = struct(
        (-col("matched_tokens")).alias("rank"), *leaks_df.drop("key").columns
    )
    doc_leaks_df = leaks_df.groupBy("key").agg(
        count("*").alias("n_items"), F.min(ranked_leak).alias("leak")
    )
    joined_df = docs_df.select("doc_id", row_key(docs_df).alias("key")).join(
        doc_leaks_df, "key", "left"
    )
    flagged_df = joined_df.select(
        "doc_id", col("leak").isNotNull().alias("contaminated"), "n_items", "leak.*"
    ).drop("rank")
    return flagged_df.fillna(
        {"n_items": 0, "matched_tokens": 0, "item_share": 0.0, "reparameterised": False}
    )


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop the documents that appear in `leaks_df`, preserving all input columns."""
    keyed_df = docs_df.select(row_key(docs_df).alias("key"), struct("*").alias("row"))
    return anti_join_keys(keyed_df, leaks_df).select("row.*")
