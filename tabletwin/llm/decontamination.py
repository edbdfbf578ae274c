"""Detect benchmark contamination in documents with a prefix-filtered set join.

A benchmark window is a set of shingles at known positions, and a document must contain all of them.
With shingles ordered by corpus frequency, the required prefix of a window is therefore its rarest
shingle (Chaudhuri et al., 2006; Xiao et al., 2008). That shingle is the only join key. Candidates
are pruned by length and position, then verified by comparing the exact words.

The corpus is scanned once, using only built-in Spark functions. The shuffle is limited to a word
count per document and the few words around each shingle that may occur in the benchmark. Windows
are deduplicated across items before matching, and documents that match the same windows share one
list of item IDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.values import make_unique_name
from tabletwin.llm.text import plain_words, row_key
from tabletwin.operators.joins import lookup, spread_join
from tabletwin.sources.folders import checkpoint, checkpoint_and_count

WINDOW_WORDS = 13
SHINGLE_WORDS = 5

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are hits.
WORDS_PER_HIT = 20

# The Bloom filter has at most 2**22 blocks of 64 bits, regardless of benchmark size.
_FILTER_BLOCK_BITS = 22


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and a `contaminated` flag per row.

    `benchmark` has `item_id` and `text` columns. A window is `window_words` consecutive normalised
    words of an item, or the whole item if it is shorter. A hit is a document word covered by a
    matching window.

    Null or empty text has no words in either input. Duplicate items count once, and items with a
    null ID produce hits but are omitted from `item_ids`. Null document IDs and duplicate rows are
    processed like any other row. Other columns are ignored. An empty benchmark produces no hits,
    and an empty corpus produces an empty result.
    """
    windows = _extract_windows(benchmark, window_words)
    word_counts, hits = _find_hits(docs, windows, window_words, words_per_hit)
    hits = checkpoint(hits)
    overlap = spread_join(word_counts, hits, ["row"], "left")
    return lookup(
        overlap, _resolve_item_ids(hits, windows), ["item_sets"], "left"
    ).select(
        "row.doc_id",
        F.col("n_words").cast("bigint"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that `compute_benchmark_overlap` flags as contaminated, keeping all columns."""
    join_key = make_unique_name("_row", docs.columns)
    _, hits = _find_hits(
        docs, _extract_windows(benchmark, window_words), window_words, words_per_hit
    )
    contaminated = hits.filter("contaminated").select(F.col("row").alias(join_key))
    return lookup(
        docs.withColumn(join_key, row_key()), contaminated, [join_key], "left_anti"
    ).drop(join_key)


def _find_hits(
    docs: DataFrame, windows: DataFrame, window_words: int, words_per_hit: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows, and hit statistics for the rows that match a window."""
    unique_windows, n_windows = checkpoint_and_count(_deduplicate_windows(windows))
    shingles = checkpoint(_window_shingles(unique_windows))
    scanned = checkpoint(_scan(docs, shingles, window_words))
    occurrences = scanned.filter(F.col("context").isNotNull())

    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    words = F.slice(
        F.split("context", " "), start - F.col("context_start") + 1, F.col("length")
    )
    candidates = (
        lookup(occurrences, _select_rarest_shingles(shingles, occurrences), ["shingle"])
        .filter(in_bounds)
        .select(
            "row",
            "n_words",
            start.alias("start"),
            "length",
            _join_words(words).alias("window"),
        )
    )
    verified = lookup(candidates, unique_windows, ["window"], n_facts=n_windows)
    hits = verified.groupBy("row", "n_words").agg(
        _count_covered_positions(F.collect_set(F.struct("start", "length"))).alias(
            "n_hit"
        ),
        F.sort_array(F.collect_set("item_set")).alias("item_sets"),
    )
    is_contaminated = F.col("n_hit").cast("bigint") * words_per_hit >= F.col("n_words")
    word_counts = scanned.filter("is_first").select("row", "n_words")
    return word_counts, hits.withColumn("contaminated", is_contaminated).drop("n_words")


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (`item_id`, `window`) pairs in the benchmark."""
    if window_words < 1:
        raise ValueError(f"window_words must be positive, not {window_words}")
    items = benchmark.select("item_id", plain_words().alias("words")).filter(
        F.size("words") > 0
    )
    starts = items.withColumn(
        "start", _explode_positions(F.size("words") - window_words + 1)
    )
    window = _join_words(F.slice("words", F.col("start") + 1, window_words))
    return starts.select("item_id", window.alias("window")).distinct()


def _deduplicate_windows(windows: DataFrame) -> DataFrame:
    """Return one row per window with `item_set`, a compact key for the items that contain it."""
    set_key = F.struct(
        F.min("item_id").alias("first"), F.bit_xor(F.xxhash64("item_id")).alias("hash")
    )
    return windows.groupBy("window").agg(set_key.alias("item_set"))


def _resolve_item_ids(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Map each distinct `item_sets` value to its sorted `item_ids`."""
    representatives = (
        _deduplicate_windows(windows)
        .groupBy("item_set")
        .agg(F.min("window").alias("window"))
    )
    set_members = lookup(windows, representatives, ["window"]).drop("window")
    exploded_sets = (
        hits.select("item_sets")
        .distinct()
        .withColumn("item_set", F.explode("item_sets"))
    )
    grouped_items = lookup(exploded_sets, set_members, ["item_set"]).groupBy(
        "item_sets"
    )
    return grouped_items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def _window_shingles(unique_windows: DataFrame) -> DataFrame:
    """Explode each window into hashed shingles with offsets. A short window yields one shingle."""
    tokenised = unique_windows.select("window").withColumn(
        "words", F.split("window", " ")
    )
    length = F.size("words")
    with_sizes = tokenised.withColumns(
        {"length": length, "width": F.least(length, F.lit(SHINGLE_WORDS))}
    )
    with_offsets = with_sizes.withColumn(
        "offset", _explode_positions(length - F.col("width") + 1)
    )
    return with_offsets.withColumn("shingle", _hash_shingle(F.col("offset"))).drop(
        "words"
    )


def _scan(docs: DataFrame, shingles: DataFrame, window_words: int) -> DataFrame:
    """Return each row's first position and every position whose shingle passes the Bloom filter.

    Only the latter have a `context`: the words of every window that could cover the shingle.
    """
    widths = sorted(
        row.width for row in shingles.select("width").distinct().collect()
    ) or [1]
    block = F.shiftrightunsigned("shingle", 64 - _FILTER_BLOCK_BITS).alias("block")
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, int(shingle >> {n} & 63))" for n in (0, 6, 12))
    )
    bloom_filter = shingles.groupBy(block).agg(F.bit_or(bit_mask).alias("set_bits"))

    # Inlining a struct makes Spark compute both fields once per document, not once per position.
    key_and_words = F.inline(
        F.array(F.struct(row_key().alias("row"), plain_words().alias("words")))
    )
    position = F.col("position")
    width = F.col("width")
    probed = (
        docs.select(key_and_words)
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("position", _explode_positions(F.size("words") - width + 1))
        .withColumn("shingle", _hash_shingle(position))
        .withColumn("block", block)
        .join(F.broadcast(bloom_filter), "block", "left")
    )
    is_first = (position == 0) & (width == widths[0])
    may_match = F.col("set_bits").bitwiseAND(bit_mask) == bit_mask
    margin = F.when(width == SHINGLE_WORDS, window_words - SHINGLE_WORDS).otherwise(0)
    context_start = F.greatest(position - margin, F.lit(0))
    context = _join_words(F.slice("words", context_start + 1, width + 2 * margin))
    return probed.filter(is_first | may_match).select(
        "row",
        F.size("words").alias("n_words"),
        is_first.alias("is_first"),
        "position",
        "shingle",
        context_start.alias("context_start"),
        F.when(may_match, context).alias("context"),
    )


def _select_rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the rarest shingle of each window, with its offset and the window length.

    Rows are deduplicated on these three columns, so each occurrence joins to only a few candidates.
    """
    frequencies = occurrences.groupBy("shingle").count()
    with_counts = shingles.join(frequencies, "shingle", "left")
    rarest = F.min(
        F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")
    )
    prefixes = with_counts.groupBy("window", "length").agg(rarest.alias("rarest"))
    matched_prefixes = prefixes.filter("rarest.count > 0")
    return matched_prefixes.select(
        "rarest.shingle", "rarest.offset", "length"
    ).distinct()


def _explode_positions(count: Column) -> Column:
    """Generate one row per position from 0 to `count` - 1, always including position 0."""
    return F.explode(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))))


def _hash_shingle(start: Column) -> Column:
    """Hash `width` consecutive elements of the `words` column, beginning at `start`."""
    words = (
        F.when(F.col("width") > n, F.get("words", start + n))
        for n in range(SHINGLE_WORDS)
    )
    return F.xxhash64("width", *words)


def _join_words(words: Column) -> Column:
    return F.concat_ws(" ", words)


def _count_covered_positions(ranges: Column) -> Column:
    """Count the positions in the union of (start, length) ranges."""

    def make_state(n_covered: Column, end: Column) -> Column:
        return F.struct(n_covered.alias("n_covered"), end.alias("end"))

    def merge_range(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        return make_state(
            acc["n_covered"] + end - F.greatest(acc["end"], span["start"]), end
        )

    return F.aggregate(
        F.sort_array(ranges), make_state(F.lit(0), F.lit(0)), merge_range
    )["n_covered"]
