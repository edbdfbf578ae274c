"""Format conversation pairs for preference training, using only built-in Spark functions.

The common prefix of the chosen and rejected conversations is rendered once, as the prompt. The
remaining turns of each form its completion, with a loss mask marking the spans to train on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletwin.llm.arrays import let, cumulative_sums
from tabletwin.operators.joins import lookup
from tabletwin.sources.folders import checkpoint, checkpoint_and_count

TURNS_PER_CHUNK = 512

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render each turn. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return F.concat(self._head(turn), self._body(turn), F.lit(self.separator))

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the span of each `trained_role` turn's text and end delimiter in `render` output."""

        def turn_length(turn: Column) -> Column:
            return (
                F.length(self._head(turn))
                + F.length(self._body(turn))
                + len(self.separator)
            )

        def loss_span(turn: Column, end_offset: Column) -> Column:
            end = end_offset - len(self.separator)
            body_span = F.struct(
                (end - F.length(self._body(turn))).alias("start"), end.alias("end")
            )
            return F.when(turn["role"] == self.trained_role, body_span)

        spans = F.zip_with(
            turns, cumulative_sums(F.transform(turns, turn_length)), loss_span
        )
        return F.filter(spans, F.isnotnull)

    def _head(self, turn: Column) -> Column:
        return F.concat(
            F.lit(self.turn_start), self._escaped(turn["role"]), F.lit(self.role_end)
        )

    def _body(self, turn: Column) -> Column:
        return F.concat(self._escaped(turn["text"]), F.lit(self.turn_end))

    def _escaped(self, text: Column) -> Column:
        """Insert a space after the first character of each turn delimiter to prevent injection."""
        for delimiter in filter(None, (self.turn_start, self.turn_end)):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return text


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Apply `format_paired_turns` to two separate tables of conv_id, turn, role and text."""

    def tag_side(turns: DataFrame, is_chosen: bool) -> DataFrame:
        return turns.select(
            "conv_id", "turn", "role", "text", F.lit(is_chosen).alias("is_chosen")
        )

    paired_turns = tag_side(chosen, True).union(tag_side(rejected, False))
    return format_paired_turns(paired_turns, template, turns_per_piece)


def format_paired_turns(
    paired_turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Build one training example per `conv_id` from conv_id, turn, role, text and is_chosen rows.

    Co-located sides are partially aggregated before the shuffle, so their common turns compress
    to one copy. A turn with a null `is_chosen` belongs to both sides.

    The result has conv_id, piece, the `prompt`, `chosen` and `rejected` texts, a loss mask for each
    completion (code point spans, end exclusive), the number of turns in each text, `n_pieces` and
    `is_trainable` (both completions have a turn of the trained role). Turns are compared by role
    and text. Once the sides diverge, all later turns belong to the completions, even if they match.

    Turn numbers are only used for ordering. To bound memory use, a conversation with more than
    `turns_per_piece` turns on either side is split into `n_pieces` chunks, one per row, whose texts
    concatenate in `piece` order. They form one example, and `is_trainable` applies to all of it.

    Duplicate rows are removed. Null turn numbers sort first. Ties are ordered by role and text,
    after being bucketed by hash if they overflow a chunk. A null role becomes "unknown" and a null
    text becomes empty. Rows with a null `conv_id` form one conversation. Identical sides or a
    missing side produce a non-trainable row. Other columns are ignored, and empty input returns an
    empty result.
    """
    turns = _prepare_turns(paired_turns)
    n_rows = F.greatest(F.count_if(_is_side(True)), F.count_if(_is_side(False)))
    pair_sizes = turns.groupBy("pair").agg(n_rows.alias("n_rows"))
    long_pairs, n_long_pairs = checkpoint_and_count(
        pair_sizes.filter(F.col("n_rows") > turns_per_piece)
    )
    if not n_long_pairs:
        return _render_examples(_split_single_chunk_pairs(turns, template), template)
    short_pair_turns = lookup(turns, long_pairs, ["pair"], "left_anti", n_long_pairs)
    long_pair_turns = lookup(turns, long_pairs, ["pair"], "left_semi", n_long_pairs)
    examples = _split_single_chunk_pairs(short_pair_turns, template).unionByName(
        _split_multi_chunk_pairs(long_pair_turns, template, turns_per_piece)
    )
    return _render_examples(examples, template)


def _render_examples(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    return examples.select(
        "pair.conv_id",
        "piece",
        *(template.render(F.col(name)).alias(name) for name in ("prompt", *_SIDES)),
        *(template.mask(F.col(side)).alias(f"{side}_mask") for side in _SIDES),
        *(F.size(name).alias(f"n_{name}_turns") for name in ("prompt", *_SIDES)),
        "n_pieces",
        "is_trainable",
    )


def _split_single_chunk_pairs(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Split pairs that fit in one chunk into a prompt and completions."""
    chunks = _collect_chunk_messages(turns.withColumn("piece", F.lit(0).cast("bigint")))
    is_trainable = F.least(*(_has_answer(side, template) for side in _SIDES))
    return _split_prompt_and_completions(chunks, is_past_fork=F.lit(False)).withColumns(
        {"n_pieces": F.lit(1).cast("bigint"), "is_trainable": is_trainable}
    )


def _split_multi_chunk_pairs(
    turns: DataFrame, template: ChatTemplate, turns_per_piece: int
) -> DataFrame:
    """Split each chunk of longer pairs into a prompt and completions, and add pair-level columns."""
    chunks = checkpoint(_collect_chunk_messages(_assign_chunks(turns, turns_per_piece)))
    first_diffs = (
        chunks.filter("chosen != rejected")
        .groupBy("pair")
        .agg(F.min("piece").alias("fork"))
    )
    examples = _split_prompt_and_completions(
        lookup(chunks, first_diffs, ["pair"], "left"), F.col("piece") > F.col("fork")
    )
    is_trainable = F.least(*(F.bool_or(_has_answer(side, template)) for side in _SIDES))
    pair_stats = examples.groupBy("pair").agg(
        F.count("*").alias("n_pieces"), is_trainable.alias("is_trainable")
    )
    return lookup(examples, pair_stats, ["pair"])


def _split_prompt_and_completions(chunks: DataFrame, is_past_fork: Column) -> DataFrame:
    n_shared = F.when(is_past_fork, 0).otherwise(
        _common_prefix_length(F.col("chosen"), F.col("rejected"))
    )
    return chunks.withColumn("n_shared", n_shared).select(
        "pair",
        "piece",
        F.slice("chosen", 1, F.col("n_shared")).alias("prompt"),
        *(
            F.slice(side, F.col("n_shared") + 1, F.size(side)).alias(side)
            for side in _SIDES
        ),
    )


def _has_answer(side: str, template: ChatTemplate) -> Column:
    return F.array_contains(F.col(side)["role"], template.trained_role)


def _is_side(is_chosen: bool) -> Column:
    return ~F.col("is_chosen").eqNullSafe(not is_chosen)


def _prepare_turns(paired_turns: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    message = F.struct(role, F.coalesce("text", F.lit("")).alias("text")).alias(
        "message"
    )
    return paired_turns.select(
        F.struct("conv_id").alias("pair"),
        "is_chosen",
        F.struct("turn", message).alias("numbered"),
    )


def _assign_chunks(turns: DataFrame, turns_per_piece: int) -> DataFrame:
    """Deduplicate each side's turns and assign a chunk index (`piece`) by position in that side.

    Positions are computed per block, so no task sorts an entire conversation.
    """
    sides = F.array_compact(
        F.array(*(F.when(_is_side(side), side) for side in (True, False)))
    )
    distinct_turns = checkpoint(
        turns.withColumn("is_chosen", F.explode(sides)).distinct()
    )
    block_turns = _assign_blocks(distinct_turns, turns_per_piece)
    keys = ["pair", "is_chosen", "block"]
    offset = F.sum("count").over(Window.partitionBy(keys[:2]).orderBy("block")) - F.col(
        "count"
    )
    block_offsets = (
        block_turns.groupBy(keys).count().select(*keys, offset.alias("before"))
    )
    position = (
        F.col("before")
        + F.row_number().over(Window.partitionBy(keys).orderBy("numbered"))
        - 1
    )
    indexed_turns = lookup(block_turns, block_offsets, keys).withColumn(
        "place", position
    )
    return indexed_turns.withColumn("piece", F.expr(f"place div {turns_per_piece}"))


def _assign_blocks(turns: DataFrame, block_size: int) -> DataFrame:
    """Add a `block` key that increases with the turn number.

    If ties overflow a block, each turn number in that pair is hashed into as many blocks as needed.
    """
    numbered_turns = turns.withColumn("number", F.struct("numbered.turn"))
    default_block = F.expr(f"number.turn div {block_size}")
    n_buckets = F.ceil(F.count("*") / (2 * block_size)).alias("n_needed")
    oversized_blocks = (
        numbered_turns.groupBy("pair", default_block)
        .agg(n_buckets)
        .filter("n_needed > 1")
    )
    skewed_turns = lookup(
        numbered_turns, oversized_blocks.select("pair"), ["pair"], "left_semi"
    )
    bucket_counts = skewed_turns.groupBy("pair", "number").agg(n_buckets)
    start = F.when(F.isnull("n_needed"), default_block).otherwise(F.col("number.turn"))
    bucket = F.pmod(F.xxhash64("numbered.message"), "n_needed")
    block = F.struct(start.alias("start"), bucket.alias("share"))
    return lookup(numbered_turns, bucket_counts, ["pair", "number"], "left").withColumn(
        "block", block
    )


def _collect_chunk_messages(turns: DataFrame) -> DataFrame:
    """Collect the ordered chosen and rejected messages of each chunk in a single shuffle."""

    def collect_messages(is_chosen: bool) -> Column:
        side_turn = F.when(_is_side(is_chosen), F.col("numbered"))
        return F.sort_array(F.collect_set(side_turn))["message"]

    return turns.groupBy("pair", "piece").agg(
        collect_messages(True).alias("chosen"),
        collect_messages(False).alias("rejected"),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays that contain no nulls."""
    first_difference = F.array_position(
        F.zip_with(left, right, F.equal_null), False
    ).cast("int")
    return let(
        first_difference, lambda pos: F.when(pos > 0, pos - 1).otherwise(F.size(left))
    )
