"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

If a source's target is 1.4 times its size, each document gets one copy, plus a second with
probability 0.4. Independent sampling would miss the target by many documents. Instead, expected
word count is randomly transferred between two undecided documents until one probability reaches
0 or 1, which preserves their inclusion probabilities and total expected word count. The remaining
document moves up a reduction tree, so no task processes an entire source.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletwin.functions.randomness import draw_uniform
from tabletwin.functions.values import double_array_literal, make_unique_name
from tabletwin.llm.text import count_spaced_words, row_key
from tabletwin.operators.joins import lookup, spread_join
from tabletwin.sources.folders import checkpoint, checkpoint_and_count

_OUTPUT_ROWS = 10_000


@dataclass(frozen=True)
class MixingConfig:
    """Target `share` times the input word count, with at most `max_repeats` copies per document.

    Each node of the reduction tree rounds about `fan_in` documents or residuals.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 42
    fan_in: int = 256

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_repeats < 1 or self.fan_in < 2:
            raise ValueError(
                f"Need share >= 0, max_repeats >= 1 and fan_in >= 2: {self}"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Return the sampling plan for each row: doc_id, source, size, source_size, target and copies.

    `weights` has `source` and `weight` columns; sources without a positive weight get no copies.
    Sizes are whitespace-delimited word counts. Targets are proportional to the weights but capped
    at `max_repeats` times the source size, and the excess is redistributed to the other sources by
    weight. Each source is within half a document of its target, and the result does not depend on
    the partitioning.

    A null source is treated as its own source. Null or empty texts have size 0 and are never
    sampled. Duplicate rows (same id, text and source) all count towards the size and are rounded
    together as one document. Other columns are ignored, and empty input returns an empty result.
    """
    doc_sizes = _compute_document_sizes(docs, config.seed)
    targets, copies = _allocate_copies(doc_sizes, weights, config)
    plan = lookup(
        spread_join(doc_sizes, copies, ["group", "unit"], "left"), targets, ["group"]
    )
    n_copies = F.when(F.col("size") > 0, F.coalesce("copies", F.lit(0))).otherwise(0)
    return plan.select(
        "doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        n_copies.alias("copies"),
    )


def mix_corpus(
    docs: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Replicate each row according to `plan_mix`, numbering the copies from 1 in `copy_no`.

    All columns are preserved, except that an existing `copy_no` is overwritten.
    """
    _, copies = _allocate_copies(
        _compute_document_sizes(docs, config.seed), weights, config
    )
    key_col, copies_col = (
        make_unique_name(name, docs.columns) for name in ("_unit", "_copies")
    )
    keyed_docs = docs.withColumn(
        key_col, F.struct(_source_join_key(), _sampling_unit_key(config.seed))
    )
    counts = copies.select(
        F.struct("group", "unit").alias(key_col), F.col("copies").alias(copies_col)
    )
    copy_no = F.explode(F.sequence(F.lit(1), copies_col))
    return (
        spread_join(keyed_docs, counts, [key_col])
        .withColumn("copy_no", copy_no)
        .drop(key_col, copies_col)
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources sorted by code point, nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    # The low 33 bits of these ids are the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    indexed = checkpoint(
        sorted_sources.withColumns({"part": F.spark_partition_id(), "place": row_index})
    )
    counts = dict(indexed.groupBy("part").count().collect())
    offsets = accumulate(
        (counts.get(partition, 0) for partition in range(max(counts, default=0))),
        initial=0,
    )
    rank = F.get(double_array_literal(offsets), "part") + F.col("place")
    weight = F.get(double_array_literal(cycle), (rank % len(cycle)).cast("int"))
    return indexed.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("group")


def _sampling_unit_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), row_key()).alias("unit")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = count_spaced_words().alias("size")
    return checkpoint(
        docs.select("doc_id", _source_join_key(), _sampling_unit_key(seed), size)
    )


def _allocate_copies(
    doc_sizes: DataFrame, weights: DataFrame, config: MixingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the target size of each source and the copy count of each sampled unit."""
    source_totals = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / config.fan_in).alias("n_leaves"),
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources, n_sources = checkpoint_and_count(
        source_totals.join(source_weights, "group", "left").withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "tree": F.monotonically_increasing_id(),
            }
        )
    )
    n_words, n_leaves = sources.agg(F.sum("source_size"), F.max("n_leaves")).first()
    target = _capped_target(sources, config.share * (n_words or 0), config.max_repeats)
    targets = sources.withColumn("target", target)

    unit_sizes = (
        doc_sizes.filter("size > 0")
        .groupBy("group", "unit")
        .agg(F.sum("size").alias("mass"))
    )
    rate = F.least(
        F.try_divide("target", "source_size"), F.lit(float(config.max_repeats))
    )
    leaves = lookup(unit_sizes, targets, ["group"], n_facts=n_sources).withColumns(
        {"node": F.pmod("unit", "n_leaves"), "whole": F.floor(rate), "chance": rate % 1}
    )
    units = checkpoint(leaves.select("group", "whole", *_SamplingUnit._fields))
    extra_copies = _sample_extra_copies(units, n_leaves or 1, config.fan_in).withColumn(
        "extra", F.lit(1)
    )
    n_copies = (
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies")
    )
    copies = units.join(extra_copies, ["tree", "unit"], "left").select(
        "group", "unit", n_copies
    )
    return targets.select("group", "source_size", "target"), copies.filter("copies > 0")


def _capped_target(sources: DataFrame, n_words: float, max_repeats: int) -> Column:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        n_capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (n_words - n_capped_words) / uncapped_weight <= level:
            return F.least(weight * level, cap)
        level = (n_words - n_capped_words) / uncapped_weight


class _SamplingUnit(NamedTuple):
    """A document in its source's reduction tree, with its word count and extra-copy probability."""

    tree: int
    node: int
    unit: int
    mass: int
    chance: float


def _sample_extra_copies(units: DataFrame, n_leaves: int, fan_in: int) -> DataFrame:
    """Select the units that get an extra copy, rounding each root's residual to the nearest integer.

    Long documents are paired first, so the final residual tends to be a short document.
    """
    undecided = units.select(*_SamplingUnit._fields).filter("chance > 0")
    node_keys = ("tree", "node")
    selected: list[DataFrame] = []
    while True:
        level = len(selected)
        nodes = undecided.repartition(*node_keys).sortWithinPartitions(
            *node_keys, F.desc("mass"), "unit"
        )
        rounded = checkpoint(
            nodes.mapInArrow(partial(_round_nodes, level=level), nodes.schema)
        )
        if fan_in**level >= n_leaves:
            selected_at_roots = rounded.filter("chance >= 0.5")
            return reduce(DataFrame.union, selected, selected_at_roots).select(
                "tree", "unit"
            )
        selected.append(rounded.filter("chance >= 1"))
        undecided = rounded.filter("chance < 1").withColumn(
            "node", F.expr(f"node div {fan_in}")
        )


def _round_nodes(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Round all but one unit per node to probability 0 or 1, and drop those rounded to 0."""

    def iter_units_with_draws() -> Iterator[tuple[_SamplingUnit, float]]:
        for batch in batches:
            units = map(_SamplingUnit, *batch.to_pydict().values())
            yield from zip(
                units, draw_uniform(batch["unit"].to_numpy(), f"pivot {level}")[:, 0]
            )

    def iter_rounded_units() -> Iterator[_SamplingUnit]:
        for _, members in groupby(
            iter_units_with_draws(), lambda member: (member[0].tree, member[0].node)
        ):
            residual, _ = next(members)
            for unit, draw in members:
                rounded, residual = _pivotal_step(residual, unit, draw)
                yield rounded
            yield residual

    for units in batched(
        (unit for unit in iter_rounded_units() if unit.chance > 0), _OUTPUT_ROWS
    ):
        yield pa.record_batch(dict(zip(_SamplingUnit._fields, zip(*units))))


def _pivotal_step(
    first: _SamplingUnit, second: _SamplingUnit, draw: float
) -> tuple[_SamplingUnit, _SamplingUnit]:
    """Transfer expected word count between two units without bias; return (rounded, residual)."""
    gain = min(first.mass * (1 - first.chance), second.mass * second.chance)
    loss = min(first.mass * first.chance, second.mass * (1 - second.chance))
    receiver, donor = (
        (first, second) if draw * (gain + loss) < loss else (second, first)
    )
    expected_words = first.mass * first.chance + second.mass * second.chance
    if expected_words >= receiver.mass:
        return receiver._replace(chance=1.0), donor._replace(
            chance=(expected_words - receiver.mass) / donor.mass
        )
    return donor._replace(chance=0.0), receiver._replace(
        chance=expected_words / receiver.mass
    )
