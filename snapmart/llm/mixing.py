"""Mix sources to target weights with Sainte-Lague apportionment, using only the DataFrame API.

A mix is a sequence of shards, each made of blocks with a fixed word count. Blocks (the "seats" in
apportionment terms) are allocated to the sources with the highest quotients
`target / (2 * seat - 1)`. A source's allocation never decreases as the total grows, so its quota in
a shard is the increase in its cumulative allocation. Every shard reflects the target proportions,
and rounding error does not accumulate.

Block selection is seeded. Each source's documents are shuffled and concatenated into a stream,
repeated for as many epochs as needed, and its nth seat maps to the nth block of that stream.

Only the per-source summary table is processed in a single task. Running totals over a source's
documents are computed in evenly sized slices, which avoids skew when one source dominates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    nullif,
    regexp_count,
    row_number,
    sequence,
    split,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from snapmart.llm.frames import (
    deduplicate_by_identity,
    identity_key,
    store,
    materialize_with_row_ids,
)
from snapmart.llm.text import NOT_SPACE, SPACE
from snapmart.operators.ranking import with_running_totals

_CONTENT_COLUMNS = ("source", "text")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. `row` is a unique input row id, and `origin` is its source key."""

    #: Per input row: `doc_id`, `source`, `size`, `source_size`, `target` and `taken` (word count).
    documents: DataFrame
    #: Per `shard` and `source`: the `quota` in blocks.
    quotas: DataFrame
    #: Per word span in a shard: `doc_id`, `epoch`, `shard`, `first_word` and `words`.
    pieces: DataFrame


def cycling_weights(*weights: float) -> Column:
    """Assign `weights` cyclically to sources sorted by code point, with nulls last."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name. Unlisted and null sources get `default`."""
    weight = lit(float(default))
    for name, value in weights.items():
        weight = when(col("source") == name, float(value)).otherwise(weight)
    return weight


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 16,
    shard_blocks: int = 2**20,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `docs` (`doc_id`, `source`, `text`).

    The budget is split across sources by `weight`. Each source is capped at `max_epochs` epochs,
    and any shortfall is redistributed to the others by weight. Targets are met to within about one
    block, so the last document sampled from a source may be truncated.

    Null is treated as a separate source. Null or blank text has size 0 and is never sampled. Rows
    are counted independently, including those with a null or duplicate `doc_id`. Quotient ties go
    to the source that sorts first. Empty input returns an empty mix.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "epochs, blocks and shards must be positive, and the share not negative"
        )
    # Non-null join key for the source. It sorts in the order used to assign weights.
    source_key = coalesce(concat(lit("+"), "source"), lit("-"))
    word_count = coalesce(regexp_count("text", lit(f"{NOT_SPACE}+")), lit(0)).cast(
        "long"
    )
    columns = [
        "doc_id",
        "source",
        source_key.alias("origin"),
        word_count.alias("size"),
        identity_key(*_CONTENT_COLUMNS),
    ]
    doc_sizes = materialize_with_row_ids(docs.select(*columns), "row")

    sources = store(_compute_source_targets(doc_sizes, weight, share, max_epochs))
    quotas = store(_allocate_shard_quotas(sources, block_words, shard_blocks))
    pieces = _select_blocks(doc_sizes, quotas, max_epochs, block_words, seed)

    sampled_counts = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = (
        doc_sizes.join(sampled_counts, "row", "left")
        .join(sources.select("origin", "source_size", "target"), "origin", "left")
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )
    return MixPlan(
        documents.fillna(0, ["taken"]),
        quotas.select("shard", "source", "quota"),
        pieces,
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Emit each row of `docs` once per time `mix` samples it, truncating at word boundaries."""
    copy_counts = (
        mix.pieces.groupBy("row", "identity", "size", "epoch")
        .agg(F.sum("words").alias("words"))
        .groupBy("identity", nullif("words", "size").alias("cut"))
        .agg(count("*").alias("times"))
    )
    words = split("row.text", f"(?<={NOT_SPACE})(?={SPACE})")
    truncated_text = array_join(F.slice(words, 1, col("cut").cast("int")), "")
    text = when(col("cut").isNull(), col("row.text")).otherwise(truncated_text)
    return (
        deduplicate_by_identity(docs, *_CONTENT_COLUMNS)
        .join(copy_counts.hint("merge"), "identity")
        .select(col("row").withField("text", text).alias("row"), "times")
        .select("row", explode(sequence(lit(1), "times")))
        .select("row.*")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and `target`, and the `total` of all targets.

    Uses water-filling: sources with the lowest capacity-to-weight ratio are exhausted first. Each
    candidate number of exhausted sources implies a level (words per unit weight) for the rest, and
    the maximum of those levels is the solution.
    """
    by_name = Window.orderBy("origin")
    all_sources = by_name.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity = col("source_size") * max_epochs
    by_capacity_ratio = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "origin"
    )
    exhausted_sources = by_capacity_ratio.rowsBetween(Window.unboundedPreceding, -1)
    remaining_sources = by_capacity_ratio.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(all_sources) * float(share)
    remaining_budget = budget - zeroifnull(F.sum(capacity).over(exhausted_sources))
    words_per_weight = zeroifnull(F.max("level").over(all_sources))
    return (
        doc_sizes.groupBy("origin", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", row_number().over(by_name) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "level",
            try_divide(remaining_budget, F.sum("weight").over(remaining_sources)),
        )
        .withColumn(
            "target", least(capacity.cast("double"), words_per_weight * col("weight"))
        )
        .withColumn("total", F.sum("target").over(all_sources))
        .withColumn("parties", count("*").over(all_sources))
    )


def _allocate_shard_quotas(
    sources: DataFrame, block_words: int, shard_blocks: int
) -> DataFrame:
    """Compute each source's cumulative block count (`seats`) and its `quota` for each shard.

    Rounding changes the total allocation by less than one block per source. Each source is thus
    guaranteed its share of the total minus that margin, and only the next few quotients are ranked.
    """
    total_blocks = ceil(F.round(col("total") / block_words, 6))
    fraction = col("target") / col("total")
    cumulative_blocks = col("house")
    num_sources = col("parties")
    candidates = (
        sources.filter((col("target") > 0) & (total_blocks > 0))
        .withColumn("shards", ceil(total_blocks / shard_blocks))
        .withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
        .withColumn("house", least((col("shard") + 1) * shard_blocks, total_blocks))
        .withColumn(
            "sure",
            greatest(floor(fraction * (cumulative_blocks - num_sources) + 0.5), lit(0)),
        )
        .withColumn(
            "open", cumulative_blocks - F.sum("sure").over(Window.partitionBy("shard"))
        )
        .withColumn("most", ceil(fraction * (cumulative_blocks + num_sources) + 0.5))
        .withColumn("seat", explode(sequence(col("sure") + 1, "most")))
    )
    quotient = col("target") / (2 * col("seat") - 1)
    by_quotient_desc = Window.partitionBy("shard").orderBy(quotient.desc(), "origin")
    previous_allocation = lag("seats", default=0).over(
        Window.partitionBy("origin").orderBy("shard")
    )
    return (
        candidates.withColumn("won", row_number().over(by_quotient_desc) <= col("open"))
        .groupBy("shard", "shards", "origin", "source", "source_size", "target")
        .agg((F.min("sure") + count_if("won")).alias("seats"))
        .withColumn("quota", col("seats") - previous_allocation)
        .filter(col("quota") > 0)
    )


def _explode_range_bins(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Emit one row per bin that each range overlaps, so a range join can use the bin as its key."""
    bins = expr(f"sequence({start_col} DIV cell_words, ({end_col} - 1) DIV cell_words)")
    return ranges.withColumn("cell", explode(bins))


def _select_blocks(
    doc_sizes: DataFrame,
    quotas: DataFrame,
    max_epochs: int,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Return the word spans covered by each quota's blocks in its source's shuffled stream."""
    quotas = quotas.withColumns(
        {
            "cell_words": ceil(col("target") / col("shards")) + block_words,
            "opens": (col("seats") - col("quota")) * block_words,
            "closes": col("seats") * block_words,
        }
    )
    streams = quotas.groupBy("origin", "source_size", "cell_words").agg(
        F.max("closes").alias("needed")
    )
    shuffled = doc_sizes.filter("size > 0").withColumn(
        "draw", xxhash64(lit(seed), "identity")
    )
    doc_offsets = with_running_totals(
        shuffled, ["origin"], ["draw", "row"], {"reach": col("size")}
    )
    doc_ranges = (
        doc_offsets.join(store(streams), "origin", "left")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("ends", col("epoch") * col("source_size") + col("reach"))
        .withColumn("begins", col("ends") - col("size"))
        .filter(col("begins") < col("needed"))
    )
    shard_bins = _explode_range_bins(quotas, "opens", "closes")
    return (
        _explode_range_bins(doc_ranges, "begins", "ends")
        .join(
            shard_bins.select("origin", "cell", "shard", "opens", "closes"),
            ["origin", "cell"],
        )
        .withColumn("first", greatest("begins", "opens"))
        .withColumn("words", least("ends", "closes") - col("first"))
        .filter((col("words") > 0) & (col("cell") == expr("first DIV cell_words")))
        .withColumn("first_word", col("first") - col("begins"))
        .select(
            "row",
            "identity",
            "doc_id",
            "source",
            "size",
            "epoch",
            "shard",
            "first_word",
            "words",
        )
    )
