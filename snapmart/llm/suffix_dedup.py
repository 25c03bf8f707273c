"""Exact substring deduplication using distributed prefix doubling on the suffixes of a corpus.

The rank of a position at depth `h` is the first position at which the same `h` bytes start, and its
lag is the distance back to that position. As in Manber and Myers's suffix sorting, the ranks at
depth `h + k` are computed by sorting the pairs `(rank[i], rank[i + k])`. The offset `k` doubles
until all ranks are unique or the depth reaches the threshold. Any position that still has a
positive lag starts a duplicate substring.

Three optimisations avoid generating one row per byte, without changing the result:

- Provably unique suffixes are filtered out first. A substring can only be duplicated if its
  minimiser, the n-gram with the smallest hash, is too.
- Ranks are run-length encoded, since all positions in a duplicate passage have the same lag.
- A pair whose two elements have the same lag keeps that lag, so only the other pairs are sorted.

The corpus is stored in blocks of whole documents. Runs are deduplicated within each block before
the shuffle, so a passage that makes up a third of the corpus costs one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    shiftleft,
    size,
    spark_partition_id,
    xxhash64,
)

from snapmart.llm.frames import store, materialize_with_count
from snapmart.llm.ragged import (
    Ragged,
    group_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from snapmart.llm.runs import Runs, merge_covered_ranges, split_ranges
from snapmart.llm.tasks import Columns, map_batches, map_cogroups, text_bytes
from snapmart.llm.text import hash_spans, rolling_hashes, mix64
from snapmart.operators.skew import find_hot_keys
from snapmart.runtime import discard_materialized

# A global position is the partition id followed by this many bits of offset within the partition.
_PARTITION_BITS = 40
# Rank pairs are bucketed by their first rank for sorting, with this many ranks per cell.
_CELL_SIZE = 1024
# Chunk sizes for hashing (in bytes) and reranking (in runs).
_SLICE_BYTES, _SLICE_RUNS = 2**16, 2**11
# Approximate shuffle amplification of the first sort. That sort is split into enough passes that
# none shuffles more than the corpus size, however much of the corpus is duplicated.
_COPIES_PER_BYTE = 5
_MIN_HOT_KEY_ROWS = 1000

_SORT_ROWS_SCHEMA = "key int, block long, start int, length int, content binary"
_LAGS_SCHEMA = "block long, start int, length int, lag long"
_SPANS_SCHEMA = "block long, origins array<long>, sizes array<long>"
_RANKS_SCHEMA = (
    f"{_SPANS_SCHEMA}, starts array<long>, lengths array<long>, lags array<long>"
)


class _Block:
    """One row of a blocks table: texts of `sizes` bytes, each followed by a separator byte.

    The separator ensures that adjacent text positions always belong to the same text.
    """

    def __init__(self, rows: pa.Table | pa.RecordBatch, index: int = 0) -> None:
        self.row = {name: rows[name][index] for name in rows.column_names}
        self.base = self.row["block"].as_py()
        self.sizes = self["sizes"]
        self.offsets = lengths_to_offsets(self.sizes + 1)

    def __getitem__(self, name: str) -> np.ndarray:
        if name == "text":
            return np.frombuffer(self.row[name].as_buffer(), np.uint8)
        return self.row[name].values.to_numpy()

    def strings(
        self, width: int, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges of start positions of `width`-byte substrings, split at `split_points`."""
        return split_ranges(self.offsets[:-1], self.sizes - width + 1, split_points)


@dataclass(frozen=True)
class _UnrankedRuns:
    """A block's runs of positions that still need sorting, plus the ranks already resolved."""

    starts: np.ndarray
    lengths: np.ndarray
    #: Shuffle keys. Positions that should get the same rank have the same key.
    keys: np.ndarray
    #: The values used to compare the positions in each run.
    contents: Ragged
    settled: Runs = Runs(*np.zeros((3, 0), np.int64))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    seed_bytes: int = 33,
    block_bytes: int = 2**21,
    crowded_rows: int = 10_000,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that occurs earlier in `docs` (`doc_id`, `text`).

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same one.
    Substrings never cross documents, may overlap their own first occurrence, and are matched
    against the original input. Returns `doc_id`, `n_bytes`, the removed `spans` (`start`, `length`)
    and the `kept` bytes for each row. Spans may split a multi-byte character.

    The other parameters only affect performance: the initial ranking compares `seed_bytes` bytes,
    and a sort key with `crowded_rows` rows, or a full task's share, is treated as a hot key and
    redistributed.

    Null text is treated as empty. A null `doc_id` sorts last, and rows with the same id are ordered
    by text hash, so one of any duplicate rows counts as the original. Task memory is proportional
    to `block_bytes` plus the task's longest document. Empty input produces an empty result.
    """
    if min(min_bytes, seed_bytes, block_bytes) < 1:
        raise ValueError("all sizes must be positive")
    blocks_df, total_bytes = materialize_with_count(
        _build_blocks(docs, block_bytes), length("text")
    )
    candidates_df, candidate_bytes = materialize_with_count(
        _find_candidate_spans(blocks_df, min_bytes), length("text")
    )

    depth = min(seed_bytes, min_bytes)
    num_passes = 1 + _COPIES_PER_BYTE * candidate_bytes // (total_bytes + 1)
    num_tasks = num_passes * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_task = max(2 * candidate_bytes // (depth * num_tasks), _MIN_HOT_KEY_ROWS)
    hot_keys = _estimate_hot_keys(
        candidates_df, depth, min(crowded_rows, rows_per_task)
    )
    ranks_df, num_active_blocks = _rerank(
        candidates_df,
        partial(_prefix_runs, depth, hot_keys),
        partial(_expand_prefixes, depth),
        num_passes,
    )
    while depth < min_bytes and num_active_blocks:
        offset = min(depth, min_bytes - depth)
        ranks_df, num_active_blocks = _rerank(
            ranks_df, partial(_rank_pair_runs, depth, offset), _expand_rank_pairs
        )
        depth += offset

    schema = "doc_id long, n_bytes long, spans array<struct<start long, length long>>, kept binary"
    return map_cogroups(
        blocks_df,
        ranks_df,
        ["block"],
        partial(_remove_repeated_spans, min_bytes),
        schema,
    )


def _make_block_row(block: int, **columns: np.ndarray | pa.Array) -> Columns:
    wrapped = {
        name: Ragged(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
    return {"block": [block], **wrapped}


def _map_blocks(
    blocks_df: DataFrame, func: Callable[[_Block], Columns], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(_Block(batch, row)) for batch in batches for row in range(len(batch))
        )

    return map_batches(blocks_df, process_partition, schema)


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Sort the documents and pack them into blocks keyed by the position of their first byte."""

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for batch in batches:
            for row_slice, texts in Ragged.from_arrow(batch["text"]).portions(
                block_bytes
            ):
                text = np.insert(texts.values, texts.offsets[1:], 0)
                yield _make_block_row(
                    offset,
                    ids=batch["doc_id"][row_slice],
                    sizes=texts.lengths,
                    text=text,
                )
                offset += len(text)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks_df = map_batches(
        sorted_df,
        pack_documents,
        "block long, ids array<long>, sizes array<long>, text binary",
    )
    partition_base = shiftleft(spark_partition_id().cast("long"), _PARTITION_BITS)
    return blocks_df.withColumn("block", partition_base + col("block"))


def _minimisers(block: _Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group `width`-byte substrings into runs by minimiser; return starts, lengths and minimiser hashes."""
    text = block["text"]
    gram_size = max(1, width * 3 // 10)
    grams_per_window = width - gram_size + 1
    split_points, positions = [], []
    for chunk_start in range(0, len(text), _SLICE_BYTES):
        chunk = text[chunk_start : chunk_start + _SLICE_BYTES + width - 1]
        window_min = rolling_hashes(chunk, gram_size).astype(np.int64) << 31
        window_min |= np.arange(chunk_start, chunk_start + len(chunk))
        covered = 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered += step
        run_starts = np.flatnonzero(group_start_mask(window_min))
        split_points.append(chunk_start + run_starts)
        positions.append(window_min[run_starts] & (2**31 - 1))
    split_points = np.concatenate(split_points)
    positions = np.concatenate(positions)
    is_new_minimiser = group_start_mask(positions)
    starts, lengths = block.strings(width, split_points[is_new_minimiser])
    gram_starts = positions[np.searchsorted(split_points, starts, "right") - 1]
    return (
        starts,
        lengths,
        hash_spans(text, gram_starts, np.full(len(gram_starts), gram_size)),
    )


def _find_candidate_spans(blocks_df: DataFrame, width: int) -> DataFrame:
    """Reduce each block to the spans covered by substrings whose minimiser occurs more than once."""

    def count_minimisers(block: _Block) -> Columns:
        hashes, counts = np.unique(_minimisers(block, width)[2], return_counts=True)
        return {
            "block": np.full(len(hashes), block.base),
            "gram": hashes,
            "uses": counts,
        }

    def extract_candidates(row: pa.Table, duplicates: pa.Table) -> Columns:
        block = _Block(row)
        starts, lengths, hashes = _minimisers(block, width)
        is_candidate = _is_in(hashes.view(np.int64), duplicates["gram"].to_numpy())
        origins, sizes = merge_covered_ranges(
            starts[is_candidate], lengths[is_candidate], width
        )
        text = block["text"][concat_ranges(origins, sizes + 1)]
        return _make_block_row(block.base, origins=origins, sizes=sizes, text=text)

    counts_df = _map_blocks(
        blocks_df, count_minimisers, "block long, gram long, uses long"
    )
    global_counts_df = counts_df.withColumn(
        "uses", F.sum("uses").over(Window.partitionBy("gram"))
    )
    duplicates_df = global_counts_df.filter(col("uses") > 1).drop("uses")
    candidates_df = map_cogroups(
        blocks_df,
        duplicates_df,
        ["block"],
        extract_candidates,
        f"{_SPANS_SCHEMA}, text binary",
    )
    return candidates_df.filter(size("sizes") > 0)


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    mask = pc.is_in(pa.array(hashes, pa.int64()), pa.array(value_set, pa.int64()))
    return mask.to_numpy(zero_copy_only=False)


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate keys to 32 bits for the shuffle. A collision only costs an extra comparison."""
    return keys.astype(np.int32)


def _estimate_hot_keys(
    candidates_df: DataFrame, depth: int, hot_key_threshold: int
) -> np.ndarray:
    """Estimate from a sample which minimisers too many runs share, e.g. at boilerplate boundaries."""
    sample_df = candidates_df.sample(1 / 4, seed=0)
    keys_df = _map_blocks(
        sample_df,
        lambda block: _emit_sort_rows(block, _prefix_runs(depth, [], block)),
        "key int",
    )
    return np.array(
        find_hot_keys(keys_df, "key", max(1, hot_key_threshold // 4)), np.int64
    )


def _prefix_runs(depth: int, crowded: np.ndarray, block: _Block) -> _UnrankedRuns:
    """Build runs of all positions, compared by their `depth`-byte prefix and keyed by its minimiser.

    To avoid skew, positions whose minimiser is a hot key (listed in `crowded`) are instead keyed
    individually by the hash of their whole prefix.
    """
    text = block["text"]
    starts, lengths, keys = _minimisers(block, depth)
    is_hot = _is_in(_truncate_keys(keys), crowded)
    num_splits = np.where(is_hot, lengths, 1)
    starts = concat_ranges(starts, num_splits)
    lengths = np.repeat(lengths // num_splits, num_splits)
    keys = np.repeat(keys, num_splits)
    is_hot = np.repeat(is_hot, num_splits)
    keys[is_hot] = hash_spans(text, starts[is_hot], np.full(is_hot.sum(), depth))
    return _UnrankedRuns(
        starts, lengths, keys, Ragged.of_spans(text, starts, lengths + depth - 1)
    )


def _expand_prefixes(depth: int, contents: Ragged, lengths: np.ndarray) -> np.ndarray:
    count = len(contents.values) - depth + 1
    prefixes = np.ndarray(count, f"V{depth}", contents.values, strides=(1,))
    return prefixes[concat_ranges(contents.starts, lengths)]


def _rank_pair_runs(depth: int, offset: int, block: _Block) -> _UnrankedRuns:
    """Build runs of rank pairs for positions whose lag differs from the lag `offset` bytes ahead."""
    runs = Runs(block["starts"], block["lengths"], block["lags"])
    boundaries = np.concatenate([runs.starts, runs.starts + runs.lengths])
    starts, lengths = block.strings(
        depth + offset, np.concatenate([boundaries, boundaries - offset])
    )
    lags = runs.lags_at(starts)
    same_lag = lags == runs.lags_at(starts + offset)
    resolved = Runs(starts[same_lag], lengths[same_lag], lags[same_lag])

    starts, lengths, lags = starts[~same_lag], lengths[~same_lag], lags[~same_lag]
    cell_offsets = (block.base + starts - lags) % _CELL_SIZE
    num_crossings = (cell_offsets + lengths - 1) // _CELL_SIZE
    cell_boundaries = (
        np.repeat(starts - cell_offsets, num_crossings)
        + concat_ranges(1, num_crossings) * _CELL_SIZE
    )
    starts, lengths = split_ranges(starts, lengths, cell_boundaries)

    left, right = (
        block.base + pos - runs.lags_at(pos) for pos in (starts, starts + offset)
    )
    keys = mix64((right - left).view(np.uint64)) + (left // _CELL_SIZE).view(np.uint64)
    pairs = np.stack([left, right, lengths], axis=1).ravel()
    return _UnrankedRuns(
        starts, lengths, keys, Ragged(pairs, 3 * np.arange(len(starts) + 1)), resolved
    )


def _expand_rank_pairs(contents: Ragged, lengths: np.ndarray) -> np.ndarray:
    left, right, _ = contents.values.view(np.int64).reshape(-1, 3).T
    return (
        np.stack([concat_ranges(left, lengths), concat_ranges(right, lengths)], axis=1)
        .view("V16")
        .ravel()
    )


def _first_occurrences(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct value's first occurrence, and the inverse indices."""
    inverse = values.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(group_start_mask(np.maximum.accumulate(inverse))), inverse


def _emit_sort_rows(
    block: _Block, unranked: _UnrankedRuns, pass_idx: int = 0, num_passes: int = 1
) -> Columns:
    """Return a block's rows for one sort pass, keeping the first occurrence of each distinct run."""
    contents = unranked.contents.to_binary()
    first_idx, _ = _first_occurrences(contents)
    first_idx = first_idx[unranked.keys[first_idx] % num_passes == pass_idx]
    return {
        "key": _truncate_keys(unranked.keys[first_idx]),
        "block": np.full(len(first_idx), block.base),
        "start": unranked.starts[first_idx],
        "length": unranked.lengths[first_idx],
        "content": contents.take(first_idx),
    }


def _rerank(
    blocks_df: DataFrame,
    describe: Callable[[_Block], _UnrankedRuns],
    expand: Callable[[Ragged, np.ndarray], np.ndarray],
    num_passes: int = 1,
) -> tuple[DataFrame, int]:
    """Run one iteration: sort the runs, rank them in a scan, and join the ranks back to the blocks.

    Materializes and returns the blocks that still have a nonzero lag, along with their count.
    The materialized input `blocks_df` is discarded.
    """

    def run_sort_pass(pass_idx: int) -> DataFrame:
        runs_df = _map_blocks(
            blocks_df,
            lambda block: _emit_sort_rows(block, describe(block), pass_idx, num_passes),
            _SORT_ROWS_SCHEMA,
        )
        sorted_df = runs_df.repartition("key").sortWithinPartitions(
            "key", "block", "start"
        )
        return map_batches(sorted_df, partial(_scan_lags, expand), _LAGS_SCHEMA)

    pass_dfs = (
        [store(run_sort_pass(i)) for i in range(num_passes)]
        if num_passes > 1
        else [run_sort_pass(0)]
    )
    lags_df = reduce(DataFrame.union, pass_dfs)
    updated_df = map_cogroups(
        blocks_df, lags_df, ["block"], partial(_update_ranks, describe), _RANKS_SCHEMA
    )
    result = materialize_with_count(updated_df.filter(size("starts") > 0))
    discard_materialized(blocks_df, *pass_dfs)
    return result


def _scan_lags(
    expand: Callable[[Ragged, np.ndarray], np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Scan sorted rows to compute each position's lag from the first position with an equal value.

    A key may span chunks. Only its rows containing a first occurrence carry over to the next chunk.
    """
    carryover = []
    for batch in batches:
        for chunk_start in range(0, len(batch), _SLICE_RUNS):
            rows = pa.concat_batches(
                [*carryover, batch.slice(chunk_start, _SLICE_RUNS)]
            )
            keys, blocks, starts, lengths = (
                column.to_numpy() for column in rows.columns[:4]
            )
            values = expand(Ragged.from_arrow(rows["content"]), lengths)
            first_idx, inverse = _first_occurrences(
                Ragged(values, np.arange(len(values) + 1)).to_binary()
            )
            positions = concat_ranges(blocks + starts, lengths)
            row_idx = np.repeat(np.arange(len(rows)), lengths)
            lags = positions - positions[first_idx][inverse]

            run_starts = np.flatnonzero(group_start_mask(row_idx, lags))
            run_lengths = np.diff(run_starts, append=len(lags))
            should_emit = (lags[run_starts] > 0) & (
                row_idx[run_starts] >= sum(map(len, carryover))
            )
            run_starts = run_starts[should_emit]
            block_bases = blocks[row_idx[run_starts]]
            yield {
                "block": block_bases,
                "start": positions[run_starts] - block_bases,
                "length": run_lengths[should_emit],
                "lag": lags[run_starts],
            }

            has_first_occurrence = np.zeros(len(rows), bool)
            has_first_occurrence[row_idx[first_idx]] = True
            carryover = [rows.filter(has_first_occurrence & (keys == keys[-1]))]


def _update_ranks(
    describe: Callable[[_Block], _UnrankedRuns], row: pa.Table, found: pa.Table
) -> Columns:
    """Compute a block's new ranks from the lags in `found`.

    Duplicate runs dropped before the shuffle get the ranks of their first occurrence in the block.
    """
    block = _Block(row)
    unranked = describe(block)
    first_idx, inverse = _first_occurrences(unranked.contents.to_binary())
    unique_starts = unranked.starts[first_idx]
    unique_lengths = unranked.lengths[first_idx]
    unique_run_lags = Ragged.of_lengths(
        np.zeros(unique_lengths.sum(), np.int64), unique_lengths
    )
    starts, lengths, lags = (
        found[name].to_numpy() for name in ("start", "length", "lag")
    )
    run_idx = np.searchsorted(unique_starts, starts, "right") - 1
    update_idx = concat_ranges(
        unique_run_lags.starts[run_idx] + starts - unique_starts[run_idx], lengths
    )
    unique_run_lags.values[update_idx] = np.repeat(lags, lengths)

    lags = unique_run_lags.take(inverse).values + np.repeat(
        unranked.starts - unique_starts[inverse], unranked.lengths
    )
    positions = concat_ranges(unranked.starts, unranked.lengths)
    run_starts = np.flatnonzero(
        group_start_mask(lags, positions - np.arange(len(positions)))
    )
    ranked = (
        positions[run_starts],
        np.diff(run_starts, append=len(lags)),
        lags[run_starts],
    )
    runs = Runs.merged(*map(np.concatenate, zip(unranked.settled, ranked)))
    return _make_block_row(
        block.base, origins=block["origins"], sizes=block.sizes, **runs._asdict()
    )


def _remove_repeated_spans(width: int, row: pa.Table, ranks: pa.Table) -> Columns:
    """Return a block's documents without the substrings starting at positions with a nonzero lag."""
    block = _Block(row)
    starts = lengths = np.zeros(0, np.int64)
    if len(ranks):
        ranked = _Block(ranks)
        span_idx = np.searchsorted(ranked.offsets, ranked["starts"], "right") - 1
        positions = (
            ranked["starts"] - ranked.offsets[span_idx] + ranked["origins"][span_idx]
        )
        starts, lengths = merge_covered_ranges(positions, ranked["lengths"], width)
    spans = Ragged(lengths, np.searchsorted(starts, block.offsets))
    keep_mask = np.ones(block.offsets[-1], bool)
    keep_mask[concat_ranges(starts, lengths)] = keep_mask[block.offsets[1:] - 1] = False
    return {
        "doc_id": block.row["ids"].values,
        "n_bytes": block.sizes,
        "spans": spans.holding(
            {"start": starts - block.offsets[spans.owners()], "length": lengths}
        ),
        "kept": Ragged.of_lengths(block["text"][keep_mask], block.sizes - spans.sums()),
    }
