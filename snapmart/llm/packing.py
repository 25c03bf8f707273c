"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

Each document is split into full-length pieces and a remainder. Packing depends only on piece
lengths, so the plan is built from a length histogram with at most `capacity` entries, regardless of
corpus size. For each sequence, a subset-sum search picks the remaining lengths that minimize slack
(Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem", 1999), and
that pattern is reused while enough pieces remain.

Each piece is then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)

from snapmart.llm.frames import materialize_with_row_ids
from snapmart.llm.ragged import Ragged, concat_ranges
from snapmart.llm.subwords import SubwordTokenizer
from snapmart.llm.tasks import (
    VOCABULARY_BATCH_BYTES,
    Columns,
    map_batches,
    text_bytes,
    iter_text_batches,
)
from snapmart.operators.ranking import rank_large_groups
from snapmart.operators.skew import fits_broadcast

ID_BYTES = 4
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "begin",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer: SubwordTokenizer, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`), append `end_id`, and split every `capacity` tokens.

    Returns one row per piece with `doc_id`, `start`, `length`, `doc_tokens` (the document's token
    count) and `ids` (little-endian uint32). Null or empty text yields only `end_id`, and invalid
    UTF-8 is replaced with U+FFFD. Rows with a null or duplicate `doc_id` are also processed.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split_into_pieces(ids: Ragged, doc_ids: pa.Array) -> Columns:
        doc_tokens = ids.lengths + 1
        counts = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(ids)), counts)
        starts = concat_ranges(0, counts) * capacity
        lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id).astype(
            "<i4", copy=False
        )
        return {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": Ragged.of_lengths(terminated_ids, lengths),
        }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, batch in iter_text_batches(batches, VOCABULARY_BATCH_BYTES):
            for row_slice, ids in tokenizer_bc.value.encode(texts):
                yield split_into_pieces(ids, batch["doc_id"][row_slice])

    text = text_bytes(make_valid_utf8("text")).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text)
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, encode_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0 and filled contiguously. Existing `sequence_id` and `offset`
    columns are replaced, and all others are preserved. Pieces of equal length are assigned in
    (`doc_id`, `start`) order, and duplicates each get their own slot. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    order_by = ["doc_id", "start", "number"]
    columns = ["doc_id", "start", "length", struct("*").alias("piece")]
    numbered = materialize_with_row_ids(pieces.select(*columns), "number")

    histogram = dict(numbered.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plan = np.array(list(_plan_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = pieces.sparkSession.createDataFrame(pa.table(list(plan.T), _SLOT_COLUMNS))

    ranked = rank_large_groups(numbered.drop("piece"), ["length"], order_by, "rank")
    join_condition = expr(
        "length = slot_length AND rank BETWEEN first_rank AND last_rank"
    )
    assignments = ranked.join(
        broadcast(slots) if fits_broadcast(len(plan)) else slots, join_condition
    ).select(
        "number",
        expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        expr("begin + (rank - first_rank) % copies * length").alias("offset"),
    )
    return numbered.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build each sequence's `ids` (padded to `capacity`), unpadded `length` and piece `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, ID_BYTES * capacity, padding).alias("ids"),
            "length",
            col("pieces.offset").alias("offsets"),
        )
    )


def find_best_fill(remaining: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return piece counts by length for the minimum-slack pattern containing the longest piece.

    `sums` is a bitset in which bit `n` is set if the lengths tried so far can sum to `n`. Longer
    pieces are tried first and preferred when backtracking, saving shorter ones for later gaps.
    """
    longest = max(remaining)
    free_space = capacity - longest
    sums, capacity_mask = 1, (1 << free_space + 1) - 1
    history = []
    for length in sorted(
        (length for length in remaining if length <= free_space), reverse=True
    ):
        history.append((length, sums))
        for _ in range(
            min(remaining[length] - (length == longest), free_space // length)
        ):
            sums |= (sums << length) & capacity_mask
        if sums >> free_space:
            break

    pattern = Counter([longest])
    target_sum = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not (previous_sums >> target_sum) & 1:
            pattern[length] += 1
            target_sum -= length
    return pattern


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOT_COLUMNS` rows that map each length's rank ranges to sequence positions."""
    remaining, sequence_id = dict(histogram), 0
    while remaining:
        pattern = find_best_fill(remaining, capacity)
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            assigned = histogram[length] - remaining[length]
            yield length, assigned + 1, assigned + repeats * copies, copies, sequence_id, offset
            offset += copies * length
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
        sequence_id += repeats
