"""Pack documents into training sequences, each containing the sources in their target proportions.

Each source is a queue of tokens from its documents, in random document order. Deficit round-robin fills consecutive
windows from these queues. Windows are partitioned into contiguous ranges (the ``stretch`` column). Each range is
scheduled by a separate task, starting from the final deficits of the previous range, so no task has to hold an entire
source or the full schedule. Scheduling uses only document lengths; token ids are computed once and shuffled once.
"""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.columns import nested_literal
from caseflow.llm.arrays import collect_lists_by_key, counts_to_offsets
from caseflow.llm.encoding import Encoder, broadcast_encoder
from caseflow.llm.queues import with_exclusive_prefix_sum
from caseflow.llm.round_robin import WeightedRoundRobin
from caseflow.llm.texts import Texts, chunks
from caseflow.operators.batches import Batches, map_batches, map_groups
from caseflow.operators.joins import balanced_join
from caseflow.operators.ordering import with_row_number
from caseflow.operators.sizing import find_large_keys
from caseflow.sources.workspace import keeping_only_result, materialize

WINDOWS_PER_STRETCH = 256

_CUT_FIELDS = "start bigint, length bigint, sequence_id bigint, offset bigint"
_PIECE_SCHEMA = f"doc_id bigint, copy int, source string, doc_tokens bigint, {_CUT_FIELDS}, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``copy``, ``source``, ``doc_tokens``, its ``start`` and ``length`` in the
    document, its ``sequence_id`` and ``offset``, and its ``ids`` as little-endian 32-bit integers. Only the last
    sequence can be shorter than ``window``.

    Each source in ``weights`` gets a dedicated queue and fills its share of every sequence until it is exhausted.
    Without ``weights``, the ``max_queues`` largest sources are weighted by token count, so all are exhausted at the
    same time. The remaining sources, which would contribute only a few tokens per sequence, feed one shared queue
    through a nested round-robin over whole documents: each has its own deficit and stays within about one document of
    its share. A null source is treated as a separate source.

    Unlike in other operators, rows with the same ``doc_id`` are not deduplicated, because a mixture repeats documents
    intentionally. All are packed, with ``copy`` numbered from 0. A null or blank text is encoded as just ``end_id``.
    Null ids, extra columns and empty tables follow the rules in :mod:`caseflow.llm`.
    """
    if window < 1 or not all(
        0 < weight < np.inf for weight in (weights or {}).values()
    ):
        raise ValueError("window and weights must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    id_type = np.dtype("<u2" if max(encoder().n_ids, end_id) < 2**16 else "<u4")
    docs = docs.select(F.col("doc_id").cast("bigint"), "source", "text").where(
        F.col("doc_id").isNotNull()
    )
    schema = "doc_id bigint, source string, doc_tokens bigint, ids binary"
    encoded = map_batches(
        docs, partial(_encode_documents, encoder, end_id, id_type), schema
    )
    encoded = materialize(
        encoded.withColumns(
            {"row": F.monotonically_increasing_id(), "digest": F.xxhash64("ids")}
        )
    )
    lengths = encoded.drop("ids")
    cuts = _plan_cuts(lengths, weights, max_queues, window, seed)
    return map_batches(
        encoded.join(cuts, "row"), partial(_slice_token_ids, id_type), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids`` and the start ``offsets`` of its pieces.

    The ids are padded to ``window`` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    ids = F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add ``copy``, a 0-based row number within each ``doc_id``, ordered by ``source``, ``digest`` and ``row``.

    Skewed ids are split across tasks.
    """
    order_cols = ["source", "digest", "row"]
    if find_large_keys(df, ["doc_id"], row_id=["row"]).isEmpty():
        doc_window = Window.partitionBy("doc_id").orderBy(
            *map(F.asc_nulls_last, order_cols)
        )
        numbered = df.withColumn("copy", F.row_number().over(doc_window))
    else:
        numbered = with_row_number(df, order_cols, "copy", within=["doc_id"])
    return numbered.withColumn("copy", (F.col("copy") - 1).cast("int"))


def _encode_documents(
    encoder: Callable[[], Encoder], end_id: int, id_type: np.dtype, batches: Batches
) -> Batches:
    for batch in batches:
        for encoded in encoder().encode_batch(batch):
            bounds = encoded.ids_before[encoded.first_pre_tokens]
            ids = np.insert(encoded.ids.astype(id_type), bounds[1:], end_id)
            counts = np.diff(bounds) + 1
            ids_column = Texts(
                ids.view(np.uint8), counts_to_offsets(counts) * id_type.itemsize
            ).to_arrow()
            rows = encoded.rows.drop_columns("text")
            yield rows.append_column("doc_tokens", pa.array(counts)).append_column(
                "ids", ids_column
            )


def _plan_queues(
    lengths: DataFrame, weights: Mapping | None, max_queues: int
) -> tuple[list[str | None], WeightedRoundRobin]:
    """Return the sources with a dedicated queue, and the schedule for those queues plus the shared queue, if any."""
    totals = lengths.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    if weights is not None:
        totals = totals.where(_source_index(list(weights)).isNotNull())
        max_queues = len(weights)
    dedicated_sizes = dict(totals.orderBy(F.desc("size"), "source").take(max_queues))
    sizes = np.array([*dedicated_sizes.values()], np.int64)
    shares = np.array(
        [(weights or dedicated_sizes)[source] for source in dedicated_sizes], float
    )
    shares *= sizes.sum() / (shares.sum() or 1)
    if shared_size := (lengths.agg(F.sum("doc_tokens")).first()[0] or 0) - sizes.sum():
        sizes = np.append(sizes, shared_size)
        shares = np.append(shares, shared_size)
    return list(dedicated_sizes), WeightedRoundRobin(sizes, shares)


def _source_index(sources: list[str | None]) -> Column:
    """Return the 0-based index of the row's source in ``sources``, or null if absent. Matching is null-safe."""
    sources_lit = nested_literal(
        [[source] for source in sources], "array<array<string>>"
    )
    return F.nullif(F.array_position(sources_lit, F.array("source")), F.lit(0)) - 1


@keeping_only_result
def _plan_cuts(
    lengths: DataFrame, weights: Mapping | None, max_queues: int, window: int, seed: int
) -> DataFrame:
    """Return the ``copy`` number and sorted ``cuts`` for each ``row``."""
    dedicated, schedule = _plan_queues(lengths, weights, max_queues)
    queued = with_copy_numbers(lengths).withColumn(
        "queue", F.coalesce(_source_index(dedicated), F.lit(len(dedicated)))
    )
    queued = materialize(queued.drop("digest")).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "copy")
    )
    if len(schedule.sizes) > len(dedicated):
        is_shared = F.col("queue") == len(dedicated)
        queued = queued.where(~is_shared).unionByName(
            materialize(_interleave_sources(queued.where(is_shared)))
        )
    queued = with_exclusive_prefix_sum(
        queued.drop("source"), "queue", "doc_tokens", F.col("draw"), "row"
    ).drop("draw")
    sizes, shares = (
        nested_literal(values.tolist(), "array<double>")
        for values in (schedule.sizes, schedule.weights)
    )
    stretch_tokens = window * WINDOWS_PER_STRETCH
    n_tokens = int(schedule.sizes.sum())

    def estimate_stretch(position: Column, margin: int) -> Column:
        """Estimate the stretch in which the row's queue reaches ``position``. ``margin`` allows for rounding error."""
        virtual_time = position / shares[F.col("queue")]
        served = F.zip_with(
            sizes, shares, lambda size, share: F.least(size, virtual_time * share)
        )
        total = F.aggregate(served, F.lit(float(margin)), lambda acc, x: acc + x)
        return F.floor(
            F.greatest(F.least(total, F.lit(n_tokens - 1)), F.lit(0)) / stretch_tokens
        )

    margin = len(schedule.sizes) + 2
    first = estimate_stretch(F.col("before"), -margin)
    last = estimate_stretch(F.col("before") + F.col("doc_tokens"), margin)
    by_stretch = queued.withColumn(
        "stretch", F.explode(F.sequence(first, last))
    ).groupBy("stretch")
    schema = f"row bigint, copy int, cuts array<struct<{_CUT_FIELDS}>>"
    cuts = map_groups(
        by_stretch,
        partial(_split_token_range, schedule, window, stretch_tokens),
        schema,
    )
    return cuts.groupBy("row", "copy").agg(
        F.sort_array(F.flatten(F.collect_list("cuts"))).alias("cuts")
    )


def _interleave_sources(df: DataFrame) -> DataFrame:
    """Reassign the ``draw`` sort key so that documents from different sources interleave proportionally.

    A document is scheduled when its source's deficit reaches one of its tokens, chosen by hash. Each source accrues
    credit in proportion to its size, so that time equals the token's relative position within the source.
    """
    keyed = df.withColumn("source_key", F.xxhash64("source"))
    sizes = materialize(
        keyed.groupBy("source_key").agg(F.sum("doc_tokens").alias("size"))
    )
    with_offsets = with_exclusive_prefix_sum(
        keyed, "source_key", "doc_tokens", F.col("draw"), "row"
    )
    token_pos = (
        F.col("before") + F.col("doc_tokens") * F.pmod("draw", F.lit(2**20)) / 2**20
    )
    joined = balanced_join(
        with_offsets, sizes, ["source_key"], row_id=["row"], keys_from=keyed
    )
    return joined.withColumn(
        "draw", ((2 * token_pos / F.col("size") - 1) * 2.0**63).cast("bigint")
    ).select(df.columns)


def _split_token_range(
    schedule: WeightedRoundRobin, window: int, stretch_tokens: int, docs: pa.Table
) -> pa.Table:
    """Compute the cuts for one stretch: concatenate the queues and split at document and round-robin turn boundaries."""
    range_start = docs["stretch"][0].as_py() * stretch_tokens
    turns = schedule.turns(
        range_start, min(range_start + stretch_tokens, schedule.sizes.sum()), window
    )
    queue_starts = counts_to_offsets(schedule.sizes)[:-1]
    queue_idx, window_idx = np.nonzero(turns.T)
    turn_starts = (
        queue_starts + schedule.served(range_start) + np.cumsum(turns, axis=0) - turns
    )[window_idx, queue_idx]
    turn_ends = turn_starts + turns[window_idx, queue_idx]
    turn_offsets = (np.cumsum(turns, axis=1) - turns)[window_idx, queue_idx]

    docs = docs.sort_by([("queue", "ascending"), ("before", "ascending")])
    doc_starts = queue_starts[docs["queue"].to_numpy()] + docs["before"].to_numpy()
    bounds = np.unique(np.concatenate([turn_starts, turn_ends, doc_starts]))
    turn_idx = np.searchsorted(turn_starts, bounds[:-1], "right") - 1
    in_turn = (turn_idx >= 0) & (bounds[:-1] < turn_ends[turn_idx])
    starts = bounds[:-1][in_turn]
    turn_idx = turn_idx[in_turn]
    doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    unique_doc_idx, cuts = collect_lists_by_key(
        doc_idx,
        start=starts - doc_starts[doc_idx],
        length=np.diff(bounds)[in_turn],
        sequence_id=range_start // window + window_idx[turn_idx],
        offset=turn_offsets[turn_idx] + starts - turn_starts[turn_idx],
    )
    return docs.select(["row", "copy"]).take(unique_doc_idx).append_column("cuts", cuts)


def _slice_token_ids(id_type: np.dtype, batches: Batches) -> Batches:
    for chunk in chunks(batches, "ids"):
        cuts = pa.RecordBatch.from_struct_array(chunk["cuts"].flatten())
        doc_idx = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["cuts"]).to_numpy()
        )
        docs = chunk.select(["doc_id", "copy", "source", "doc_tokens"]).take(doc_idx)
        # A document's cuts are sorted and contiguous, so the pieces can share one id buffer with new offsets.
        ids = Texts.of(chunk["ids"]).data.view(id_type).astype("<u4")
        pieces = Texts(
            ids.view(np.uint8), 4 * counts_to_offsets(cuts["length"].to_numpy())
        ).to_arrow()
        yield pa.record_batch(
            [*docs.columns, *cuts.columns, pieces],
            [*docs.column_names, *cuts.column_names, "ids"],
        )
