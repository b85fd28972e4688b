"""Multi-pattern substring matching whose cost depends on the text length rather than the number of fragments.

Each fragment is indexed by its rarest q-gram, the one contained in the fewest fragments. Matching looks up the text's
q-grams in the index and verifies only the resulting candidates. Texts are compared as UTF-8 bytes, which gives the
same matches as comparing characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import eval_once_sql

GRAM_BYTES = 4
_SLOTS_PER_FRAGMENT = 2
_MIN_SLOTS = 256


def build_gram_index(fragments: DataFrame) -> DataFrame:
    """Return one row per distinct ``fragment``, with its rarest ``gram`` and an ``entry`` with its minimum ``outcome``.

    A fragment shorter than a q-gram is indexed by its full value.
    """
    distinct_fragments = fragments.groupBy(
        F.col("fragment").cast("binary").alias("bytes")
    ).agg(F.min("outcome").alias("outcome"))
    offsets_sql = (
        f"explode(sequence(0, greatest(length(bytes) - {GRAM_BYTES}, 0))) AS skip"
    )
    return (
        distinct_fragments.selectExpr("*", offsets_sql)
        .selectExpr("*", f"substring(bytes, skip + 1, {GRAM_BYTES}) AS gram")
        .selectExpr("*", "count(*) OVER (PARTITION BY gram) AS n_holders")
        .groupBy("outcome", "bytes")
        .agg(F.expr("min(struct(n_holders, gram, skip)) AS rarest"))
        .selectExpr("rarest.gram", "struct(outcome, bytes, rarest.skip) AS entry")
    )


def build_hashed_index(index: DataFrame, n_fragments: int) -> Column:
    """Pack the index into an array-backed hash table. It is sent to every task, so it must be small enough to broadcast."""
    n_slots = _slot_count(n_fragments)
    # Add one marker with a null entry per slot. After sorting, each slot's entries follow its marker.
    markers_sql = (
        f"transform(sequence(0, {n_slots}), slot -> struct(slot, NULL AS entry))"
    )
    entries_sql = f"collect_list(struct(pmod(hash(gram), {n_slots}) AS slot, entry))"
    return (
        index.selectExpr(
            f"sort_array({markers_sql} || {entries_sql}).entry AS entries",
            "collect_set(length(gram)) AS widths",
        )
        .selectExpr(
            "*",
            "filter(sequence(1, size(entries)), at -> isnull(element_at(entries, at))) AS markers",
        )
        .selectExpr(
            "*",
            f"transform(sequence(1, {n_slots}), next -> markers[next] - markers[next - 1] - 1) AS sizes",
        )
        .selectExpr("struct(*)")
        .scalar()
    )


def with_hashed_index(
    df: DataFrame, text_col: str, hashed_index: Column, n_fragments: int
) -> tuple[DataFrame, Column]:
    """Return ``df`` with the index attached, and a column with the minimum outcome of the fragments in ``text_col``.

    Use the returned column at most once. ``hashed_index`` comes from :func:`build_hashed_index`. Rows are neither
    shuffled nor duplicated, so this also works on streaming DataFrames.
    """
    n_slots = _slot_count(n_fragments)
    slot = f"pmod(hash(substring(_text, _at, _width)), {n_slots})"
    slice_args = "_index.markers[_slot] + 1, _sizes[_slot]"
    slot_matches = eval_once_sql(
        "_slot",
        slot,
        f"filter(slice(_index.entries, {slice_args}), entry -> {_fragment_matches_sql('_text', '_at')})",
    )
    positions = (
        f"filter({_gram_positions_sql('_text', '_width')}, _at -> _sizes[{slot}] > 0)"
    )
    matches_by_width = f"transform(_index.widths, _width -> flatten(transform({positions}, _at -> {slot_matches})))"
    matches = f"flatten({eval_once_sql('_sizes', '_index.sizes', matches_by_width)})"
    min_outcome = eval_once_sql(
        "_text", f"binary(`{text_col}`)", f"array_min({matches}.outcome)"
    )
    return df.withColumn("_hashed_index", hashed_index), F.expr(
        eval_once_sql("_index", "_hashed_index", min_outcome)
    )


def match_fragments_by_join(
    df: DataFrame, text_col: str, index: DataFrame
) -> DataFrame:
    """Return each distinct text containing a fragment, with the minimum ``outcome``. Supports an index of any size."""
    grams = (
        df.select(text_col)
        .distinct()
        .select(
            text_col,
            index.agg(F.collect_set(F.length("gram"))).scalar().alias("widths"),
        )
        .selectExpr(
            f"`{text_col}`",
            f"binary(`{text_col}`) AS bytes",
            "explode(widths) AS width",
        )
        .selectExpr("*", f"explode({_gram_positions_sql('bytes', 'width')}) AS place")
        .selectExpr("*", "substring(bytes, place, width) AS gram")
    )
    matches = grams.join(index, "gram").where(_fragment_matches_sql("bytes", "place"))
    return matches.groupBy(text_col).agg(F.min("entry.outcome").alias("outcome"))


def _slot_count(n_fragments: int) -> int:
    return max(_SLOTS_PER_FRAGMENT * n_fragments, _MIN_SLOTS)


def _gram_positions_sql(text: str, width: str) -> str:
    return f"sequence(1, greatest(length({text}) - {width} + 1, 1))"


def _fragment_matches_sql(text: str, position: str) -> str:
    return (
        f"substring({text}, {position} - entry.skip, length(entry.bytes)) = entry.bytes"
    )
