"""Spelling variant detection: a rare word at edit distance 1 from a much more frequent word is a variant of it.

Two neighbours (words at edit distance 1) first differ at some position and match before and after that edit. Positions
are therefore split into ranges, and a block holds the words that match outside one range. An oversized block is split
by halving its range again. Every pair of neighbours falls in exactly one block, where a bit-sliced index counts it, so
the pairs are never materialized.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import counts_to_offsets, run_start_mask
from caseflow.llm.corpus import deduplicate_by_key
from caseflow.llm.position_index import find_one_edit_neighbours
from caseflow.llm.texts import Texts
from caseflow.operators.batches import Batches, map_batches
from caseflow.operators.joins import balanced_join, union_all
from caseflow.operators.sizing import get_shuffle_partitions
from caseflow.sources.workspace import keeping_only_result, materialize

# Matches ASCII letters and the Latin-1 range that contains the accented letters.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

WORDS_PER_BLOCK = 2_048
_NEAR_WORDS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z."""
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    words = deduplicate_by_key(docs, "doc_id", "text").select(
        "doc_id", F.explode(matches).alias("word")
    )
    lowercased = F.when(
        F.col("word").rlike("[A-Z]"),
        F.translate("word", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
    )
    return words.withColumn("word", F.coalesce(lowercased, "word"))


@keeping_only_result
def spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    block_words: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's occurrence count. Two of these words are neighbours if they differ by one inserted, deleted or
    substituted code point, and ``n_near`` counts a word's neighbours. ``form`` is the most frequent neighbour, with
    ties broken by code point order, and ``form_n`` is its count. Both are null unless that neighbour is at least
    ``ratio`` times as frequent as the word. ``root`` is the end of the chain of forms, or the word itself if it has
    no form.

    Every input row counts as one occurrence, including duplicates. Null words and other columns are ignored, words
    may have any length and script, and empty input gives empty output. ``block_words`` affects only how the work is
    partitioned.
    """
    if ratio <= 1:
        raise ValueError(
            f"a form must be more frequent than its variants, so the ratio cannot be {ratio}"
        )
    eligible_words = occurrences.select("word").where(F.length("word") >= min_length)
    vocabulary = materialize(
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )

    members = _assign_blocks(vocabulary, block_words)
    by_block = members.repartition(get_shuffle_partitions(members), "block")
    ranked = by_block.sortWithinPartitions("n_places", "block", F.desc("n"), "word")
    is_variant = F.max("best_n") >= ratio * F.max("n")
    words = materialize(
        union_all(
            [vocabulary, map_batches(ranked, _find_near_words, _NEAR_WORDS_SCHEMA)]
        )
        .groupBy("word")
        .agg(
            F.when(
                is_variant,
                F.min_by(
                    "best",
                    F.when(F.isnotnull("best"), F.struct(-F.col("best_n"), "best")),
                ),
            ).alias("form"),
            F.max("n").alias("n"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.when(is_variant, F.max("best_n")).alias("form_n"),
        )
    )
    with_roots = words.join(_resolve_roots(words), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _assign_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to every block where it may have a neighbour, with its substring in that range as ``middle``.

    ``size`` is the length of the shorter words in a block. A single-position range is not split further, because the
    size of the alphabet already bounds its block.
    """
    size = F.col("size")
    range_width = F.col("high") - F.col("low")
    suffix_length = F.greatest(size - F.col("high"), F.lit(0))
    block_key = F.concat_ws(
        " ",
        size,
        "low",
        "high",
        F.concat(F.left("word", "low"), F.right("word", suffix_length)),
    )
    middle = F.substring(
        "word", F.col("low") + 1, F.length("word") - F.col("low") - suffix_length
    )
    midpoint = F.expr("int((low + high) div 2)")
    subranges = F.array(
        F.struct("low", midpoint.alias("high")), F.struct(midpoint.alias("low"), "high")
    )

    with_size = vocabulary.withColumn(
        "size", F.explode(F.array(F.length("word"), F.length("word") - 1))
    )
    pending = with_size.withColumns({"low": F.lit(0), "high": size + 1})
    assigned = []
    while True:
        members = (
            pending.select("word", "n", "size", F.inline(subranges))
            .where(range_width > 0)
            .withColumn("block", block_key)
        )
        block_sizes = (
            members.where(range_width > 1)
            .groupBy("block")
            .agg(F.count("*").alias("n_rows"))
        )
        oversized = materialize(block_sizes.where(F.col("n_rows") > block_words))
        if oversized.isEmpty():
            break
        final_members, oversized_members = (
            balanced_join(
                members,
                oversized.select("block"),
                ["block"],
                how,
                ["word"],
                key_sizes=oversized,
            )
            for how in ("left_anti", "left_semi")
        )
        assigned.append(final_members)
        pending = materialize(oversized_members)
    is_longer = (F.length("word") > size).alias("is_longer")
    return union_all([*assigned, members]).select(
        "block",
        range_width.alias("n_places"),
        "word",
        "n",
        middle.alias("middle"),
        is_longer,
    )


def _find_near_words(batches: Batches) -> Batches:
    """Yield each word's neighbour count and top-ranked neighbour per block.

    The input must be sorted by range width, block and frequency rank.
    """
    for members in _align_batches_to_blocks(batches):
        block_sizes = np.diff(_block_offsets(members))
        members = members.filter(np.repeat(block_sizes > 1, block_sizes))
        widths = members["n_places"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(widths)), len(members)]
        ):
            group = members.slice(start, end - start)
            is_longer = group["is_longer"].to_numpy(zero_copy_only=False)
            letters = _build_letter_matrix(group["middle"])
            n_near, best_idx = find_one_edit_neighbours(
                letters, _block_offsets(group), is_longer, widths[start]
            )
            rows = np.flatnonzero(n_near)
            best = group.take(best_idx[rows])
            yield pa.record_batch(
                {
                    "word": group["word"].take(rows),
                    "n_near": n_near[rows],
                    "best": best["word"],
                    "best_n": best["n"],
                }
            )


def _align_batches_to_blocks(batches: Batches) -> Batches:
    """Rebatch the rows so that no block is split across batches."""
    carryover = []
    for batch in filter(len, batches):
        members = pa.concat_batches([*carryover, batch])
        last_block_start = _block_offsets(members)[-2]
        carryover = [members.slice(last_block_start)]
        yield members.slice(0, last_block_start)
    yield from carryover


def _block_offsets(members: pa.RecordBatch) -> np.ndarray:
    return counts_to_offsets(np.bincount(members["block"].dictionary_encode().indices))


def _build_letter_matrix(strings: pa.Array) -> np.ndarray:
    """Return a zero-padded matrix with one row per string, its code points dictionary-encoded starting from 1."""
    lengths = pc.utf8_length(strings).to_numpy()
    code_points = np.frombuffer(
        Texts.of(strings).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    letters = np.zeros((len(lengths), lengths.max() + 1), np.intp)
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = (
        np.unique(code_points, return_inverse=True)[1] + 1
    )
    return letters


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Find the root of each word that has a form by pointer doubling. Counts grow along a chain, so chains are short."""
    pointers = words.where(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = pointers.toDF("root", "further")
        joined = materialize(
            balanced_join(pointers, next_hops, ["root"], row_id=["word"])
        )
        pointers = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where(F.isnotnull("further")).isEmpty():
            return pointers
