"""Tests for incremental token counts and sequence packing, using full-text tokenization as the reference."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseflow.llm import encoding, packing, token_counts
from caseflow.llm.packing import assemble_sequences, pack_documents, with_copy_numbers
from caseflow.llm.queries import resolve_tokenizer_path
from caseflow.llm.round_robin import WeightedRoundRobin
from caseflow.llm.token_counts import apply_edits, count_tokens, with_edits
from caseflow.sources.workspace import materialize
from tests.llm.corpora import (
    make_edge_case_texts,
    make_documents_df,
    documents,
    random_text,
    with_duplicate_and_null_ids,
)
from tests.support import make_df, largest_partition_share, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")

EDITS_SCHEMA = "doc_id bigint, start bigint, length bigint, replacement string"
FRAGMENTS = [*"ab É1.,' \n\t  ́\x00\x1c語😀", "  ", "'s", "<|endoftext|>", "\x00| \x01"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{request.param}"


def reference_token_ids(tokenizer_path: str, corpus: dict) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in corpus.items()
    }


@pytest.mark.parametrize("remembered", [0, 10**6])
def test_encoding_distinct_pre_tokens_matches_full_text_encoding(
    spark, monkeypatch, path, remembered
):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED", remembered)
    rng = random.Random(0)
    corpus = dict(
        enumerate(
            [
                None,
                "",
                *(
                    "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25)))
                    for _ in range(2_000)
                ),
            ]
        )
    )
    encoder = encoding.broadcast_encoder(spark, path)()
    expected = list(reference_token_ids(path, corpus).values())
    batch = pa.record_batch({"text": list(corpus.values())})
    actual = []
    for batch_slice in batch[:2], batch[2:700], batch[700:]:
        (encoded,) = encoder.encode_batch(batch_slice)
        actual += [
            ids.tolist()
            for ids in np.split(
                encoded.ids, encoded.ids_before[encoded.first_pre_tokens[1:-1]]
            )
        ]
    assert actual == expected
    assert [encoder.encode(text or "") for text in corpus.values()] == expected


def test_token_counts_stay_correct_across_edit_rounds(path):
    rng = random.Random(0)
    corpus = make_edge_case_texts()
    counts_df = count_tokens(with_duplicate_and_null_ids(documents(corpus)), path)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == sorted(
        (doc_id, len(ids)) for doc_id, ids in reference_token_ids(path, corpus).items()
    )
    for _ in range(3):
        edits = []
        for doc_id, text in corpus.items():
            bounds = sorted(
                rng.sample(range(len(text or "") + 6), rng.choice([0, 2, 6])),
                reverse=True,
            )
            for end, start in zip(bounds[::2], bounds[1::2], strict=True):
                replacement = rng.choice(
                    ["", random_text(rng, 150), *rng.choices(FRAGMENTS, k=3)]
                )
                if start <= len(text or ""):
                    edits.append((doc_id, start, end - start, replacement))
                    corpus[doc_id] = (
                        (corpus[doc_id] or "")[:start]
                        + replacement
                        + (corpus[doc_id] or "")[end:]
                    )
        counts_df = materialize(
            apply_edits(with_edits(counts_df, make_df(EDITS_SCHEMA, edits)), path)
        )
        expected = sorted(
            (doc_id, corpus[doc_id], len(ids))
            for doc_id, ids in reference_token_ids(path, corpus).items()
        )
        assert collect_sorted(counts_df, "doc_id", "text", "n_tokens") == expected


def reference_apply_edits(text: str, edits: list[tuple]) -> str:
    parts, cursor = [], 0
    for start, length, replacement in sorted(
        (offset, length or 0, replacement or "")
        for offset, length, replacement in edits
        if offset is not None
    ):
        parts += text[cursor : max(start, cursor)], replacement
        cursor = max(start, start + length, cursor)
    return "".join(parts) + text[cursor:]


def test_overlapping_and_out_of_range_edits_preserve_count_tree_invariants(
    spark, monkeypatch, path
):
    monkeypatch.setattr(token_counts, "PRE_TOKENS_PER_LEAF", 2)
    rng = random.Random(0)
    encoder = encoding.broadcast_encoder(spark, path)()
    edits_type = pa.list_(
        pa.struct(
            {"start": pa.int64(), "length": pa.int64(), "replacement": pa.string()}
        )
    )

    def sample_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 5, 80])))

    def sample_int() -> int | None:
        return rng.choice(
            [None, 2**63 - 1, -(2**63), 0, *rng.choices(range(-3, 90), k=8)]
        )

    corpus = {doc_id: sample_text() for doc_id in range(300)}
    (encoded,) = encoder.encode_batch(
        pa.record_batch({"doc_id": list(corpus), "text": list(corpus.values())})
    )
    batch = token_counts._with_count_trees(encoded)
    for max_edits in 5, 0, 1, 5:
        edits = [
            [
                (sample_int(), sample_int(), sample_text() or None)
                for _ in range(rng.randint(0, max_edits))
            ]
            for _ in corpus
        ]
        corpus = {
            doc_id: reference_apply_edits(text, edits[doc_id])
            for doc_id, text in corpus.items()
        }
        edits_with_nulls = pa.array(
            [[*doc_edits, None] for doc_edits in edits], edits_type
        )
        batch = token_counts._apply_edits_to_rows(
            batch.append_column("edits", edits_with_nulls), encoder
        ).select(batch.column_names)
        assert batch["text"].to_pylist() == list(corpus.values())
        assert batch["n_tokens"].to_pylist() == list(
            map(len, reference_token_ids(path, corpus).values())
        )
        for sums in batch["char_sums"].to_pylist() + batch["token_sums"].to_pylist():
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_small_edit_reencodes_only_a_small_span():
    counts_df = count_tokens(
        documents({1: random_text(random.Random(0), 20_000)}), resolve_tokenizer_path()
    )
    edited_df = apply_edits(
        with_edits(counts_df, make_df(EDITS_SCHEMA, [(1, 50_000, 3, "new words")])),
        resolve_tokenizer_path(),
    )
    assert 0 < edited_df.first().n_chars_encoded < 300


def test_invalid_edits_are_clipped_or_ignored():
    edits = [(1, -5, 6, "A"), (1, 2, 3, None), (1, 3, 4, "B"), (1, 99, None, "C")]
    edits += [edits[-1], (1, None, 1, "D"), (None, 0, 1, "E"), (3, 0, 1, "F")]
    counts_df = count_tokens(
        documents({1: "0123456789", 2: None}), resolve_tokenizer_path()
    )
    edited_df = apply_edits(
        with_edits(counts_df, make_df(EDITS_SCHEMA, edits)), resolve_tokenizer_path()
    )
    assert collect_sorted(edited_df, "doc_id", "text") == [(1, "A1B789C"), (2, None)]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(1, 300), st.integers(1, 9)), min_size=1, max_size=9),
    st.integers(1, 40),
)
def test_independently_scheduled_ranges_fill_windows_with_bounded_deficits(
    queues, window
):
    schedule = WeightedRoundRobin(*np.array(queues).T)
    total = schedule.sizes.sum()
    range_size = 5 * window
    allocations = np.vstack(
        [
            schedule.turns(start, min(start + range_size, total), window)
            for start in range(0, total, range_size)
        ]
    )
    assert (allocations >= 0).all() and (
        allocations.sum(axis=0) == schedule.sizes
    ).all()
    assert (allocations[:-1].sum(axis=1) == window).all()
    served = np.cumsum(allocations, axis=0)
    assert abs(served - schedule.owed(served.sum(axis=1))).max() < 3


def reference_deficit_schedule(sizes: list[int], weights: list[int]) -> list[list[int]]:
    """Return cumulative counts per queue after each token, serving the non-empty queue with the largest deficit."""
    served = [0] * len(sizes)
    deficits = [0.0] * len(sizes)
    history = []
    while active_queues := [
        queue for queue, size in enumerate(sizes) if served[queue] < size
    ]:
        for queue in active_queues:
            deficits[queue] += weights[queue] / sum(
                weights[other] for other in active_queues
            )
        next_queue = max(active_queues, key=deficits.__getitem__)
        deficits[next_queue] -= 1
        served[next_queue] += 1
        history.append(served.copy())
    return history


@pytest.mark.parametrize("seed", range(5))
def test_independently_scheduled_ranges_approximate_sequential_round_robin(seed):
    rng = np.random.default_rng(seed)
    window = 16
    range_size = 48
    schedule = WeightedRoundRobin(rng.integers(1, 400, 6), rng.integers(1, 9, 6))
    total = schedule.sizes.sum()
    allocations = np.vstack(
        [
            schedule.turns(start, min(start + range_size, total), window)
            for start in range(0, total, range_size)
        ]
    )
    served = np.cumsum(allocations, axis=0)
    sequential = reference_deficit_schedule([*schedule.sizes], [*schedule.weights])
    # The two schedulers round deficits at different steps, which can shift a token in either direction.
    assert abs(served - np.array(sequential)[served.sum(axis=1) - 1]).max() <= 2


def test_packed_chunks_are_contiguous_and_preserve_source_proportions(
    monkeypatch, as_if_huge
):
    monkeypatch.setattr(packing, "WINDOWS_PER_STRETCH", 50)
    corpus = make_edge_case_texts()
    chunks = pack_documents(
        documents(corpus), resolve_tokenizer_path(), end_id=1, window=500
    ).collect()
    token_ids = defaultdict(list)
    seq_lengths = Counter()
    source_counts = defaultdict(Counter)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(token_ids[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length > 0
        )
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*ids, 1]
        for doc_id, ids in reference_token_ids(resolve_tokenizer_path(), corpus).items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[
            chunk.sequence_id
        ] and chunk.doc_tokens == len(token_ids[chunk.doc_id])
        seq_lengths[chunk.sequence_id] += chunk.length
        source_counts[chunk.source][chunk.sequence_id] += chunk.length
    full_seq_ids = range(seq_lengths.total() // 500)
    assert all(seq_lengths[seq_id] == 500 for seq_id in full_seq_ids)
    assert all(
        abs(counts[seq_id] - 500 * counts.total() / seq_lengths.total()) < 3
        for counts in source_counts.values()
        for seq_id in full_seq_ids
    )


def test_weights_apply_until_source_is_exhausted():
    docs_df = make_documents_df(
        [(1, "a " * 29, None, "rare", None), (2, "a " * 99, None, None, None)]
    )
    chunks_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(),
        1,
        window=20,
        weights={"rare": 3, None: 1, "absent": 5},
    )
    assert collect_sorted(
        chunks_df.where("source = 'rare'"), "sequence_id", "length"
    ) == [(0, 15), (1, 15)]


def test_duplicate_rows_are_packed_as_copies_and_small_sources_share_a_queue():
    rows = [(1, "a a", None, "x", None)] * 2 + [
        (2, None, None, "y", None),
        (3, "", None, "z", None),
        (None,) * 5,
    ]
    chunks_df = pack_documents(
        make_documents_df(rows), resolve_tokenizer_path(), 1, window=16, max_queues=1
    )
    assert collect_sorted(chunks_df, "doc_id", "copy", "length") == [
        (1, 0, 3),
        (1, 1, 3),
        (2, 0, 1),
        (3, 0, 1),
    ]


def test_many_sources_each_stay_within_one_document_of_target_share(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "string(id % 1000) AS source", "'a a' AS text"
    )
    chunks_df = pack_documents(
        docs_df, resolve_tokenizer_path(), 1, window=2_000
    ).select("sequence_id", "source", "length")
    allocations = np.zeros((60, 1_000))
    for seq_id, source, length in chunks_df.collect():
        allocations[seq_id, int(source)] += length
    assert abs(allocations.cumsum(axis=0) - 2 * np.arange(1, 61)[:, None]).max() <= 4


def test_copy_numbering_spreads_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(60_000).selectExpr(
        "7L AS doc_id", "string(NULL) AS source", "0L AS digest", "id AS row"
    )
    numbered_df = with_copy_numbers(df)
    assert numbered_df.where("copy = row").count() == 60_000
    assert largest_partition_share(numbered_df, "copy") < 0.5


def test_packs_every_occurrence_of_skewed_doc_id(spark):
    docs_df = spark.range(45_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "if(id % 2 = 0, 'x', NULL) AS source"
    )
    chunks_df = pack_documents(
        docs_df.selectExpr("*", "'' AS text"), resolve_tokenizer_path(), 1
    )
    expected = [(0, copy) for copy in range(15_000)] + [
        (doc_id, 0) for doc_id in range(45_000) if doc_id % 3
    ]
    assert collect_sorted(chunks_df, "doc_id", "copy") == expected


@pytest.mark.parametrize(
    ("n_words", "last"), [(11, [320] * 3 + [1]), (10, [320] * 2 + [1] + [9] * 5)]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(n_words, last):
    chunks_df = pack_documents(
        documents({1: "a " * n_words}), resolve_tokenizer_path(), 1, window=8
    )
    sequences = collect_sorted(
        assemble_sequences(chunks_df, window=8, pad_id=9), "sequence_id", "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in sequences] == [
        [320] * 8,
        last,
    ]


def test_empty_tables():
    counts_df = count_tokens(documents({}), resolve_tokenizer_path())
    assert (
        apply_edits(
            with_edits(counts_df, make_df(EDITS_SCHEMA, [])), resolve_tokenizer_path()
        ).collect()
        == []
    )
    assert pack_documents(documents({}), resolve_tokenizer_path(), 1).collect() == []
