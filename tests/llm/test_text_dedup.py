"""Tests for the Jaccard join and word- and byte-level substring deduplication against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseflow.llm import buckets, jaccard_join, suffix_dedup, texts
from caseflow.llm.arrays import records
from caseflow.llm.jaccard_join import jaccard_groups
from caseflow.llm.spans import SPAN_DTYPE
from caseflow.llm.substring_dedup import remove_repeated_passages, window_lengths
from caseflow.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from caseflow.llm.suffix_dedup import remove_later_copies
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    mutate_text,
    random_text,
    with_duplicate_and_null_ids,
)
from tests.support import collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def small_pieces(monkeypatch):
    """Lower size limits so small corpora exercise chunking, bucket streaming, tiling and oversized buckets."""
    monkeypatch.setattr(texts, "CHUNK_BYTES", 6_000)
    monkeypatch.setattr(buckets, "_PIECE_BYTES", 4_000)
    monkeypatch.setattr(jaccard_join, "DOCUMENTS_PER_TILE", 8)
    monkeypatch.setattr(suffix_dedup, "SEGMENTS_PER_BUCKET", 6)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def reference_duplicate_groups(corpus: dict, n: int, threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in corpus.items():
        words = [word.lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }
    group_ids = {doc_id: doc_id for doc_id in corpus}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id]) for doc_id in corpus
    )


def reference_word_dedup(corpus: dict, window: int) -> dict[int, list[bytes]]:
    doc_words = {doc_id: split_words(text) for doc_id, text in corpus.items()}
    doc_ngrams = {
        doc_id: [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        for doc_id, words in doc_words.items()
    }
    counts = Counter(ngram for ngrams in doc_ngrams.values() for ngram in ngrams)
    deduplicated = {}
    for doc_id, ngrams in doc_ngrams.items():
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(doc_words[doc_id]) if i not in removed
        ]
    return deduplicated


def reference_substring_dedup(
    corpus: dict, min_length: int
) -> dict[int, tuple[bytes, list[tuple]]]:
    """Return the retained bytes and removed spans for each document."""
    seen, result = set(), {}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if data[i : i + min_length] in seen:
                removal_mask[i : i + min_length] = b"\1" * min_length
            seen.add(data[i : i + min_length])
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = retained, [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ]
    return result


def test_jaccard_groups_match_all_pairs_comparison(small_pieces, as_if_huge):
    corpus = make_edge_case_texts()
    assert collect_sorted(
        jaccard_groups(with_duplicate_and_null_ids(documents(corpus)), 4, 85)
    ) == reference_duplicate_groups(corpus, 4, 85)


def test_groups_near_duplicates_when_original_is_missing():
    rng = random.Random(2)
    original = random_text(rng, 120)
    corpus = {
        doc_id: mutate_text(rng, original, rng.choice([1, 2, 2, 3]))
        for doc_id in range(150)
    }
    assert collect_sorted(
        jaccard_groups(documents(corpus))
    ) == reference_duplicate_groups(corpus, 5, 80)


def test_similarity_threshold_is_inclusive():
    corpus = {1: "a b c d e", 2: "a b c d", 3: "v w x y", 4: "v w x"}
    assert collect_sorted(jaccard_groups(documents(corpus), n=1, percent=80)) == [
        (1, 5, 1),
        (2, 4, 1),
        (3, 4, 3),
        (4, 3, 4),
    ]


def test_window_lengths_double_up_to_the_target():
    assert [window_lengths(window, 8) for window in (35, 64, 5)] == [
        [9, 18, 35],
        [8, 16, 32, 64],
        [5],
    ]


@pytest.mark.parametrize(("window", "fan_out"), [(35, 512), (3, 2)])
def test_removes_all_occurrences_of_repeated_windows(
    small_pieces, monkeypatch, window, fan_out
):
    monkeypatch.setattr(buckets, "FAN_OUT", fan_out)
    corpus = make_edge_case_texts()
    rows = remove_repeated_passages(
        with_duplicate_and_null_ids(documents(corpus)), window
    ).collect()
    actual = sorted((row.doc_id, split_words(row.text)) for row in rows)
    assert actual == sorted(reference_word_dedup(corpus, window).items())
    for row in rows:
        assert (
            row.n_words
            == len(split_words(corpus[row.doc_id]))
            == row.n_removed + len(split_words(row.text))
        )
        assert row.n_removed or row.text == (corpus[row.doc_id] or "")


def test_doubling_stops_when_no_candidates_remain():
    shared = random_text(random.Random(0), 12)
    cleaned_df = remove_repeated_passages(
        documents({1: f"a {shared} b", 2: f"c {shared} d"}), window=70
    )
    assert collect_sorted(cleaned_df, "doc_id", "n_removed") == [(1, 0), (2, 0)]


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=14, max_size=90).map(bytes),
    st.integers(1, 14),
)
def test_longest_previous_factors_match_brute_force(data, depth):
    suffixes = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(suffixes)), depth
    )
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)
    expected = [
        max((len(commonprefix([suffix, prev])) for prev in suffixes[:i]), default=0)
        for i, suffix in enumerate(suffixes)
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


@pytest.mark.parametrize(("length", "fan_out"), [(100, 512), (25, 20)])
def test_suffix_dedup_keeps_only_first_occurrence(
    small_pieces, monkeypatch, length, fan_out
):
    monkeypatch.setattr(buckets, "FAN_OUT", fan_out)
    corpus = make_edge_case_texts()
    rows = remove_later_copies(
        with_duplicate_and_null_ids(documents(corpus)), length
    ).collect()
    actual = sorted(
        (row.doc_id, (bytes(row.kept), list(map(tuple, row.spans)))) for row in rows
    )
    assert actual == sorted(reference_substring_dedup(corpus, length).items())
    assert all(
        row.n_bytes
        == row.n_removed + len(row.kept)
        == len((corpus[row.doc_id] or "").encode())
        for row in rows
    )


def test_footer_repeated_in_many_contexts_does_not_skew_partitions():
    rng = random.Random(8)
    processor = suffix_dedup._SuffixProcessor(100)
    n_parts = 2_000
    footer = random_text(rng, 40).encode()[:110]
    text = np.array(
        [
            [*rng.randbytes(6), *footer, *bytes(processor.width - 116)]
            for _ in range(4_000)
        ],
        np.uint8,
    )
    segments = records(
        processor.segment, doc=np.arange(4_000)[::-1], marks=2**17 - 1, text=text
    )
    block = buckets.pack_by_bucket_range(
        segments, np.zeros(4_000, np.int64)
    ).append_column("n_parts", [n_parts])
    resolved_spans, repartitioned = processor.deal_out(8, [block])
    assert max(repartitioned["n_records"].to_pylist()) < 3 * np.median(
        repartitioned["n_records"]
    )
    assert set(
        np.concatenate([*buckets.unpack_blocks(resolved_spans, SPAN_DTYPE)])["doc"]
    ) == set(range(1, 4_000))


def test_whole_characters_option_removes_partially_matched_character():
    cleaned_df = remove_later_copies(
        documents({1: "abcdefé", 2: "Zabcdefè!"}),
        6,
        whole_characters=True,
        keep=["source"],
    )
    assert collect_sorted(cleaned_df, "kept", "source") == [
        (b"Z!", "books"),
        ("abcdefé".encode(), "web"),
    ]


def test_hot_key_is_spread_across_buckets():
    rows = records(np.dtype(buckets.KEYED_RECORD_FIELDS), doc=np.arange(10_000), key=7)
    assert max(buckets.pack_keyed_records(rows, 20)["n_records"].to_pylist()) < 600


@pytest.mark.parametrize(
    "operator", [jaccard_groups, remove_repeated_passages, remove_later_copies]
)
@pytest.mark.parametrize("corpus", [{}, {1: None, 2: ""}], ids=["no rows", "no text"])
def test_handles_empty_tables_and_missing_text(operator, corpus):
    assert collect_sorted(operator(documents(corpus)), "doc_id") == [
        (doc_id,) for doc_id in corpus
    ]
