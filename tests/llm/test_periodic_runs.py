"""Tests for periodic run detection against a brute-force search of every period and offset, using synthetic texts."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm.periodic_runs import (
    collapse_periodic_runs,
    find_periodic_runs,
    find_candidate_segments,
)
from caseflow.llm.queries import summarize_periodic_runs
from caseflow.llm.texts import Texts
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    random_text,
    with_duplicate_and_null_ids,
)
from tests.support import physical_plan, collect_sorted


def reference_periodic_runs(
    words: list, min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.array(
            [
                -1,
                *np.flatnonzero(word_ids[period:] != word_ids[:-period]),
                len(words) - period,
            ]
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_length, min_repeats * period)):
            min_periods.setdefault((int(breaks[i]) + 1, int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_periodic_runs(words: list, runs: list) -> list:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def expected_report_row(doc_id: int, words: list[bytes]) -> tuple:
    runs = reference_periodic_runs(words)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    kept_words = remove_periodic_runs(words, runs)
    digests = (
        sha256(serialized_runs.encode()).hexdigest(),
        sha256(b" ".join(kept_words)).hexdigest(),
    )
    return (
        doc_id,
        len(runs),
        *run_stats,
        *digests,
        len(words),
        len(words) - len(kept_words),
    )


def detect_runs(*texts: str, min_length: int = 6, min_repeats: int = 4) -> list[tuple]:
    words = Texts.of(pa.array(texts, pa.string())).words()
    return find_periodic_runs(
        words,
        find_candidate_segments(words, min_length, min_repeats),
        min_length,
        min_repeats,
    ).tolist()


def make_periodic_texts() -> dict[int, str | None]:
    rng = random.Random(3)
    passage = random_text(rng, 700)
    short_texts = {
        id_: text
        for id_, text in make_edge_case_texts().items()
        if len(text or "") < 10_000
    }
    texts = [
        "a a a a a",
        "a a a a a a",
        "x " + "a b " * 3 + "a y",
        "x " + "a b\n" * 4 + "y",
        "ha " * 6 + "and " + "ho " * 6,
        ("no " * 7 + "yes ") * 5,
        "a " * 6 + "b a " * 4,
        "A a " * 3,
        f"{passage} " * 4,
        f"{passage} " * 3 + passage.rpartition(" ")[0],
        *(" ".join(rng.choices("ab", k=400)) for _ in range(10)),
    ]
    return short_texts | dict(enumerate(texts, 5_000))


phrase_strategy = st.recursive(
    st.lists(st.sampled_from("abcd"), min_size=1, max_size=4),
    lambda part: st.builds(list.__mul__, part, st.integers(2, 6))
    | st.builds(list.__add__, part, part),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(phrase_strategy.map(lambda words: words[:300]), max_size=3),
    st.integers(1, 9),
    st.integers(3, 5),
)
def test_nested_and_overlapping_runs_respect_document_boundaries(
    texts, min_length, min_repeats
):
    expected, offset = [], 0
    for words in texts:
        expected += [
            (offset + start, *rest)
            for start, *rest in reference_periodic_runs(words, min_length, min_repeats)
        ]
        offset += len(words)
    assert (
        detect_runs(
            *map(" ".join, texts), min_length=min_length, min_repeats=min_repeats
        )
        == expected
    )


def test_iterative_splitting_isolates_periodic_segment():
    text = "p p q p q q one p q " + "a b " * 4 + "p two"
    segments = find_candidate_segments(Texts.of(pa.array([text])).words(), 6, 4)
    assert (segments.starts.tolist(), segments.lengths.tolist()) == ([9], [8])


def test_detection_is_exact_on_adversarial_splitting_and_fingerprint_inputs():
    rolling = [f"w{start + step}" for start in range(400) for step in range(4)]
    rolling[800:800] = ["w200"] * 9
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(2**14)]
    assert detect_runs(" ".join(rolling)) == reference_periodic_runs(rolling) != []
    assert detect_runs(" ".join(thue_morse)) == []


def test_very_long_texts_and_periods():
    phrase = " ".join(f"w{i}" for i in range(100_000))
    assert detect_runs("la " * 2_000_000) == [(0, 2_000_000, 1)]
    assert detect_runs("start " + f"{phrase} " * 5 + "w0 end") == [
        (1, 500_001, 100_000)
    ]


def test_report_matches_brute_force_on_edge_cases(spark):
    texts = make_periodic_texts()
    expected = sorted(
        expected_report_row(id_, (text or "").encode().split())
        for id_, text in texts.items()
    )
    assert (
        collect_sorted(
            summarize_periodic_runs(with_duplicate_and_null_ids(documents(texts)))
        )
        == expected
    )


def test_collapse_preserves_whitespace_in_remaining_text(spark):
    texts = {
        1: "Title\n\nbuy now buy now buy now buy now\tThe  end.",
        2: None,
        3: " plain\ntext ",
    }
    collapsed_df = collapse_periodic_runs(documents(texts).drop("lang"))
    assert collect_sorted(collapsed_df, "doc_id", "text") == [
        (1, "Title\n\nbuy now The  end."),
        (2, ""),
        (3, " plain\ntext "),
    ]


def test_collapse_does_not_shuffle(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    assert "Exchange" not in physical_plan(collapse_periodic_runs(docs))


def test_handles_empty_input_and_rejects_min_repeats_below_three(spark):
    assert summarize_periodic_runs(documents({})).collect() == []
    with pytest.raises(ValueError, match="three times"):
        collapse_periodic_runs(documents({}), min_repeats=2)
