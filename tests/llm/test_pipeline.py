"""Tests that each pipeline stage consumes the previous stage's output and handles edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from caseflow.llm.corpus import read_corpus_table
from caseflow.llm.queries import resolve_tokenizer_path
from caseflow.sources.workspace import materialize
from tests.llm.corpora import make_documents_df
from tests.llm.test_queries import read_column_by_id
from tests.llm.test_text_dedup import (
    reference_substring_dedup,
    reference_duplicate_groups,
    split_words,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import collect_sorted


def test_each_stage_consumes_previous_stage_output(spark, medium_data, monkeypatch):
    stage_inputs = []
    expected_dtypes = read_corpus_table(spark, medium_data, "documents").dtypes

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.dtypes == expected_dtypes
            stage_inputs.append(collect_sorted(docs, "doc_id", "text"))
            return stage(spark, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, medium_data)
    (_, filtered, deduped, trimmed), mixed = (
        map(dict, stage_inputs[:4]),
        stage_inputs[4],
    )

    labels = read_column_by_id(medium_data, "labels", "quality")
    assert sum(
        (id_ in filtered) == label for id_, label in labels.items()
    ) >= 0.99 * len(labels)
    assert (
        deduped
        == {
            id_: filtered[id_]
            for id_, _, group in reference_duplicate_groups(filtered, 5, 80)
            if id_ == group
        }
        != filtered
    )
    for id_, (kept_bytes, spans) in reference_substring_dedup(deduped, 100).items():
        assert (id_ in trimmed) == bool(kept_bytes) and 0 <= len(kept_bytes) - len(
            trimmed.get(id_, "").encode()
        ) <= 6 * len(spans)
    assert set(mixed) <= set(trimmed.items()) and max(Counter(mixed).values()) == 2
    n_words, n_mixed_words = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (trimmed.items(), mixed)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_words, rel=0.02)
    token_ids = reference_token_ids(resolve_tokenizer_path(), trimmed)
    packed_lengths = collect_sorted(
        pieces_df.groupBy("doc_id", "copy").sum("length").drop("copy")
    )
    assert packed_lengths == [(id_, len(token_ids[id_]) + 1) for id_, _ in mixed]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", None),
        ("ngram_jaccard_join", [1, 2, 3]),
        ("suffix_array_dedup", [1, 2, 3]),
        ("source_mixing", [3, 4, 4]),
        ("packing", [1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_data, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    text = " ".join(map(str, range(60)))
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (4, text, None, None, 5),
    ]
    rows += [(3, text, "en", "b", None)] * 2
    result_df = materialize(
        stage(spark, make_documents_df([*rows, (None, text, "en", "b", 1)]), small_data)
    )
    ids = [id_ for (id_,) in collect_sorted(result_df, "doc_id")]
    assert ids == (kept or sorted({1, 2, 3, 4}.intersection(ids)))
    assert name == "packing" or set(collect_sorted(result_df)) <= set(rows)
    assert stage(spark, make_documents_df([]), small_data).count() == 0
