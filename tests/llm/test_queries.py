"""Tests for the built-in jobs on the sample corpus, against brute-force results or held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from caseflow.llm import queries
from caseflow.llm.__main__ import main
from caseflow.llm.mixing import Mixture
from caseflow.llm.quality import QualityModel
from caseflow.llm.suffix_dedup import remove_later_copies
from caseflow.llm.token_counts import count_tokens
from tests.llm.corpora import documents
from tests.llm.test_language_model import reference_add_one_scores, tokenize
from tests.llm.test_mixing import assert_targets_match_cyclic_weights
from tests.llm.test_text_dedup import (
    reference_substring_dedup,
    reference_duplicate_groups,
    split_words,
    reference_word_dedup,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import make_df, collect_sorted
from tests.test_retries import drop_shuffle_output, get_shuffle_statuses


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def corpus(medium_data) -> dict[int, str]:
    return read_column_by_id(medium_data, "documents", "text")


def test_near_duplicate_groups(spark, medium_data, corpus):
    assert collect_sorted(
        queries.near_duplicate_groups(spark, medium_data)
    ) == reference_duplicate_groups(corpus, 4, 85)


def test_repeated_passages(spark, medium_data, corpus):
    assert collect_sorted(queries.repeated_passages(spark, medium_data)) == sorted(
        (
            id_,
            n_words := len(split_words(corpus[id_])),
            n_words - len(kept_words),
            sha256(b" ".join(kept_words)).hexdigest(),
        )
        for id_, kept_words in reference_word_dedup(corpus, 35).items()
    )


def test_later_copies(spark, medium_data, corpus):
    assert collect_sorted(queries.later_copies(spark, medium_data)) == sorted(
        (
            id_,
            n_bytes := len(corpus[id_].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for id_, (kept_bytes, spans) in reference_substring_dedup(corpus, 100).items()
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("job", [queries.repeated_passages, queries.source_mixture])
def test_job_recovers_from_partial_shuffle_output_loss(spark, small_data, job):
    result_df = job(spark, small_data)
    existing_shuffles = set(get_shuffle_statuses(spark))
    expected = collect_sorted(result_df)
    assert drop_shuffle_output(spark, spared=existing_shuffles) > 0
    assert collect_sorted(result_df) == expected


# About 6% of the sample documents labelled toxic are junk text with no abusive words remaining.
@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold", "least"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.9),
        (queries.quality_scores, "quality", 4, 2, 0.98),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_documents(
    spark, large_data, job, label, n_folds, fold, least
):
    labels = read_column_by_id(large_data, "labels", label)
    rows = job(spark, large_data).collect()
    assert len(rows) == pq.read_metadata(f"{large_data}/documents.parquet").num_rows
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for true_label in 0, 1:
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert np.mean([row.predicted == true_label for row in held_out]) > least


def test_packed_pieces(spark, medium_data, corpus):
    token_ids = {
        id_: np.array([*tokens, 1], "<u4")
        for id_, tokens in reference_token_ids(
            queries.resolve_tokenizer_path(), corpus
        ).items()
    }
    pieces = queries.packed_pieces(spark, medium_data).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    spans = sorted(
        (2048 * piece.sequence_id + piece.offset, piece.length) for piece in pieces
    )
    assert [0, *map(sum, spans)] == [
        *(start for start, _ in spans),
        sum(map(len, token_ids.values())),
    ]


def test_language_model_scores(spark, medium_data, corpus):
    train_texts = [
        text for id_, text in corpus.items() if zlib.crc32(str(id_).encode()) % 7 != 2
    ]
    scores_df = queries.language_model_scores(spark, medium_data)
    assert collect_sorted(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score"
    ) == reference_add_one_scores(train_texts, corpus)
    assert set(collect_sorted(scores_df, "train_tokens")) == {
        (sum(len(tokenize(text)) for text in train_texts),)
    }
    held_out = scores_df.where("held_out").collect()
    assert len(held_out) == len(corpus) - len(train_texts)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_output_column_overrides_passthrough_column_with_same_name(spark):
    docs = documents({1: "some words"})
    mixture = Mixture(
        docs,
        make_df("doc_id bigint, epoch int, shard bigint, position int", [(1, 0, 7, 0)]),
    )
    results = {
        "score": QualityModel(np.zeros(128), 1).score(docs, keep=("score", "count")),
        "spans": remove_later_copies(docs, keep=("spans", "count", "count")),
        "n_tokens": count_tokens(
            docs, queries.resolve_tokenizer_path(), keep=("n_tokens", "count")
        ),
        "shard": mixture.documents(docs, keep=("shard", "count")),
    }
    actual = [
        collect_sorted(result_df, name, "count") for name, result_df in results.items()
    ]
    assert actual == [[(0.5, "x")], [([], "x")], [(2, "x")], [(7, "x")]]


def test_source_mixture_cli(spark, medium_data, tmp_path):
    main(["source_mixture", medium_data, f"{tmp_path}/result"])
    assert_targets_match_cyclic_weights(
        spark.read.parquet(f"{tmp_path}/result").collect()
    )


def test_embedding_neighbours(spark, large_data):
    embeddings = read_column_by_id(large_data, "embeddings", "embedding")
    ids = np.array([*embeddings])
    vectors = np.array([*embeddings.values()])
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    expected = {
        (ids[row], id_)
        for row in np.flatnonzero(ids % 20 == 0)
        for id_ in ids[np.argsort(-scores[row])[:20]]
    }
    actual = collect_sorted(
        queries.embedding_neighbours(spark, large_data), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.93 * len(expected)
