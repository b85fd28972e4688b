"""Tests for heavy hitters and the fragment n-gram index against exact counts and brute-force substring search."""

import random

import pytest
from pyspark.sql import functions as F

from caseflow.operators import sizing
from caseflow.operators.fragments import build_gram_index
from caseflow.operators.heavy_hitters import heavy_hitters
from caseflow.operators.rules import RuleSet
from tests.support import make_df, physical_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


def test_finds_heavy_hitters_in_sorted_high_cardinality_input(spark):
    name_expr = "if(id % 2 = 0, 'task ' || (id div 600), 'note ' || id) AS name"
    df = spark.range(180_000, numPartitions=4).selectExpr(
        name_expr, "if(id > 9, repeat('x', 300), 'y') AS unit"
    )
    result = heavy_hitters(df.sortWithinPartitions("name"), ["name", "unit"])
    assert {f"task {number}" for number in range(300)} <= set(result.spellings["name"])
    assert len(result.spellings["name"]) <= 4 * 3_000
    assert (result.n_rows, result.spellings["unit"], result.key_sizes) == (
        180_000,
        ["y"],
        {},
    )


def test_empty_table_has_no_heavy_hitters():
    result = heavy_hitters(make_df("fila int, name string", []), ["name"], key="name")
    assert (result.n_rows, result.spellings, result.key_sizes) == (0, {"name": []}, {})


def make_fragment_rules(fragments: list[str]) -> RuleSet:
    return RuleSet(
        make_df(
            "group_rules",
            [(n, "contains", key, None, str(n)) for n, key in enumerate(fragments)],
        )
    )


def reference_first_match(fragments: list[str], name: str) -> str | None:
    return next(
        (
            str(rule_id)
            for rule_id, fragment in enumerate(fragments)
            if fragment in name
        ),
        None,
    )


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0], ids=["in place", "by join"])
@pytest.mark.parametrize(
    "last", [[], ["ñ", ""]], ids=["long fragments", "short and empty ones too"]
)
def test_highest_priority_fragment_matches_brute_force_search(
    monkeypatch, broadcast_bytes, last
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    fragments = [
        "".join(rng.choices("abñ %", k=rng.randint(3, 7))) for _ in range(150)
    ] + last
    names = {
        "".join(rng.choices("abñ %", k=rng.randint(0, 14))) for _ in range(500)
    } | {"z" * 20_000 + fragments[9]}
    matched, group = make_fragment_rules(fragments).with_fragment_match(
        make_df("tarea_norm string", zip(names))
    )
    expected = [
        (name, reference_first_match(fragments, name)) for name in sorted(names)
    ]
    assert collect_sorted(matched.select("tarea_norm", group)) == expected


def test_similar_fragments_are_indexed_by_distinct_ngrams(spark):
    fragment_expr = "'personal tecnico ' || id || ' de enlace' AS fragment"
    fragments = spark.range(1_000, 3_000).selectExpr(fragment_expr, "id AS outcome")
    assert (
        build_gram_index(fragments)
        .groupBy("gram")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 1
    )


def test_streaming_matches_batch_with_large_fragment_index(spark, tmp_path):
    rules = RuleSet(
        spark.range(25_000).selectExpr(
            "id AS rule_id",
            "'contains' AS rule_kind",
            "'paso ' || id || '.' AS task_key",
            "string(id) AS work_group",
        )
    )
    spark.range(50_000).selectExpr(
        "id", "'el paso ' || id || '. fin' AS tarea_norm"
    ).write.parquet(f"{tmp_path}/in")
    batch = spark.read.parquet(f"{tmp_path}/in")
    results = map(
        rules.with_fragment_match,
        (batch, spark.readStream.schema(batch.schema).parquet(f"{tmp_path}/in")),
    )
    batch_result, stream_result = (
        matched.select("id", group.alias("group")) for matched, group in results
    )
    writer = stream_result.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/out").awaitTermination()
    expected = [
        (number, str(number) if number < 25_000 else None) for number in range(50_000)
    ]
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/out"))
        == collect_sorted(batch_result)
        == expected
    )
    assert "paso 24999" not in physical_plan(batch_result)
