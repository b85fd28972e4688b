"""Test that results stay exact and partitions stay balanced when one hot key holds a third of all rows."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.cli import discover_jobs
from caseflow.operators import joins, layout, ordering, sizing
from caseflow.plans.definitions import load_definition
from caseflow.sources import documents
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    physical_plan,
    run_sql,
    make_task,
    collect_sorted,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

ORDER_COLUMNS = ["position", "fila"]


@pytest.fixture(params=[0, None], ids=["hot key", "hot null"])
def rows(request, spark) -> DataFrame:
    """Build a skewed DataFrame whose hot-key rows tie on ``position``, leaving ``fila`` as the only tiebreaker."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(450_000).select(
        F.col("id").alias("fila"),
        F.when(is_hot, F.lit(request.param))
        .otherwise(F.col("id") % 1_000 + 1)
        .alias("key"),
        F.when(~is_hot, F.xxhash64("id") % 5).alias("position"),
    )


def has_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> bool:
    def compute_checksum(df: DataFrame) -> tuple:
        return tuple(
            df.agg(
                F.count("*"), F.sum(F.hash(F.to_json(F.struct(*actual_df.columns))))
            ).first()
        )

    return compute_checksum(actual_df) == compute_checksum(expected_df)


def reference_window(*keys: str):
    return Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, ORDER_COLUMNS))


def test_salted_join_is_exact_and_balanced(rows):
    facts_df = make_df(
        "key bigint, fact string",
        [(None, "null"), *((key, str(key)) for key in range(0, 1_000, 2))],
    )
    salted_df = joins.balanced_join(rows, facts_df, ["key"])
    unsalted_df = rows.join(
        facts_df.toDF("other", "fact"), F.col("key").eqNullSafe(F.col("other")), "left"
    )
    assert has_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df, "fact")
        < 0.2
        < 0.33
        < largest_partition_share(unsalted_df, "fact")
    )


@pytest.mark.parametrize("within", [(), ("key",)])
def test_with_row_number_is_exact_and_balanced(rows, within):
    numbered_df = ordering.with_row_number(rows, ORDER_COLUMNS, "number", within)
    assert has_same_rows(
        numbered_df,
        rows.withColumn("number", F.row_number().over(reference_window(*within))),
    )
    assert largest_partition_share(numbered_df, "number") < 0.25


def test_with_previous_row_is_exact_and_balanced(rows):
    lagged_df = ordering.with_previous_row(rows, ORDER_COLUMNS, ["key"])
    assert has_same_rows(
        lagged_df,
        rows.withColumn(
            "previous", F.lag(F.struct(*rows.columns)).over(reference_window("key"))
        ),
    )
    assert largest_partition_share(lagged_df, "previous") < 0.25


def test_with_previous_row_scans_input_once(rows):
    lagged_df = ordering.with_previous_row(rows, ORDER_COLUMNS, ["key"])
    assert physical_plan(lagged_df.agg(F.max("previous.fila"))).count("Range (") == 1


def test_has_hot_key_distinguishes_skewed_from_uniform_keys(rows):
    assert sizing.has_hot_key(rows, ["key"])
    assert not sizing.has_hot_key(rows.where("key > 0"), ["key"])


def test_facts_are_broadcast_only_within_threshold(spark, configure):
    left_df = spark.range(100).toDF("fila")
    facts_df = spark.range(1_000).toDF("fila")
    configure("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert "SortMergeJoin" not in physical_plan(
        joins.balanced_join(left_df, facts_df, ["fila"], "inner")
    )
    assert "_salt" in physical_plan(
        joins.balanced_join(left_df, facts_df, ["fila"], "inner", facts_bytes=2**30)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" in physical_plan(
        joins.balanced_join(left_df, facts_df, ["fila"], "inner", facts_bytes=2**30)
    )
    assert "SortMergeJoin" not in physical_plan(
        joins.balanced_join(left_df, facts_df, ["fila"], "inner", facts_bytes=8_000)
    )


def test_shard_count_scales_with_export_size():
    assert [documents.shard_count(n) for n in (0, 20_000, 20_001, 160_000)] == [
        1,
        1,
        2,
        11,
    ]
    assert documents.shard_count(10**12) == 50_000_017


def test_first_row_per_key_keeps_entire_row_and_sorts_nulls_last(spark):
    versions_df = make_df(
        "key int, position int, value string",
        [(1, None, "last"), (1, 2, None), (1, 3, "later")],
    )
    assert collect_sorted(
        ordering.first_row_per_key(versions_df, ["key"], ["position"])
    ) == [(1, 2, None)]


@pytest.mark.parametrize(
    "name",
    [
        "assign_groups",
        "backfill_month_ends",
        "case_cards",
        "case_detail",
        "check_personal_data",
        "export_tasks_payload",
        "group_handoffs",
        "headline_kpis",
        "quality_gate",
        "task_row_numbers",
        "weekly_refresh",
    ],
)
def test_job_matches_reference_sql_with_forced_salting_and_slicing(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(layout, "MAX_WHOLE_CASE_ROWS", 10)
    monkeypatch.setattr(sizing, "SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(sizing, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_SLICE", 3)
    monkeypatch.setattr(documents, "STEPS_PER_LINE", 7)
    monkeypatch.setattr(documents, "STEPS_PER_SHARD", 70)
    data_dir = write_inputs(tmp_path, **make_edge_case_tables(seed=1))
    assert_same_rows(
        discover_jobs()[name](spark, data_dir).toArrow(),
        run_sql(data_dir, load_definition(name)),
    )


def test_long_history_is_split_into_lines_within_one_shard(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(documents, "STEPS_PER_LINE", 7)
    monkeypatch.setattr(documents, "STEPS_PER_SHARD", 70)
    data_dir = write_inputs(
        tmp_path,
        permit_tasks=[make_task(n, case=10 if n < 150 else n) for n in range(200)],
    )
    discover_jobs()["export_tasks_payload"](spark, data_dir, f"{tmp_path}/out")
    export = documents.Export.read(spark, f"{tmp_path}/out/tasks_payload")
    assert collect_sorted(export.history(case_id=10), "step_no", "tarea_orden") == [
        (n + 1, n) for n in range(150)
    ]
    assert (
        collect_sorted(
            export.lines.where(F.col("value").startswith('{"id":10,')), "shard"
        )
        == [(10 % 3,)] * 22
    )
