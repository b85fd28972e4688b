"""Test that the case summary sums durations exactly without high-precision decimal aggregation."""

from decimal import Decimal

from caseflow.operators.summary import case_summary
from caseflow.plans.inputs import Inputs
from tests.support import ts, physical_plan, make_task, collect_sorted, write_inputs


def test_durations_sum_as_integers_and_heavy_hitters_do_not_change_result(
    spark, tmp_path, configure
):
    configure("spark.sql.debug.maxToStringFields", "100")
    one_second_after_start = ts("2024-01-10 08:00:01")
    units = ["otra", "mesa DE ayuda", "Mesa de Ayuda "]
    tasks = [
        make_task(n, finalizatarea=one_second_after_start, estadosgc=unit)
        for n, unit in enumerate(units, 1)
    ]
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path, permit_tasks=[*tasks, make_task(4, case=2, finalizatarea=None)]
        ),
    )
    summary_df = case_summary(inputs.steps.rows)
    # A decimal sum would add an isEmpty flag to the aggregation buffer.
    assert "isEmpty#" not in physical_plan(summary_df)
    totals_df = summary_df.groupBy("tramite_id", "unit").sum("hours")
    assert collect_sorted(totals_df) == [
        (1, "Mesa de Ayuda", Decimal("0.0009")),
        (2, None, None),
    ]
    assert collect_sorted(
        case_summary(inputs.steps.rows, common=inputs.heavy_hitters)
    ) == collect_sorted(summary_df)
