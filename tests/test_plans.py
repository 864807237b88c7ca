"""Physical plans: native expressions only, pruned scans, lines reduced before joins, no rescans."""

from __future__ import annotations

import contextlib
import io

from stockpulse.plans import publish, series
from stockpulse.plans.inputs import Landed


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_series_stay_in_the_jvm(spark, tiny):
    for job in (series.units_sold, series.open_sales_amount, series.units_sold_by_category,
                series.open_work_orders):
        df = job(spark, tiny)
        df.collect()
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "[codegen id" in plan


def test_scan_reads_only_the_needed_nested_fields(spark, tiny):
    plan = plan_of(series.units_sold(spark, tiny))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines
    read = schema_lines[0]
    assert "quantity" in read and "date" in read
    for unused in ("description", "linenumber", "customer", "number", "fetched_at"):
        assert unused not in read


def test_lines_are_reduced_before_they_meet_the_item_dimension(spark, tiny):
    logical = series.units_sold_by_category(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    join = logical[logical.index("Join Inner"):]
    assert "Aggregate [date" in join and "ResolvedHint" not in join


def test_points_are_derived_from_reduced_tables_without_rescans(spark, tiny):
    points = publish.compute_points(Landed(spark, tiny))
    plan = plan_of(points)
    locations = [line for line in plan.splitlines() if line.startswith("Location")]
    assert locations
    assert not any(tiny in line for line in locations)
