"""Plan shape: filters and column pruning reach the scan, reports stay in the JVM."""

from __future__ import annotations

from pedalgrid.plans import reports as P
from pedalgrid.plans.gold import daily_query


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_daily_scan_pushes_filters_and_prunes_columns(spark, data_dir):
    plan = _plan(daily_query(spark, f"{data_dir}/sf0.001"))
    block = plan[plan.index("counter_readings"):]
    block = block[: block.index("ReadSchema")] + block[block.index("ReadSchema"):].splitlines()[0]
    assert "EqualTo(type,FIETSERS)" in block and "GreaterThanOrEqual(from" in block
    assert "ReadSchema: struct<site_id:bigint,direction:string,type:string,from:timestamp_ntz,amount:double>" in block


def test_reports_run_without_python_stages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("kpis", "rain_bin_summary", "weather_correlations", "top_directions", "station_totals"):
        plan = _plan(getattr(P, name)(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, name
