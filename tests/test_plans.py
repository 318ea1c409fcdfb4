"""Plan shape: no cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import inspect

import pytest

from adreach import jobs

EAGER = {"identity_clusters", "purchase_propensity_model", "spend_forecast_model", "uplift_model",
         "propensity_matched_lift", "household_segments", "feature_detail", "attach_household_features",
         "attach_individual_features"}
BATCH_QUERIES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and not name.endswith("_stream")
    and name not in EAGER
) + ["feature_detail"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_products_or_python_rows(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_flagship_prunes_columns_and_aggregates_before_joining(spark, data_dir):
    df = jobs.household_features(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    assert "received_at" not in plan
    assert plan.count("activity.parquet") == 1 and plan.count("purchases.parquet") == 1
    assert "partial_sum" in plan and "partial_max" in plan


def test_flagship_parses_dates_only_inside_aggregates(spark, data_dir):
    df = jobs.household_features(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_a_day_is_loaded_without_reading_other_days(spark, data_dir, scratch, capsys):
    import datetime as dt

    from pyspark.sql import functions as F

    from adreach.plans.daily_load import landed_on

    activity = spark.read.parquet(str(data_dir / "sf0.001" / "activity.parquet"))
    rows = landed_on(activity, dt.date(2021, 9, 10))
    rows.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(received_at" in pushed and "LessThan(received_at" in pushed
    assert rows.count() == activity.where(F.floor(F.unix_seconds("received_at") / 86400) == 18880).count() > 0
