"""Bucketed link tables: same results, fewer shuffles."""

from __future__ import annotations

from adreach.plans.household import household_features
from adreach.settings import DEFAULT_CAMPAIGN
from adreach.sources.tables import load_inputs, load_inputs_with_bucketed_links, publish_bucketed_links


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_bucketed_links_give_the_same_table_with_fewer_shuffles(spark, data_dir, scratch):
    base = str(data_dir / "odd")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        database = f"links_{scratch.name.replace('-', '_')}"
        publish_bucketed_links(spark, base, database, 8, location=str(scratch / "warehouse"))
        plain = household_features(load_inputs(spark, base), DEFAULT_CAMPAIGN)
        bucketed = household_features(load_inputs_with_bucketed_links(spark, base, database), DEFAULT_CAMPAIGN)
        assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, bucketed.collect()))
        assert _exchanges(bucketed) < _exchanges(plain)
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)


def test_session_setting_points_every_job_at_the_bucketed_links(spark, data_dir, scratch):
    from adreach import jobs
    from adreach.sources.tables import LINKS_DATABASE_CONF

    base = str(data_dir / "sf0.001")
    database = f"links_{scratch.name.replace('-', '_')}"
    publish_bucketed_links(spark, base, database, 8, location=str(scratch / "warehouse"))
    plain = sorted(map(tuple, jobs.exposure_count(spark, base).collect()))
    spark.conf.set(LINKS_DATABASE_CONF, database)
    try:
        bucketed = jobs.exposure_count(spark, base)
        plan = bucketed._jdf.queryExecution().executedPlan().toString()
        assert f"{database}.cookie_ind" in plan or "Bucketed: true" in plan
        assert sorted(map(tuple, bucketed.collect())) == plain
    finally:
        spark.conf.unset(LINKS_DATABASE_CONF)
