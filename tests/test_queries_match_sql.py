import pytest

from starcast.plans.catalog import QUERIES
from starcast.session import session_settings
from tests.helpers import assert_matches_sql, data_dir, physical_plan

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


def assert_scalable_plan(df):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan(df)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    # Every intermediate table and output is written, so patching `write` checks the plan of every step.
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: assert_scalable_plan(df) or original_write(df)),
    )
    result_df = QUERIES[name].run(spark, data_dir("sf0.001"))
    assert_matches_sql(result_df, QUERIES[name].sql, data_dir("sf0.001"))
    assert_scalable_plan(result_df)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data_without_broadcast_in_non_utc_time_zone(
    spark, spread_out, awkward_dir, name
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(
            QUERIES[name].run(spark, awkward_dir), QUERIES[name].sql, awkward_dir
        )
