"""Every output with reference SQL equals it, on the small tables and on the odd tables."""

import pytest
from pyspark.sql import functions as F

from frames import diff, duck, duck_rows, same, spark_rows
from tradelake.operators import outliers
from tradelake.plans import outputs, reference_sql, runs

NAMES = sorted(reference_sql.QUERIES)
# The odd tables (nulls, repeated rows and keys) run every landing-level output
# and the facts and views most exposed to repeats.
ODD_NAMES = [n for n in NAMES if n in {
    "latest_file_per_period", "bronze_landing_listing", "target_period", "common_history_start",
    "month_calendar", "report_page_filter", "report_table_locate", "report_detail_rows",
    "report_control_total", "direction_unpivot", "port_contract", "fx_contract",
    "fx_payload_flatten", "trade_contract", "trade_payload_flatten", "locale_number_normalize",
    "sheet_resolve", "state_rows", "crop_contract", "crosswalk_load", "quality_scorecard",
    "coverage_gate", "fact_trade_fx", "fact_crop_origin", "trade_balance", "country_rank",
    "volume_mover_rank", "top_states"}]


@pytest.fixture(scope="module")
def small_duck(small_root):
    return duck(small_root)


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_root, small_duck, name):
    got = spark_rows(getattr(outputs, name)(spark, small_root))
    want = duck_rows(small_duck, reference_sql.QUERIES[name])
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("name", ODD_NAMES)
def test_odd_tables(spark, odd_root, odd_duck, name):
    got = spark_rows(getattr(outputs, name)(spark, odd_root))
    want = duck_rows(odd_duck, reference_sql.QUERIES[name])
    assert same(got, want), diff(got, want)


@pytest.mark.parametrize("name", sorted(reference_sql.RUNS))
def test_runs(spark, small_root, small_duck, name):
    got = spark_rows(getattr(runs, name)(spark, small_root), digits=2)
    want = duck_rows(small_duck, reference_sql.RUNS[name], digits=2)
    assert same(got, want), diff(got, want)


def test_medians_of_large_and_odd_groups(spark):
    """Made-up groups: 60,000 values with one very frequent one, even and odd counts, null groups."""
    rows = spark.range(60_000).selectExpr("'big' AS g", "if(id % 3 = 0, 7.5, hash(id) / 1e6) AS x").unionByName(
        spark.createDataFrame([("even", 1.0), ("even", 4.0), ("one", 2.0), (None, 1.0), (None, 1.0), (None, 9.0)],
                              "g string, x double"))
    got = {r.g: r.median for r in outliers.exact_medians(rows, ["g"], "x").collect()}
    assert got == {r.g: r.m for r in rows.groupBy("g").agg(F.median("x").alias("m")).collect()}
