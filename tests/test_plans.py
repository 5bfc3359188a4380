"""Physical plans: pruning, pushdown, no Python evaluation, and skew-safe shapes."""

from tessera.plans import api_logs, clicks, star


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_flagship_prunes_columns_and_runs_in_jvm(spark, sf_dir):
    df = star.monthly_revenue_by_product(spark, sf_dir)
    text = plan_text(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "l_orderkey:bigint,l_partkey:bigint,l_extendedprice:double,l_discount:double>" in text
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "l_shipdate" not in physical


def test_filters_reach_the_scan(spark, sf_dir):
    df = api_logs.read_logs(spark, sf_dir).where("app_id = 'MOBILE_SG'").select("event_type")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(app_id), EqualTo(app_id,MOBILE_SG)]" in text


def test_latest_per_user_has_no_window(spark, sf_dir):
    text = plan_text(clicks.click_latest_per_user(spark, sf_dir))
    assert "Window" not in text
    assert "PythonUDF" not in text
