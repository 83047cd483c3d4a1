"""Physical plans of the star builders: pruned scans, no Python, no Cartesian products."""

import contextlib
import io

from retailstar.operators import star
from retailstar.sources.tables import open_tables


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_star_plans_stay_in_the_jvm(spark, sf001):
    tables = open_tables(spark, sf001)
    for build in (star.fact_sale, star.dim_product, star.dim_customer, star.dim_branch, star.dim_employee):
        plan = _plan(build(tables))
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_unused_columns_are_not_read(spark, sf001):
    tables = open_tables(spark, sf001)
    plan = _plan(star.dim_employee(tables))
    employee_scan = [line for line in plan.split("\n") if "employee.parquet" in line][0]
    assert "gender" not in employee_scan
    fact_plan = _plan(star.fact_sale(tables))
    sale_scan = [line for line in fact_plan.split("\n") if "/sale.parquet" in line][0]
    assert "sold_at" not in sale_scan
    assert "isnotnull(id" in fact_plan.lower()


def test_incremental_filter_reaches_the_line_scan(spark, sf001):
    from pyspark.sql import functions as F

    tables = open_tables(spark, sf001)
    newer = tables.with_frames(sale=tables["sale"].where(F.col("id") > 1000))
    plan = _plan(star.fact_sale(newer))
    line_scan = [line for line in plan.split("\n") if "sale_item.parquet" in line][0]
    assert "GreaterThan(id_sale,1000)" in line_scan


def test_product_reports_sum_lines_before_the_product_join(spark, sf001):
    """With broadcasting off, no sale line is shuffled by product: a few rows per product are."""
    from retailstar.operators import reports

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reports.supplier_revenue(open_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = plan.split("Exchange hashpartitioning(id_product#")[1:]
    assert shuffles and all("partial_sum(quantity" in s.split("Exchange")[0] for s in shuffles)
