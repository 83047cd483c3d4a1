"""Each operator with a SQL statement returns what the statement returns on DuckDB."""

import pytest

from retailstar.operators import sql_statement, sql_statement_names
from retailstar.plans import customers, quality, reports, star

from frames import assert_same_rows, duckdb_over

JOBS = {
    "fact_sale": star.fact_sale,
    "dim_product": star.dim_product,
    "dim_customer": star.dim_customer,
    "dim_customer_corrected": star.dim_customer_corrected,
    "dim_branch": star.dim_branch,
    "sales_mart": star.sales_mart,
    "dim_employee": star.dim_employee,
    "district_geography": star.district_geography,
    "revenue_by_branch": reports.revenue_by_branch,
    "revenue_by_state": reports.revenue_by_state,
    "margin_by_product_group": reports.margin_by_product_group,
    "supplier_revenue": reports.supplier_revenue,
    "employee_sales_ranking": reports.employee_sales_ranking,
    "top_products_per_group": reports.top_products_per_group,
    "customer_lifetime_spend": reports.customer_lifetime_spend,
    "basket_size_distribution": reports.basket_size_distribution,
    "sales_by_marital_status_gender": reports.sales_by_marital_status_gender,
    "income_band_spend": reports.income_band_spend,
    "revenue_rollup_geography": reports.revenue_rollup_geography,
    "product_group_state_cube": reports.product_group_state_cube,
    "daily_revenue": reports.daily_revenue,
    "cumulative_branch_revenue": reports.cumulative_branch_revenue,
    "hour_of_day_profile": reports.hour_of_day_profile,
    "branch_month_over_month": reports.branch_month_over_month,
    "pareto_products": reports.pareto_products,
    "product_return_rate": reports.product_return_rate,
    "customer_cohort_retention": reports.customer_cohort_retention,
    "orphan_sale_items": quality.orphan_sale_items,
    "dangling_reference_report": quality.dangling_reference_report,
    "duplicate_sale_item_lines": quality.duplicate_sale_item_lines,
    "duplicate_parent_ids": quality.duplicate_parent_ids,
    "gender_code_profile": quality.gender_code_profile,
    "star_row_accounting": quality.star_row_accounting,
    "invalid_measure_lines": quality.invalid_measure_lines,
    "late_arriving_sales": quality.late_arriving_sales,
    "sales_without_lines": quality.sales_without_lines,
    "customers_without_sales": quality.customers_without_sales,
    "products_never_sold": quality.products_never_sold,
    "customer_purchase_gaps": customers.customer_purchase_gaps,
    "customer_rfm_scores": customers.customer_rfm_scores,
}


def test_every_statement_has_a_job():
    assert set(sql_statement_names()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql_statement(spark, data_dir, folder, name):
    if name not in sql_statement_names():
        pytest.skip("no SQL statement")
    root = f"{data_dir}/{folder}"
    expected = duckdb_over(root).execute(sql_statement(name))
    cols = [d[0] for d in expected.description]
    df = JOBS[name](spark, root)
    assert_same_rows(df, expected.fetchall(), columns=cols)
