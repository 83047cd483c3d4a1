"""Sales reports over the star schema.

Every report starts from the fact rows (``star.fact_sale``), repeats included.
``revenue`` sums the non-NULL ``amount_sale_price`` values and ``cost`` the
non-NULL ``amount_cost_price`` values; both are NULL when no value exists, which
is Spark's ``sum``. Large inputs are aggregated first, close to the scan, and
only the small aggregates meet the lookup tables: each sale has one store,
customer and employee, so per-sale and per-key partial aggregates add up
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.calendar import iso_weekday, utc_date, utc_hour, utc_month
from retailstar.operators.ordered import global_running
from retailstar.operators.star import dim_branch, dim_customer, fact_sale
from retailstar.session import shared_folder
from retailstar.sources.tables import Tables



def revenue():
    """Sum of the non-NULL sale amounts; NULL when there is none."""
    return F.sum("amount_sale_price")


def cost():
    """Sum of the non-NULL cost amounts; NULL when there is none."""
    return F.sum("amount_cost_price")


def fact_with_time(tables: Tables) -> DataFrame:
    """Fact rows with their sale's ``sold_at``."""
    return fact_sale(tables, extra_sale_columns=("sold_at",))


def product_sales(tables: Tables, *keys: str) -> DataFrame:
    """What the fact holds per product and the given sale columns: lines, quantities and amounts.

    The lines are counted and summed before they meet the product table, so a
    product on a large share of all lines is a few rows by then. Amounts follow
    exactly: a product's lines all have its prices. Columns: product_key,
    ``keys``, lines, quantity, sold_quantity, returned_quantity, return_lines,
    revenue, cost, id_product_group and id_supplier.
    """
    sale = tables["sale"].select(F.col("id").alias("__sale"), *keys)
    lines = tables["sale_item"].select("id_sale", "id_product", "quantity")
    quantity = F.col("quantity")
    sums = lines.join(sale, F.col("id_sale") == F.col("__sale")).groupBy("id_product", *keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(quantity).alias("quantity"),
        F.sum(F.when(quantity > 0, quantity)).alias("sold_quantity"),
        F.sum(F.when(quantity < 0, -quantity)).alias("returned_quantity"),
        F.count(F.when(quantity < 0, 1)).alias("return_lines"),
    )
    product = tables["product"].select(
        F.col("id").alias("product_key"), "cost_price", "sale_price", "id_product_group", "id_supplier"
    )
    return sums.join(product, sums["id_product"] == product["product_key"]).select(
        "*", (quantity * F.col("sale_price")).alias("revenue"), (quantity * F.col("cost_price")).alias("cost")
    ).drop("id_product", "sale_price", "cost_price")


def branch_states(tables: Tables) -> DataFrame:
    """Each store's state: branch → district → city → state row.

    A NULL or missing hop gives a NULL state. Copies of a state row count once;
    if one state id had several names the smallest is taken.
    """
    branch = tables["branch"].select(F.col("id").alias("branch_key"), "id_district")
    district = tables["district"].select(F.col("id").alias("__did"), "id_city")
    city = tables["city"].select(F.col("id").alias("__cid"), "id_state")
    state = (
        tables.code_list("state")
        .groupBy(F.col("id").alias("state_id"))
        .agg(F.min("name").alias("state_name"))
    )
    out = branch.join(district, branch["id_district"] == district["__did"], "left")
    out = out.join(city, out["id_city"] == city["__cid"], "left")
    out = out.join(state, out["id_state"] == state["state_id"], "left")
    return out.select("branch_key", "state_id", "state_name")


def revenue_by_branch(tables: Tables) -> DataFrame:
    """Sales, lines, quantity, revenue and cost per store (NULL store is a group)."""
    agg = fact_sale(tables).groupBy("branch_key").agg(
        F.countDistinct("sale_key").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        revenue().alias("revenue"),
        cost().alias("cost"),
    )
    names = tables["branch"].select(F.col("id").alias("__bid"), F.col("name").alias("branch_name"))
    out = agg.join(names, agg["branch_key"] == names["__bid"], "left")
    return out.select("branch_key", "branch_name", "sales", "lines", "quantity", "revenue", "cost")


def _per_branch(tables: Tables) -> DataFrame:
    """Distinct sales and revenue per store; the base of the geography reports."""
    return fact_sale(tables).groupBy("branch_key").agg(
        F.countDistinct("sale_key").alias("sales"), revenue().alias("revenue")
    )


def revenue_by_state(tables: Tables) -> DataFrame:
    """Revenue and distinct sales per state of the sale's store (NULL is a group)."""
    per_branch = _per_branch(tables)
    states = branch_states(tables)
    joined = per_branch.join(states, "branch_key", "left")
    return joined.groupBy("state_id").agg(
        F.first("state_name", ignorenulls=True).alias("state_name"),
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("revenue").alias("revenue"),
    ).select("state_id", "state_name", "sales", "revenue")


def margin_by_product_group(tables: Tables) -> DataFrame:
    """Revenue, cost and gross margin per product group id, as stored on the product."""
    # The margin is NULL, and left out, where either amount is.
    agg = product_sales(tables).groupBy(F.col("id_product_group").alias("product_group_id")).agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum(F.col("revenue") - F.col("cost")).alias("gross_margin"),
        F.sum(F.when(F.col("cost").isNotNull(), F.col("revenue"))).alias("__margin_base"),
    )
    names = (
        tables.code_list("product_group")
        .groupBy(F.col("id").alias("__gid"))
        .agg(F.min("name").alias("product_group_name"))
    )
    out = agg.join(names, agg["product_group_id"] == names["__gid"], "left")
    ratio = F.when(
        F.col("__margin_base").isNotNull() & (F.col("__margin_base") != 0),
        F.col("gross_margin") / F.col("__margin_base"),
    )
    return out.select(
        "product_group_id",
        "product_group_name",
        "lines",
        "revenue",
        "cost",
        "gross_margin",
        ratio.alias("margin_ratio"),
    )


def supplier_revenue(tables: Tables) -> DataFrame:
    """Revenue, lines and distinct products sold per supplier id."""
    agg = product_sales(tables).groupBy(F.col("id_supplier").alias("supplier_id")).agg(
        F.countDistinct("product_key").alias("products_sold"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
    )
    names = tables["provider"].select(F.col("id").alias("__sid"), F.col("name").alias("supplier_name"))
    out = agg.join(names, agg["supplier_id"] == names["__sid"], "left")
    return out.select("supplier_id", "supplier_name", "products_sold", "lines", "revenue")


def employee_sales_ranking(tables: Tables) -> DataFrame:
    """Employees ranked by revenue within their department (NULL revenue last)."""
    agg = fact_sale(tables).groupBy("employee_key").agg(
        F.countDistinct("sale_key").alias("sales"), revenue().alias("revenue")
    )
    employee = tables["employee"].select(F.col("id").alias("__eid"), F.col("id_department").alias("department_id"))
    out = agg.join(employee, agg["employee_key"] == employee["__eid"], "inner")
    w = Window.partitionBy("department_id").orderBy(F.col("revenue").desc_nulls_last())
    return out.select(
        "employee_key",
        "department_id",
        "sales",
        "revenue",
        F.rank().over(w).cast("int").alias("dept_rank"),
    )


def top_products_per_group(tables: Tables, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by revenue in each product group.

    The ``row_number() <= n`` filter lets Spark keep only ``n`` rows per group
    in every partition before the shuffle, so a large group costs no more than
    a small one.
    """
    per_product = (
        product_sales(tables)
        .groupBy("product_key")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    product = tables["product"].select(
        F.col("id").alias("__pid"), F.col("name").alias("product_name"), F.col("id_product_group").alias("product_group_id")
    )
    out = per_product.join(product, per_product["product_key"] == product["__pid"])
    w = Window.partitionBy("product_group_id").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    ranked = out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "product_group_id", F.col("rank").cast("int").alias("rank"), "product_key", "product_name", "revenue"
    )


def customer_lifetime_spend(tables: Tables) -> DataFrame:
    """Per customer: sales, lines, revenue and first and last purchase times."""
    fact = fact_with_time(tables).where(F.col("customer_key").isNotNull())
    return fact.groupBy("customer_key").agg(
        F.countDistinct("sale_key").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        revenue().alias("revenue"),
        F.min("sold_at").alias("first_sale_at"),
        F.max("sold_at").alias("last_sale_at"),
    )


def basket_size_distribution(tables: Tables) -> DataFrame:
    """Number of sales per count of fact lines in the sale."""
    per_sale = fact_sale(tables).groupBy("sale_key").agg(F.count(F.lit(1)).alias("lines_per_sale"))
    return per_sale.groupBy("lines_per_sale").agg(F.count(F.lit(1)).alias("sales"))


def _per_customer(tables: Tables) -> DataFrame:
    return fact_sale(tables).groupBy("customer_key").agg(revenue().alias("__revenue"))


def sales_by_marital_status_gender(tables: Tables) -> DataFrame:
    """Customers and revenue per (marital status, recoded gender) of the customer dimension.

    The fact is reduced to one row per customer before it meets the dimension;
    a customer with several dimension rows counts its revenue once per row.
    """
    per_customer = _per_customer(tables)
    dim = dim_customer(tables)
    joined = per_customer.join(dim, "customer_key", "inner")
    return joined.groupBy("marital_status", "gender").agg(
        F.countDistinct("customer_key").alias("customers"), F.sum("__revenue").alias("revenue")
    )


def income_band(income) -> F.Column:
    """Monthly income band of a customer."""
    return (
        F.when(income.isNull(), "unknown")
        .when(income < 1000, "0-1k")
        .when(income < 3000, "1k-3k")
        .when(income < 10000, "3k-10k")
        .otherwise("10k+")
    )


def income_band_spend(tables: Tables) -> DataFrame:
    """Customers and revenue per monthly income band of the customer dimension."""
    per_customer = _per_customer(tables)
    dim = dim_customer(tables).select("customer_key", income_band(F.col("income")).alias("income_band"))
    joined = per_customer.join(dim, "customer_key", "inner")
    agg = joined.groupBy("income_band").agg(
        F.countDistinct("customer_key").alias("customers"), F.sum("__revenue").alias("revenue")
    )
    return agg.withColumn("revenue_per_customer", F.col("revenue") / F.col("customers"))


def revenue_rollup_geography(tables: Tables) -> DataFrame:
    """Revenue and distinct sales by district, city, state and in total.

    Sales and revenue are first summed per store. A store's dimension rows
    multiply its revenue, while its sales count once per grouping row.
    """
    per_branch = _per_branch(tables)
    joined = per_branch.join(dim_branch(tables), "branch_key", "inner")
    # One row per store and geography: small, so it is stored once and the
    # four levels below read it instead of re-reading the fact.
    per_store = joined.groupBy("state_name", "city_name", "district_name", "branch_key").agg(
        F.sum("revenue").alias("revenue"), F.first("sales").alias("sales")
    )
    shared_folder(tables.spark)
    joined = per_store.checkpoint(eager=True)
    levels = [
        (3, ["state_name", "city_name", "district_name"]),
        (2, ["state_name", "city_name"]),
        (1, ["state_name"]),
        (0, []),
    ]
    parts = []
    for level, keys in levels:
        per_store = joined.groupBy(*keys, "branch_key").agg(
            F.sum("revenue").alias("__r"), F.first("sales").alias("__s")
        )
        agg = per_store.groupBy(*keys).agg(
            F.sum("__r").alias("revenue"), F.sum("__s").cast("bigint").alias("sales")
        )
        missing = [
            F.lit(None).cast("string").alias(k)
            for k in ("state_name", "city_name", "district_name")[len(keys):]
        ]
        parts.append(agg.select(F.lit(level).alias("level"), *keys, *missing, "revenue", "sales"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_group_state_cube(tables: Tables) -> DataFrame:
    """Lines and revenue over product group × store state, with every subtotal."""
    per_pair = (
        product_sales(tables, "id_branch")
        .groupBy("id_product_group", F.col("id_branch").alias("branch_key"))
        .agg(F.sum("lines").alias("__lines"), F.sum("revenue").alias("__revenue"))
    )
    states = branch_states(tables).select("branch_key", "state_id")
    joined = per_pair.join(states, "branch_key", "left").withColumnRenamed(
        "id_product_group", "product_group_id"
    )
    cube = joined.cube("product_group_id", "state_id").agg(
        F.grouping("product_group_id").alias("__g"),
        F.grouping("state_id").alias("__s"),
        F.sum("__lines").cast("bigint").alias("lines"),
        F.sum("__revenue").alias("revenue"),
    )
    return cube.select(
        (F.col("__g") == 0).alias("by_group"),
        (F.col("__s") == 0).alias("by_state"),
        "product_group_id",
        "state_id",
        "lines",
        "revenue",
    )


def daily_revenue(tables: Tables) -> DataFrame:
    """Distinct sales, lines and revenue per UTC calendar day."""
    fact = fact_with_time(tables)
    return fact.groupBy(utc_date("sold_at").alias("sale_date")).agg(
        F.countDistinct("sale_key").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
        revenue().alias("revenue"),
    )


def cumulative_branch_revenue(tables: Tables) -> DataFrame:
    """Daily revenue per store with its running total since the store's first day."""
    fact = fact_with_time(tables).where(F.col("branch_key").isNotNull())
    daily = fact.groupBy("branch_key", utc_date("sold_at").alias("sale_date")).agg(revenue().alias("revenue"))
    w = Window.partitionBy("branch_key").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w))


def hour_of_day_profile(tables: Tables) -> DataFrame:
    """Distinct sales and revenue by UTC weekday (1 = Monday) and hour."""
    fact = fact_with_time(tables)
    return fact.groupBy(
        iso_weekday(utc_date("sold_at")).alias("weekday"), utc_hour("sold_at").alias("hour")
    ).agg(F.countDistinct("sale_key").alias("sales"), revenue().alias("revenue"))


def branch_month_over_month(tables: Tables) -> DataFrame:
    """Monthly revenue per store and its growth over the calendar month before."""
    fact = fact_with_time(tables).where(F.col("branch_key").isNotNull())
    monthly = fact.groupBy("branch_key", utc_month("sold_at").alias("month")).agg(revenue().alias("revenue"))
    store = Window.partitionBy("branch_key").orderBy("month")
    # The row before is the month before only if no month lies between them.
    adjacent = F.lag("month").over(store) == F.add_months("month", -1)
    out = monthly.withColumn("prev_revenue", F.when(adjacent, F.lag("revenue").over(store)))
    growth = F.when(
        F.col("revenue").isNotNull() & F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue") / F.col("prev_revenue") - 1,
    )
    return out.select("branch_key", "month", "revenue", "prev_revenue", growth.alias("growth"))


def pareto_products(tables: Tables, share: float = 0.8) -> DataFrame:
    """The top products by revenue until they make ``share`` of all revenue.

    Ranks and running revenue come from ``global_running``, which spreads the
    ordered scan over range partitions instead of one task.
    """
    per_product = (
        product_sales(tables)
        .groupBy("product_key")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = global_running(
        per_product,
        [F.col("revenue").desc(), F.col("product_key").asc()],
        {"__running": ("sum", F.col("revenue"))},
        position="rank",
    )
    # The running revenue at the last rank is the total.
    total = ranked.agg(F.max_by("__running", "rank")).scalar()
    share_col = F.col("__running") / total
    preceding = (F.col("__running") - F.col("revenue")) / total
    return ranked.where(preceding < F.lit(share)).select(
        F.col("rank").cast("bigint").alias("rank"), "product_key", "revenue", share_col.alias("cumulative_share")
    )


def product_return_rate(tables: Tables) -> DataFrame:
    """Per product: lines, return lines (negative quantity), quantities sold and returned.

    ``return_rate`` is return lines over all lines of the product; zero and
    NULL quantities count as lines but neither as sales nor as returns.
    """
    agg = product_sales(tables).groupBy("product_key").agg(
        F.sum("lines").alias("lines"),
        F.sum("return_lines").alias("return_lines"),
        F.coalesce(F.sum("sold_quantity"), F.lit(0)).alias("sold_quantity"),
        F.coalesce(F.sum("returned_quantity"), F.lit(0)).alias("returned_quantity"),
    )
    return agg.withColumn("return_rate", F.col("return_lines") / F.col("lines"))


def customer_cohort_retention(tables: Tables) -> DataFrame:
    """Share of each monthly cohort of new customers still buying n months later.

    A customer's cohort is the UTC month of their first purchase. Fact rows
    are first reduced to one row per customer and active month, so a heavy
    customer costs at most one row per month.
    """
    fact = fact_with_time(tables).where(F.col("customer_key").isNotNull())
    active = fact.select("customer_key", utc_month("sold_at").alias("month")).distinct()
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    offset = F.months_between("month", "cohort_month").cast("int")
    counts = joined.groupBy("cohort_month", offset.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # All of a cohort buy in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    out = counts.withColumn("cohort_size", size)
    return out.select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )
