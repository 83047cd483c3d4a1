"""Data-quality checks on the source tables.

The star schema drops or multiplies rows silently: inner joins drop NULL and
dangling references, and repeated parent ids repeat rows. These checks measure
and quarantine what the star would hide. Child tables are first reduced to one
row per distinct key value (Spark combines map-side, so a hot key costs one row
per partition) and only then meet their parents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.recode import recode_gender
from retailstar.operators.star import district_geography, fact_sale
from retailstar.session import scratch_path
from retailstar.sources.parquet import stored_layer
from retailstar.sources.tables import Tables

# Every reference between the tables: (child table, child column, parent table).
# Parents named after a code list are the ref_code rows of that code_set.
REFERENCES = (
    ("city", "id_state", "state"),
    ("district", "id_city", "city"),
    ("district", "id_zone", "zone"),
    ("branch", "id_district", "district"),
    ("shopper", "id_district", "district"),
    ("shopper", "id_marital_status", "marital_status"),
    ("employee", "id_department", "department"),
    ("product", "id_product_group", "product_group"),
    ("product", "id_supplier", "provider"),
    ("sale", "id_customer", "shopper"),
    ("sale", "id_branch", "branch"),
    ("sale", "id_employee", "employee"),
    ("sale_item", "id_sale", "sale"),
    ("sale_item", "id_product", "product"),
)

# Tables with an id column, checked for repeated ids.
PARENT_TABLES = (
    "ref_code", "city", "district", "branch", "provider", "product", "shopper", "employee", "sale",
)


def parent_rows(tables: Tables, name: str) -> DataFrame:
    """A parent table by name; code list names resolve to their ref_code rows."""
    from retailstar.sources.tables import CODE_SETS

    return tables.code_list(name) if name in CODE_SETS else tables[name]


def parent_ids(tables: Tables, name: str) -> DataFrame:
    """The distinct ids of a parent table, as column ``__parent_id``."""
    return parent_rows(tables, name).select(F.col("id").alias("__parent_id")).distinct()


def _missing_ids(child: DataFrame, key: str, tables: Tables, parent: str) -> DataFrame:
    """The ids in ``key`` that the parent table lacks, stored: their size is known then, and few ids are joined without a shuffle."""
    ids = parent_ids(tables, parent)
    missing = child.select(key).where(F.col(key).isNotNull()).distinct().join(ids, F.col(key) == ids["__parent_id"], "left_anti")
    return stored_layer(missing, scratch_path(child.sparkSession, f"missing-{parent}"))


def orphan_sale_items(tables: Tables) -> DataFrame:
    """Sale lines whose sale or product does not exist, with the reason.

    The lines the fact drops without a trace; stored next to the fact they
    explain every line of sale_item that is not in it.
    """
    lines = tables["sale_item"].select("id_sale", "id_product", "quantity")
    out = lines
    for key, parent in (("id_sale", "sale"), ("id_product", "product")):
        out = out.join(_missing_ids(lines, key, tables, parent).withColumn(f"__no_{parent}", F.lit(True)), key, "left")
    no_sale = F.col("id_sale").isNull() | F.col("__no_sale").isNotNull()
    no_product = F.col("id_product").isNull() | F.col("__no_product").isNotNull()
    reason = (
        F.when(no_sale & no_product, "no_sale_no_product")
        .when(no_sale, "no_sale")
        .when(no_product, "no_product")
    )
    return out.where(no_sale | no_product).select("id_sale", "id_product", "quantity", reason.alias("reason"))


def _reference_counts(tables: Tables, child: str, column: str, parent: str) -> DataFrame:
    per_key = tables[child].groupBy(F.col(column).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
    ids = parent_ids(tables, parent).withColumn("__found", F.lit(True))
    joined = per_key.join(ids, per_key["__key"] == ids["__parent_id"], "left")
    dangling = F.col("__key").isNotNull() & F.col("__found").isNull()
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(dangling, F.col("__n"))), F.lit(0)).cast("bigint").alias("dangling_refs"),
        F.count(F.when(dangling, F.lit(1))).cast("bigint").alias("dangling_keys"),
    ).select(
        F.lit(child).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent).alias("parent_table"),
        "rows",
        "null_refs",
        "dangling_refs",
        "dangling_keys",
    )


def dangling_reference_report(tables: Tables) -> DataFrame:
    """NULL and dangling foreign keys for every reference between the tables.

    One small plan per reference: the child's key column alone is read (a
    columnar scan, so three references of one table cost about one scan of
    three columns), counted per distinct key, and joined to the parent's
    distinct ids, which Spark broadcasts while they are small.
    """
    parts = [_reference_counts(tables, c, col, p) for c, col, p in REFERENCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_sale_item_lines(tables: Tables) -> DataFrame:
    """Sale lines stored two or more times with identical values (NULL equals NULL)."""
    return (
        tables["sale_item"]
        .groupBy("id_sale", "id_product", "quantity")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_parent_ids(tables: Tables) -> DataFrame:
    """Ids occurring more than once in a parent table, with copies and versions.

    ``versions`` counts the distinct rows among the copies, comparing all
    columns with NULL equal to NULL: 1 means exact copies. Rows are first
    grouped on all their columns, then the much smaller result on the id.
    """
    parts = []
    for name in PARENT_TABLES:
        df = tables[name]
        keys = ["code_set", "id"] if name == "ref_code" else ["id"]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_id = per_row.groupBy(*keys).agg(
            F.sum("__n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions")
        )
        code_set = F.col("code_set") if name == "ref_code" else F.lit(None).cast("string")
        parts.append(
            per_id.where(F.col("copies") >= 2).select(
                F.lit(name).alias("table_name"),
                code_set.alias("code_set"),
                F.col("id").cast("bigint").alias("id"),
                "copies",
                "versions",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gender_code_profile(tables: Tables) -> DataFrame:
    """Raw gender codes of shoppers and employees with both recode presets."""
    parts = []
    for name in ("shopper", "employee"):
        counts = tables[name].groupBy(F.col("gender").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                "code",
                "rows",
                recode_gender("code", "as_written").alias("as_written"),
                recode_gender("code", "corrected").alias("corrected"),
            )
        )
    return parts[0].unionByName(parts[1])


def _multiplicity(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key value of a parent: how many output rows one match makes."""
    return df.groupBy(F.col(key).alias(f"__k_{name}")).agg(F.count(F.lit(1)).alias(f"__m_{name}"))


def _accounting(base: DataFrame, hops, star_table: str, base_table: str) -> DataFrame:
    """Rows kept and produced when ``base`` is inner-joined along ``hops``.

    ``hops`` lists (foreign key, parent multiplicity table, name). A base row is
    kept when every hop matches; it yields the product of the multiplicities.
    """
    out = base
    factor = F.lit(1).cast("bigint")
    kept = F.lit(True)
    for fk, mult, name in hops:
        out = out.join(mult, out[fk] == mult[f"__k_{name}"], "left")
        factor = factor * F.col(f"__m_{name}")
        kept = kept & F.col(f"__m_{name}").isNotNull()
    return out.agg(
        F.count(F.lit(1)).cast("bigint").alias("base_rows"),
        F.count(F.when(kept, F.lit(1))).cast("bigint").alias("kept_rows"),
        F.coalesce(F.sum(F.when(kept, factor)), F.lit(0)).cast("bigint").alias("output_rows"),
    ).select(
        F.lit(star_table).alias("star_table"),
        F.lit(base_table).alias("base_table"),
        "base_rows",
        "kept_rows",
        (F.col("base_rows") - F.col("kept_rows")).alias("dropped_rows"),
        "output_rows",
    )


def star_row_accounting(tables: Tables) -> DataFrame:
    """Rows of each star table's base that survive its joins, and the rows it yields.

    One pass over each base table: each parent is reduced to a row count per
    id, so the star tables themselves are never built.
    """
    def code(name: str) -> DataFrame:
        return _multiplicity(tables.code_list(name), "id", name)

    geo = _multiplicity(district_geography(tables), "district_key", "geo")
    parts = [
        _accounting(
            tables["sale_item"].select("id_sale", "id_product"),
            [("id_sale", _multiplicity(tables["sale"], "id", "sale"), "sale"),
             ("id_product", _multiplicity(tables["product"], "id", "product"), "product")],
            "fact_sale", "sale_item",
        ),
        _accounting(
            tables["product"].select("id_product_group", "id_supplier"),
            [("id_product_group", code("product_group"), "product_group"),
             ("id_supplier", _multiplicity(tables["provider"], "id", "provider"), "provider")],
            "dim_product", "product",
        ),
        _accounting(
            tables["shopper"].select("id_district", "id_marital_status"),
            [("id_district", geo, "geo"),
             ("id_marital_status", code("marital_status"), "marital_status")],
            "dim_customer", "shopper",
        ),
        _accounting(
            tables["branch"].select("id_district"),
            [("id_district", geo, "geo")],
            "dim_branch", "branch",
        ),
        _accounting(
            tables["employee"].select("id_department"),
            [("id_department", code("department"), "department")],
            "dim_employee", "employee",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Measure issues of fact lines, with the condition that flags each one.
MEASURE_ISSUES = (
    ("quantity_null", "quantity IS NULL"),
    ("quantity_negative", "quantity < 0"),
    ("quantity_zero", "quantity = 0"),
    ("cost_null", "cost_price IS NULL"),
    ("price_null", "sale_price IS NULL"),
    ("cost_above_price", "cost_price > sale_price"),
)


def invalid_measure_lines(tables: Tables) -> DataFrame:
    """Fact lines per measure issue; the fact itself keeps all of them."""
    fact = fact_sale(tables)
    counts = fact.agg(
        *[F.count(F.when(F.expr(cond), F.lit(1))).alias(name) for name, cond in MEASURE_ISSUES]
    )
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in MEASURE_ISSUES)
    return counts.selectExpr(f"stack({len(MEASURE_ISSUES)}, {stack}) AS (issue, lines)").select(
        "issue", F.col("lines").cast("bigint").alias("lines")
    )


# Sale ids per range when looking for late ones: what one window sorts.
ARRIVAL_RANGE = 1 << 16


def late_arriving_sales(tables: Tables, threshold_seconds: int = 3600) -> DataFrame:
    """Sales whose time is more than the threshold before that of an earlier-arrived sale.

    Lateness is the latest ``sold_at`` among sales with a smaller id minus the
    sale's own. Ids are cut into ranges of ``ARRIVAL_RANGE``. The latest time of
    all ranges before comes from one row per range, and the sales within a range
    are compared by a window, so the sales are shuffled once. Exact copies of a
    sale share id and time, so they cannot make each other late; they collapse
    after the filter.
    """
    sale = tables["sale"].select("id", "sold_at", F.floor(F.col("id") / ARRIVAL_RANGE).alias("range"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sale.groupBy("range").agg(F.max("sold_at").alias("latest")).select(
        "range", F.max("latest").over(earlier).alias("before")
    )
    within = Window.partitionBy("range").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    running = sale.withColumn("latest", F.max("sold_at").over(within)).join(ranges, "range")
    micros = F.unix_micros(F.greatest("latest", "before")) - F.unix_micros(F.col("sold_at"))
    late = running.where(micros > F.lit(threshold_seconds * 1_000_000))
    return late.select(
        "id", "sold_at", F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds")
    ).dropDuplicates(["id"])


def sales_without_lines(tables: Tables) -> DataFrame:
    """Sales with no line in sale_item; they produce nothing in the fact."""
    sale = tables["sale"].select("id", "id_customer", "id_branch", "sold_at")
    with_lines = tables["sale_item"].select(F.col("id_sale")).distinct()
    out = sale.join(with_lines, sale["id"] == with_lines["id_sale"], "left_anti")
    return out.dropDuplicates(["id"])


def customers_without_sales(tables: Tables) -> DataFrame:
    """Registered customer ids that never appear on a sale."""
    buyers = tables["sale"].select(F.col("id_customer")).distinct()
    ids = tables["shopper"].select("id").distinct()
    return ids.join(buyers, ids["id"] == buyers["id_customer"], "left_anti")


def products_never_sold(tables: Tables) -> DataFrame:
    """Catalogue products that appear in no fact line (lines of missing sales do not count)."""
    sales = tables["sale"].select(F.col("id").alias("__sid")).distinct()
    lines = tables["sale_item"].select("id_sale", "id_product")
    sold = (
        lines.join(sales, lines["id_sale"] == sales["__sid"], "left_semi")
        .select(F.col("id_product").alias("__sold"))
        .distinct()
    )
    product = tables["product"].select("id", "name", "id_product_group")
    return product.join(sold, product["id"] == sold["__sold"], "left_anti")
