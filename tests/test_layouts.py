"""Stored layouts of the fact: lookups read few files, and bucketed tables join without a shuffle."""

from collections import Counter, defaultdict

from retailstar.operators.incremental import fact_by_date
from retailstar.operators.star import fact_sale
from retailstar.plans import star
from retailstar.session import scratch_path
from retailstar.sources.tables import open_tables


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_lookups_read_few_files(spark, sf001):
    target = scratch_path(spark, "layout")
    for _ in range(2):  # a second run replaces the first copy
        got = star.fact_sale_lookup_layout(spark, sf001, target)
    columns = ("sale_key", "customer_key", "product_key", "quantity", "sale_date")
    assert _rows(got.drop("file_no")) == _rows(fact_by_date(open_tables(spark, sf001)).select(*columns))
    files = defaultdict(list)
    for row in got.collect():
        files[row.file_no].append(row)
    assert len(files) >= 64 and len(got.inputFiles()) == len(files)
    assert max(map(len, files.values())) <= 3 * got.count() / len(files)
    for column in ("customer_key", "product_key", "sale_date"):
        values = [[row[column] for row in rows if row[column] is not None] for rows in files.values()]
        spans = [(min(v), max(v)) for v in values if v]
        distinct = {x for v in values for x in v}
        held = sum(low <= x <= high for x in distinct for low, high in spans)
        assert held / len(distinct) / len(files) <= 0.35


def test_bucketed_tables_meet_without_a_shuffle(spark, sf001):
    got = star.fact_sale_bucketed(spark, sf001)
    assert _rows(got) == _rows(fact_sale(open_tables(spark, sf001)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = star.fact_sale_bucketed(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the join with the products moves rows: its two sides.
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange hashpartitioning") == 2
