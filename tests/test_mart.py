"""How the wide sales table is put together."""

from retailstar.operators.mart import sales_mart
from retailstar.sources.tables import open_tables


def test_lines_meet_small_tables_without_a_shuffle(spark, sf001):
    plan = sales_mart(open_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
