"""Bucketed tables: joins on the key leave the stored rows where they lie."""

from mesoframe.operators.bucketed import drop_entry, write_bucketed
from mesoframe.session import fresh_path, list_names


def test_a_join_on_the_key_does_not_shuffle_the_table(spark):
    path = fresh_path(spark, "bucketed")
    rows = spark.range(1000).selectExpr("id AS k", "id % 7 AS v")
    table = write_bucketed(rows, "bucketed_test", path, ["k"], 4)
    write_bucketed(rows.selectExpr("k + 1000 AS k", "v"), "bucketed_test", path, ["k"], 4, "append")
    assert len([n for n in list_names(spark, path) if n.endswith(".parquet")]) == 8
    table = spark.table("bucketed_test")
    fresh = spark.range(1990, 2010).withColumnRenamed("id", "k").join(table.hint("merge"), "k", "left_anti")
    assert fresh._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r["k"] for r in fresh.collect()) == list(range(2000, 2010))
    drop_entry(spark, "bucketed_test")
    assert spark.read.parquet(path).count() == 2000
