"""Salted top-k against one window over each whole group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from gramweave.operators.ranking import top_k


def test_top_k_equals_plain_window_on_a_hot_group(spark):
    # Group 0 holds about two thirds of the rows; weights repeat so the
    # order needs its tie-breaking column.
    df = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(F.lit(0)).alias("label"),
        F.concat(F.lit("g"), F.col("id").cast("string")).alias("gram"),
        (F.col("id") % 50).cast("double").alias("weight"),
    )
    order = [F.col("weight").desc(), F.col("gram").asc()]
    got = top_k(df, ["label"], order, 20, salt="gram", buckets=16)
    w = Window.partitionBy("label").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 20")
    assert got.count() == want.count() == 7 * 20
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_top_k_keeps_small_groups_whole(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "c", None)], "label int, gram string, weight double")
    got = top_k(df, ["label"], [F.col("weight").desc(), F.col("gram").asc()], 5, salt="gram")
    assert sorted((r.label, r.gram, r["rank"]) for r in got.collect()) == [(1, "a", 2), (1, "b", 1), (2, "c", 1)]
