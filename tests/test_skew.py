from pyspark.sql import functions as F

from kiln.operators.skew import hot_keys, salted_join


def test_a_key_with_a_third_of_the_rows_is_salted_and_the_join_is_unchanged(spark):
    # One key holds a third of the big side; the rest are spread over many keys.
    big = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 97 + 1)
                                   .alias("k"), F.col("id").alias("v"))
    small = spark.range(98).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    hot = hot_keys(big, ["k"], min_rows=200).collect()
    assert [r.k for r in hot] == [0] and hot[0]["_salts"] == 5
    plain = sorted(big.join(small, "k").collect())
    salted = salted_join(big, small, ["k"], spread_by=["v"], min_rows=200)
    assert sorted(salted.select("k", "v", "w").collect()) == plain
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "xxhash64" in plan
