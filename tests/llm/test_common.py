"""Helpers of the corpus operators."""

from pyspark.sql import functions as F

from tablegate.llm.common import may_be_in


def test_marks_keep_every_number_of_the_table_and_drop_most_others(spark):
    numbers = spark.range(-3000, 3000).select("id", F.xxhash64("id").alias("number"))
    table = numbers.filter("id % 3 = 0").select("number")
    kept = {r.id for r in numbers.filter(may_be_in(F.col("number"), table)).collect()}
    assert kept >= set(range(-3000, 3000, 3)) and len(kept) < 2100
    assert not numbers.filter(may_be_in(F.col("number"), table.limit(0))).count()
