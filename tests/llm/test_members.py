"""The membership filter passes every key and few others."""

from pyspark.sql import functions as F

from runlens.llm.members import possible_members


def test_all_keys_pass_and_few_others(spark):
    ids = spark.range(200_000).withColumn("part", F.col("id") % 7)
    holds = possible_members(ids.filter("id % 3 = 0"))
    found = ids.groupBy((F.col("id") % 3 == 0).alias("key")).agg(F.avg(holds("id", "part").cast("int")).alias("share"))
    share = {r.key: r.share for r in found.collect()}
    assert share[True] == 1 and share[False] < 0.01
    none = possible_members(ids.filter("false"))
    assert ids.filter(none("id", "part")).count() == 0
