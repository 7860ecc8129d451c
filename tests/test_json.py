"""JSON helpers.  All texts are made up for the test."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.functions.json import is_empty_object, json_object, once


def test_a_value_used_twice_is_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        calls.add(1)
        return n

    rows = spark.range(10).select(once(counted.asNondeterministic()("id"), lambda n: F.when(n % 2 == 0, n + n)).alias("n"))
    assert [r.n for r in rows.collect()] == [2 * i if i % 2 == 0 else None for i in range(10)]
    assert calls.value == 10


def test_fields_come_from_one_whole_object(spark):
    texts = ['{"a": 1, "b": {"c": [1]}}', '{"x": 1}', '{"a": 1} x', '{"a": 1},{"a": 2}', '[{"a": 1}]', "null", "{", None]
    table = spark.createDataFrame(list(enumerate(texts)), "seq int, text string")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    found = table.select("seq", json_object(F.col("text"), schema).alias("o"), is_empty_object(F.col("text")).alias("empty")).orderBy("seq").collect()
    assert [r.o and tuple(r.o) for r in found] == [("1", '{"c":[1]}'), (None, None)] + [None] * 6
    assert [r.empty for r in found] == [False, False] + [None] * 6
