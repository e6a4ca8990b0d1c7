"""Results that must not depend on table size, text form or odd deliveries."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from tidewatch.operators.runs import export_audit_log
from tidewatch.plans.latest import is_json_object
from tidewatch.plans.sequences import positions_in_group


def test_positions_on_a_table_beyond_the_range_sample(spark):
    n = 400_000
    rows = spark.range(n).select((F.col("id") % 3).alias("g"), F.expr("id * 7919 % 1000003").alias("seq"))
    got = positions_in_group(rows, ["g"], ["seq"], partitions=8)
    expected = rows.selectExpr("g", "seq", "row_number() OVER (PARTITION BY g ORDER BY seq) - 1 AS expected")
    same = got.join(expected, ["g", "seq"]).where("position = expected").count()
    assert got.count() == n and same == n


def test_only_whole_json_objects_are_valid(spark):
    payloads = ['{"a":1}', ' {"a":{}} ', "{}", '{"a":1}}', '{"a":1} x', "{'a':1}", '{"a":', "[1]", "3", "", None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string")
    valid = {r.i for r in df.where(is_json_object(F.col("p"))).collect()}
    assert valid == {0, 1, 2}


def test_audit_export_keeps_microseconds_and_nulls(spark, tmp_path):
    at = dt.datetime(2026, 10, 2, 5, 12, 41, 967123)
    rows = spark.createDataFrame([(1, at, None)], "record_id long, logged_at timestamp, email string")
    export_audit_log(rows, dt.datetime(2026, 10, 1), f"{tmp_path}/log")
    (line,) = [r.value for r in spark.read.text(f"{tmp_path}/log").collect()]
    assert json.loads(line) == {"record_id": 1, "logged_at": "2026-10-02T05:12:41.967123Z", "email": None}
