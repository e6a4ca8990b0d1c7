"""Leaf flattening: paths, positions, empty containers and value text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewatch.operators.records import flatten_records, float_text

ODD_DOUBLES = [0.0, -0.0, 1.0, -3.0, 0.5, 0.1, 12345678.5, 1e-05, 1.5e-07, 2.5e20, 1e16, 123.456, -0.0001,
               1e15 + 0.5]


def test_float_text_matches_python_repr(spark):
    df = spark.createDataFrame([(v,) for v in ODD_DOUBLES], "x double")
    got = [r[0] for r in df.select(float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in ODD_DOUBLES]


def test_flatten_nested_struct_and_lists(spark):
    schema = ("id string, s struct<a:int,b:array<string>,t:timestamp,f:boolean>, "
              "l array<struct<n:string,v:double>>, m map<string,string>")
    rows = [
        ("x", {"a": 1, "b": ["p", None, "q"], "t": dt.datetime(2026, 1, 2, 3, 4, 5), "f": False},
         [{"n": "k", "v": 2.0}, {"n": None, "v": None}], {"z": "1"}),
        ("empty", {"a": None, "b": [], "t": None, "f": None}, [], {}),
        ("nulls", None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in flatten_records(df, "id", ["s", "l", "m"]).collect())
    assert got == sorted([
        ("x", "s_a", "1"), ("x", "s_b_0", "p"), ("x", "s_b_2", "q"),
        ("x", "s_t", "2026-01-02 03:04:05"), ("x", "s_f", "false"),
        ("x", "l_0_n", "k"), ("x", "l_0_v", "2.0"), ("x", "m_z", "1"),
    ])
