"""Tables that refer to one another: their profile, their keys and the stand-ins drawn from it."""

from __future__ import annotations

import uuid
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from standin.functions.keys import permuted, unique_key
from standin.functions.patterns import UnsupportedPattern
from standin.plans import related_jobs as J
from standin.plans.related import RelatedTable, generate_related, profile_related
from standin.schema import CATEGORICAL, PROFILE_SCHEMA


@pytest.fixture(scope="module")
def profile(spark, root):
    return J.order_tables_profile(spark, root).persist()


@pytest.fixture(scope="module")
def lines(spark, root):
    return J.generated_order_lines(spark, root).toPandas()


def test_profile_matches_sql(profile, root):
    con = duckdb.connect()
    for name in ("customer", "orders", "lineitem"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    columns = ["table_name", "field_name", "value_type", "value_string", "value_numeric", "value_date", "weight"]
    got = Counter(tuple(r) for r in profile.where("value_type != 'CONTINUOUS'").select(columns).collect())
    assert got == Counter(con.execute(J.ORDER_TABLES_PROFILE_SQL).fetchall())
    percentiles = profile.where("value_type = 'CONTINUOUS'").collect()
    assert {r["field_name"] for r in percentiles} == {"c_acctbal", "o_totalprice", "l_extendedprice"}
    assert all(len(r["value_numeric_array"]) == 98 and r["weight"] is None for r in percentiles)


def test_keys_cannot_be_profiled(spark, root):
    table = RelatedTable("customer", ("c_custkey",), {"c_custkey": CATEGORICAL})
    with pytest.raises(ValueError, match="c_custkey"):
        profile_related(spark, root, [table], "unused/store")


def test_generated_tables_join(lines, profile, root, spark):
    assert lines["c_custkey"].nunique() == spark.read.parquet(f"{root}/customer.parquet").count()
    assert not lines.duplicated(["o_orderkey", "l_linenumber"]).any()
    assert not set(lines["c_custkey"]) & set(lines["o_orderkey"])
    for key in ("c_custkey", "o_orderkey"):
        assert lines[key].str.fullmatch(J.KEY_PATTERN).all()
    for key, constant in (("c_custkey", ["c_nationkey", "c_mktsegment", "c_acctbal"]), ("o_orderkey", ["c_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"])):
        assert (lines.groupby(key)[constant].nunique(dropna=False) == 1).all().all()
    numbers = lines.groupby("o_orderkey")["l_linenumber"]
    assert (numbers.min() == 1).all() and (numbers.max() == numbers.count()).all()
    held = profile.where("weight > 0").collect()
    for field in ("c_mktsegment", "o_orderstatus", "o_orderpriority", "l_returnflag", "l_linestatus"):
        assert set(lines[field]) <= {r["value_string"] for r in held if r["field_name"] == field}
    for field in ("o_orderdate", "l_shipdate"):
        assert set(lines[field]) <= {r["value_date"] for r in held if r["field_name"] == field}
    for r in profile.where("value_type = 'CONTINUOUS'").collect():
        assert lines[r["field_name"]].between(r["value_numeric_array"][0], r["value_numeric_array"][-1]).all()


def test_rows_without_children_are_written(spark, tmp_path):
    """Half of the parents have no child, a quarter have two, the others far more than one step unfolds."""
    weights = [(0.0, 2.0), (2.0, 1.0), (25_000.0, 1.0)]
    rows = [("b", "b_key", "RELATIONSHIP", "a_key", n, None, None, None, w, None) for n, w in weights]
    profile = spark.createDataFrame(rows, PROFILE_SCHEMA)
    tables = [
        RelatedTable("a", ("a_key",), {}, key_pattern="K[A-F0-9]{40}", schema="a_key string, missing string"),
        RelatedTable("b", ("a_key", "b_key"), {}, ("a_key",), "a_key", "a", schema="a_key string, b_key bigint"),
    ]
    made = generate_related(spark, profile, tables, 200, f"{tmp_path}/made", 3)
    parents = {r["a_key"]: r["missing"] for r in made["a"].collect()}
    children = {r["a_key"]: (r["n"], r["last"]) for r in made["b"].groupBy("a_key").agg(F.count("*").alias("n"), F.max("b_key").alias("last")).collect()}
    assert len(parents) == 200 and set(parents.values()) == {None}
    assert set(children) < set(parents) and set(children.values()) == {(2, 2), (25_000, 25_000)}
    assert 50 < len(children) < 150


def test_keys_never_repeat(spark):
    numbers = spark.range(20_000).select("id", permuted(F.col("id"), 1, "s").alias("own"), permuted(F.lit((1 << 62) - 1) - F.col("id"), 1, "s").alias("last"))
    both = numbers.select(F.explode(F.array("own", "last")).alias("n"))
    assert both.distinct().count() == 40_000 and both.where(f"n < 0 or n >= {1 << 62}").isEmpty()
    keys = spark.range(300).crossJoin(spark.range(100).withColumnRenamed("id", "other"))
    keys = keys.select(unique_key("A-[a-z0-9]{24}([xyz]{4})", ["id", "other"], 5, "k").alias("k"))
    assert keys.distinct().count() == 30_000
    assert keys.where(~F.col("k").rlike(r"\AA-[a-z0-9]{24}[xyz]{4}\z")).isEmpty()
    for pattern in ("[a-z]{12}", "(a|bc){90}", "[a-z]+"):
        with pytest.raises(UnsupportedPattern):
            unique_key(pattern, ["id"], 5, "k")
