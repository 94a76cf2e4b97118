"""Jobs over the order tables, which have no preset: customers, their orders and the orders' lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from standin.operators.profile import month_summary
from standin.plans.related import RelatedTable, generate_related, profile_related
from standin.schema import CATEGORICAL, CONTINUOUS, DATE, DISCRETE
from standin.sources.storage import fresh_dir
from standin.sources.tables import read_table, table_path

SEED = 20240401
KEY_PATTERN = "TEST[0-9A-Za-z]{28}"


CUSTOMER = RelatedTable(
    "customer",
    ("c_custkey",),
    {"c_nationkey": DISCRETE, "c_mktsegment": CATEGORICAL, "c_acctbal": CONTINUOUS},
    key_pattern=KEY_PATTERN,
    schema="c_custkey string, c_nationkey int, c_mktsegment string, c_acctbal double",
)
ORDERS = RelatedTable(
    "orders",
    ("o_orderkey",),
    {"o_orderstatus": CATEGORICAL, "o_totalprice": CONTINUOUS, "o_orderdate": "MONTH", "o_orderpriority": CATEGORICAL},
    ("o_custkey",),
    "o_custkey",
    "customer",
    KEY_PATTERN,
    "o_orderkey string, o_custkey string, o_orderstatus string, o_totalprice double, o_orderdate date, o_orderpriority string",
)
LINEITEM = RelatedTable(
    "lineitem",
    ("l_orderkey", "l_linenumber"),
    {"l_quantity": DISCRETE, "l_extendedprice": CONTINUOUS, "l_returnflag": CATEGORICAL, "l_linestatus": CATEGORICAL, "l_shipdate": "MONTH"},
    ("l_orderkey", "l_partkey", "l_suppkey"),
    "l_orderkey",
    "orders",
    schema="l_orderkey string, l_linenumber int, l_quantity double, l_extendedprice double, l_returnflag string, l_linestatus string, l_shipdate date",
)
ORDER_TABLES = [CUSTOMER, ORDERS, LINEITEM]


def _database(spark: SparkSession, name: str) -> str:
    """A new database of the catalog, for one run; its tables lie in the session's shared folder."""
    database = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_dir(spark, name)}'")
    return database


def named_order_tables(spark: SparkSession, root: str) -> str:
    """Give the order tables names in a new database, without copying them, and return its name."""
    database = _database(spark, "orders_source")
    for table in ORDER_TABLES:
        spark.catalog.createTable(f"{database}.{table.name}", table_path(root, table.name), "parquet")
    return database


def order_tables_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile of customers, orders and lines: safe values by kind, months of dates, and all four foreign keys."""
    return profile_related(spark, named_order_tables(spark, root), ORDER_TABLES, fresh_dir(spark, "order-profile"), {"MONTH": month_summary()})


def generated_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Generate customers, orders and lines as tables of a new database, as many customers as there are, and join them."""
    profile = order_tables_profile(spark, root)
    customers = read_table(spark, root, "customer").count()
    made = generate_related(spark, profile, ORDER_TABLES, customers, _database(spark, "orders_standin"), SEED, {"MONTH": DATE})
    orders = made["orders"].join(made["customer"], made["orders"]["o_custkey"] == made["customer"]["c_custkey"])
    lines = made["lineitem"].join(orders, made["lineitem"]["l_orderkey"] == orders["o_orderkey"])
    return lines.drop("o_custkey", "l_orderkey").select(*[c for t in ORDER_TABLES for c in made[t.name].columns if c not in ("o_custkey", "l_orderkey")])


ORDER_TABLES_PROFILE_SQL = """
WITH counted AS (
  SELECT 'customer' AS table_name, 'c_mktsegment' AS field_name, 'CATEGORICAL' AS value_type, c_mktsegment AS value_string, NULL::DOUBLE AS value_numeric, NULL::DATE AS value_date, COUNT(*) AS n FROM customer GROUP BY ALL
  UNION ALL SELECT 'customer', 'c_nationkey', 'DISCRETE', NULL, c_nationkey::DOUBLE, NULL, COUNT(*) FROM customer GROUP BY ALL
  UNION ALL SELECT 'orders', 'o_orderstatus', 'CATEGORICAL', o_orderstatus, NULL, NULL, COUNT(*) FROM orders GROUP BY ALL
  UNION ALL SELECT 'orders', 'o_orderpriority', 'CATEGORICAL', o_orderpriority, NULL, NULL, COUNT(*) FROM orders GROUP BY ALL
  UNION ALL SELECT 'orders', 'o_orderdate', 'MONTH', NULL, NULL, date_trunc('month', o_orderdate)::DATE, COUNT(*) FROM orders GROUP BY ALL
  UNION ALL SELECT 'lineitem', 'l_returnflag', 'CATEGORICAL', l_returnflag, NULL, NULL, COUNT(*) FROM lineitem GROUP BY ALL
  UNION ALL SELECT 'lineitem', 'l_linestatus', 'CATEGORICAL', l_linestatus, NULL, NULL, COUNT(*) FROM lineitem GROUP BY ALL
  UNION ALL SELECT 'lineitem', 'l_quantity', 'DISCRETE', NULL, l_quantity, NULL, COUNT(*) FROM lineitem GROUP BY ALL
  UNION ALL SELECT 'lineitem', 'l_shipdate', 'MONTH', NULL, NULL, date_trunc('month', l_shipdate)::DATE, COUNT(*) FROM lineitem GROUP BY ALL
), children AS (
  SELECT 'orders' AS table_name, 'o_orderkey' AS child, 'o_custkey' AS parent, COUNT(DISTINCT o_orderkey) AS k FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
  UNION ALL SELECT 'lineitem', 'l_linenumber', 'l_orderkey', COUNT(DISTINCT l_linenumber) FROM lineitem GROUP BY l_orderkey
  UNION ALL SELECT 'lineitem', 'l_linenumber', 'l_partkey', COUNT(DISTINCT CASE WHEN l_linenumber IS NOT NULL THEN (l_orderkey, l_linenumber) END) FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_partkey
  UNION ALL SELECT 'lineitem', 'l_linenumber', 'l_suppkey', COUNT(DISTINCT CASE WHEN l_linenumber IS NOT NULL THEN (l_orderkey, l_linenumber) END) FROM lineitem WHERE l_suppkey IS NOT NULL GROUP BY l_suppkey
)
SELECT table_name, field_name, value_type, value_string, value_numeric, value_date, floor((2 * n + 5) / 10) * 5.0 AS weight FROM counted WHERE n >= 5
UNION ALL SELECT table_name, child, 'RELATIONSHIP', parent, k::DOUBLE, NULL, COUNT(*)::DOUBLE FROM children GROUP BY ALL
"""
