"""Small helpers shared by the tests."""

import datetime
import decimal
import glob
import math
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
# What the sample tables were pseudonymized with.
SAMPLE_SALT = "fixture-salt"


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return [tuple(norm(x) for x in r) for r in records]


def sort_key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def plan_nodes(df):
    """The nodes of the plan that ran for ``df``, after running it."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def shuffled_rows(df):
    """How many rows all shuffles of ``df`` wrote."""
    metrics = [node.metrics().get("shuffleRecordsWritten") for node in plan_nodes(df)]
    return sum(m.get().value() for m in metrics if m.isDefined())
