"""Comparison of Spark results with DuckDB reference SQL over the landed tables."""

import datetime
import math

import duckdb

TABLES = ("schedules", "pbp", "pbp_resend", "rosters")


def _canon(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("num", float(value))
    if isinstance(value, datetime.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    return ("val", repr(value))


def duck(landing_dir):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{landing_dir}/{table}.parquet'")
    return con


def sql_rows(landing_dir, sql):
    result = duck(landing_dir).execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


# DuckDB's name for the type of each Spark column type the queries return.
DUCK_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def sql_types(landing_dir, sql):
    return [(r[0], r[1]) for r in duck(landing_dir).execute(f"DESCRIBE ({sql})").fetchall()]


def assert_same_rows(df, landing_dir, sql, drop=()):
    """The DataFrame holds exactly the rows of ``sql``, as a bag, same column names and types."""
    want_types = [(n, t) for n, t in sql_types(landing_dir, sql) if n not in drop]
    got_types = [(n, DUCK_TYPES.get(t, t)) for n, t in df.dtypes if n not in drop]
    assert got_types == want_types
    columns = [c for c in df.columns if c not in drop]
    got = sorted(tuple(_canon(v) for v in row) for row in df.select(*columns).collect())
    sql_columns, rows = sql_rows(landing_dir, sql)
    keep = [i for i, c in enumerate(sql_columns) if c not in drop]
    assert columns == [sql_columns[i] for i in keep]
    want = sorted(tuple(_canon(row[i]) for i in keep) for row in rows)
    assert len(got) == len(want)
    assert got == want
