"""Run DuckDB SQL over the Parquet tables of a folder."""

import os

import duckdb


def query(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(r) for r in out), key=repr)
