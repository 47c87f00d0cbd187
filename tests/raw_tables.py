"""The folder of the test tables, and its raw tables as views of a DuckDB connection."""

import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    """A DuckDB connection with the raw tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("contribution_rows", "population_rows", "source_archives"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
