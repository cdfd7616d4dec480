"""Reference SQL statements that state what some queries return.

Each ``sql/<query>.sql`` file is a DuckDB statement over the tables registered as
views under their own names; the test suite runs it next to the Spark query and
compares the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_oracle_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
