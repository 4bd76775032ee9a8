"""What the queries return, stated a second time and in other terms as DuckDB SQL. The tests compare the two.

The input tables must be registered under their names. ``{{name}}`` in a file stands for the text of ``name.sql``.
"""

import re
from importlib.resources import files


def load_duckdb_sql(name: str) -> str:
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda included: load_duckdb_sql(included[1]), text)
