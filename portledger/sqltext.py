"""Load the reference DuckDB SQL that the tests compare query results against.

Each package keeps its statements in its `sql` folder. They read the input tables by name, and
`${package/name}` includes another statement as a subquery.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+/\w+)\}")


def load_sql(statement_name: str) -> str:
    """The full text of a statement named like `report/monthly`."""
    package, name = statement_name.split("/")
    sql_file = resources.files(f"portledger.{package}") / "sql" / f"{name}.sql"
    sql = sql_file.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
