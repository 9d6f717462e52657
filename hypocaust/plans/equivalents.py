"""Reference implementations of the plans in plain DuckDB SQL, not optimised for scale.

`sql/<plan>.sql` reads the raw tables by name. A `{{name}}` placeholder expands to the subquery in
`sql/shared/<name>.sql` or `sql/<name>.sql`. The tests compare each plan with its reference SQL.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SUBQUERY_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def plans_with_sql() -> list[str]:
    """Return the sorted names of the plans that have reference SQL."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def equivalent_sql(name: str) -> str:
    """Return the reference SQL for the plan `name`, with all subquery placeholders expanded."""
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    template = (
        shared_path if shared_path.is_file() else _SQL_DIR / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return _SUBQUERY_PLACEHOLDER.sub(
        lambda match: f"(\n{equivalent_sql(match[1])})", template
    )
