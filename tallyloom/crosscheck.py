"""DuckDB reference queries for cross-checking job results on a second engine.

Each `.sql` file is stored next to the job it checks and reads the raw feeds as views. A directive
such as `-- uses: clean_sales` includes other files as CTEs. The files exist only in the source
tree and are not installed with the package.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_crosscheck_sql(name: str, *extra_dirs: Path) -> str:
    """Load `<name>.sql` with its dependencies as CTEs, searching the package and `extra_dirs`."""
    roots = (Path(__file__).parent, *extra_dirs)
    sql_files = {path.stem: path for root in roots for path in root.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
