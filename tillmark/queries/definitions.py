"""Reference definitions of the predefined queries in DuckDB SQL.

``sql/<module>/<query>.sql`` defines a query's expected result as simply as possible, using global
windows, range joins and self-joins, as an independent check on the distributed plan. No job runs
this SQL. A file may reference the input tables and other files by name. A directive such as
``-- let cards = pooled_cards`` rebinds a relation name for that file and all of its dependencies.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("sql/*/*.sql")}
_RELATION_PATTERN = re.compile(r"\b(FROM|JOIN) ([a-z_]+)\b(?![.(])")
_REBINDING_PATTERN = re.compile(r"^-- let (\w+) = (\w+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether a query has reference SQL; estimates, random samples and most models don't."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build one self-contained SQL statement over the input tables, with dependencies as CTEs."""
    aliases_by_body: dict[str, str] = {}

    def resolve_relation(relation: str, bindings: dict[str, str]) -> str:
        if relation in bindings or not has_sql_definition(relation):
            return bindings.get(relation, relation)
        sql = _SQL_FILES[relation].read_text(encoding="utf-8")
        local_bindings = bindings | {
            old: resolve_relation(new, bindings)
            for old, new in _REBINDING_PATTERN.findall(sql)
        }
        body = _RELATION_PATTERN.sub(
            lambda match: f"{match[1]} {resolve_relation(match[2], local_bindings)}",
            sql,
        )
        return aliases_by_body.setdefault(body, f"{relation}_{len(aliases_by_body)}")

    if not has_sql_definition(name):
        raise KeyError(f"No SQL definition of {name!r}")
    result_alias = resolve_relation(name, {})
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{body})" for body, alias in aliases_by_body.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {result_alias}"
