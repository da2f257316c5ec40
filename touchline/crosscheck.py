"""Plain SQL equivalents of the queries, used to cross-check results on a second engine (DuckDB).

Each package has a ``sql`` folder with one ``SELECT`` per file. A file can reference the raw tables and
any other file by name; the ``baseline_`` prefix restricts a reference to the baseline deliveries.
Columns with implementation-defined values, such as surrogate keys, are omitted.
"""

import re
from pathlib import Path

from touchline.sources.landing import BASELINE_DELIVERY
from touchline.sources.schemas import SOURCE_COLUMNS

_SQL_FILES = tuple(sorted(Path(__file__).parent.glob("*/sql/*.sql")))
_RAW_TABLES = {f"raw_{entity}" for entity in SOURCE_COLUMNS}
_BASELINE_PREFIX = "baseline_"

_WHITESPACE_PATTERN = r"[ \t\n\r\f\x0B]*"
# Parsing macros available to the SQL files. "@" is the placeholder for the column argument.
_PARSING_MACROS = {
    "as_text": "nullif(trim(@, ' '), '')",
    "as_label": "coalesce(nullif(trim(@, ' '), ''), 'Desconocido')",
    "as_integer": rf"""CAST(round(TRY_CAST(
        regexp_extract(@, '^{_WHITESPACE_PATTERN}([+-]?[0-9]{{1,15}}(\.[0-9]+)?){_WHITESPACE_PATTERN}$', 1) AS DECIMAL(38, 22))) AS BIGINT)""",
    "as_number": rf"""TRY_CAST(
        regexp_extract(@, '^{_WHITESPACE_PATTERN}([+-]?([0-9]{{1,15}}(\.[0-9]*)?|\.[0-9]+)){_WHITESPACE_PATTERN}$', 1) AS DECIMAL(38, 22))""",
    "as_date": """list_filter([CAST(coalesce(
        try_strptime(regexp_extract(@, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d'),
        try_strptime(regexp_extract(@, '^ *([0-9]{4}/[0-9]{2}/[0-9]{2})', 1), '%Y/%m/%d'),
        try_strptime(regexp_extract(@, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y'),
        try_strptime(regexp_extract(@, '^ *([0-9]{1,2}-[0-9]{1,2}-[0-9]{4})', 1), '%d-%m-%Y')
    ) AS DATE)], lambda parsed: year(parsed) >= 1)[1]""",
}


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement for ``<name>.sql``, with its dependencies inlined as CTEs."""
    sql_files = {path.stem: path for path in _SQL_FILES}
    table_ref_pattern = re.compile(
        rf"\b(FROM|JOIN) ((?:{_BASELINE_PREFIX})?(?:{'|'.join([*sql_files, *_RAW_TABLES])}))\b"
    )
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        base_name = table.removeprefix(_BASELINE_PREFIX)
        if table in ctes or table in _RAW_TABLES:
            return
        if base_name in _RAW_TABLES:
            ctes[table] = (
                f"SELECT * FROM {base_name} WHERE load_no <= {BASELINE_DELIVERY}"
            )
            return
        sql = sql_files[base_name].read_text(encoding="utf-8")
        if table != base_name:
            sql = table_ref_pattern.sub(rf"\1 {_BASELINE_PREFIX}\2", sql)
        for _, dependency in table_ref_pattern.findall(sql):
            add_cte(dependency)
        ctes[table] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{table} AS (\n{query}\n)" for table, query in ctes.items()
    )
    statement = f"WITH {cte_clauses}\nSELECT * FROM {name}"
    return re.sub(
        rf"\b({'|'.join(_PARSING_MACROS)})\(([\w.]+)\)",
        lambda match: _PARSING_MACROS[match[1]].replace("@", match[2]),
        statement,
    )
