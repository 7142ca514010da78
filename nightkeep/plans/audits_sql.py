"""DuckDB reference queries for the exact audits."""

from nightkeep.operators.audits import CANDIDATE_KEYS, FLAG_COLUMNS, FOREIGN_KEYS
from nightkeep.schemas import TABLES


def _orphan_counts_sql(child: str, column: str, parent: str) -> str:
    parent_subquery = (
        f"SELECT 1 FROM {parent} p WHERE p.{CANDIDATE_KEYS[parent][0]} = c.{column}"
    )
    return f"""
        SELECT '{child}.{column}' AS child_column, count(*) AS live_rows,
               count(*) - count(held) AS null_key,
               count(held) FILTER (NOT is_known) AS unknown_parent,
               count(*) FILTER (is_known AND NOT is_live) AS deleted_parent,
               count(*) FILTER (is_live) AS live_parent
        FROM (
            SELECT {column} AS held, EXISTS ({parent_subquery}) AS is_known,
                   EXISTS ({parent_subquery} AND p.del_yn = 'N') AS is_live
            FROM {child} c WHERE del_yn = 'N')"""


def _duplicate_keys_sql(table: str, key: tuple[str, ...]) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
               (SELECT count(*) FROM {table} WHERE NOT ({key_not_null})) AS null_key_rows,
               count(*) AS n_keys, count(*) FILTER (copies > 1) AS repeated_keys,
               count(*) FILTER (variants > 1) AS conflicting_keys,
               coalesce(max(copies), 0) AS max_rows_per_key
        FROM (
            SELECT count(*) AS copies, count(DISTINCT t) AS variants
            FROM {table} t WHERE {key_not_null} GROUP BY {", ".join(key)})"""


NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({column} IS NULL) AS n_nulls
        FROM {table}""" for table, schema in TABLES.items() for column in schema.names
)

ORPHANS = " UNION ALL ".join(
    _orphan_counts_sql(*foreign_key) for foreign_key in FOREIGN_KEYS
)

DUPLICATE_KEYS = " UNION ALL ".join(
    _duplicate_keys_sql(*item) for item in CANDIDATE_KEYS.items()
)

FLAG_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS flag_value,
               count(*) AS n_rows,
               ({column} <> 'N' AND rtrim({column}, ' ') IN ('N', 'n')) IS TRUE AS loose_n
        FROM {table} GROUP BY {column}"""
    for table, columns in FLAG_COLUMNS.items()
    for column in columns
)
