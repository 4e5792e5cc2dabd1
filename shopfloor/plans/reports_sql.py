"""Reference SQL (DuckDB dialect) for the shape and profile reports, over views named
after the raw tables. Tests run these in DuckDB and compare them with the Spark results."""

from shopfloor import schemas
from shopfloor.plans.customers_sql import CUSTOMER_RFM_SQL
from shopfloor.plans.stores_sql import ENRICH_STORE_SALES_SQL, STORE_WEEK_FEATURES_SQL

OUTPUT_SHAPES_SQL = f"""
SELECT 'store_weeks' AS dataset, count(*) AS rows, 21 AS columns FROM ({STORE_WEEK_FEATURES_SQL})
UNION ALL
SELECT 'customers', count(*), 7 FROM ({CUSTOMER_RFM_SQL})
"""

INPUT_SHAPES_SQL = f"""
SELECT 'store_weeks_joined' AS dataset, count(*) AS rows, 16 AS columns FROM ({ENRICH_STORE_SALES_SQL})
UNION ALL
SELECT 'invoice_lines_raw', count(*), 8 FROM invoice_lines
"""


def _profile(table: str, fields) -> str:
    parts = []
    for f in fields:
        nans = f'count(*) FILTER (WHERE isnan("{f.name}"))' if f.dataType.typeName() == "double" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
            f'count(*) FILTER (WHERE "{f.name}" IS NULL) AS nulls, {nans} AS nans FROM {table}'
        )
    return "\nUNION ALL\n".join(parts)


# Rows, NULLs and NaNs of every column of the four raw inputs.
INPUT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t, s.fields) for t, s in schemas.INPUTS.items())
