"""SQL text fragments (DuckDB dialect) used by the reference SQL of the jobs."""

from payrank.functions.amounts import DECIMAL_PATTERN, WHOLE_PATTERN
from payrank.functions.text import WHITE_SPACE


def strip_sql(expr: str) -> str:
    return f"trim({expr}, '{WHITE_SPACE}')"


def decimal_sql(expr: str) -> str:
    t = strip_sql(expr)
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def whole_sql(expr: str) -> str:
    t = strip_sql(expr)
    return f"(CASE WHEN regexp_full_match({t}, '{WHOLE_PATTERN}') THEN TRY_CAST({t} AS BIGINT) END)"


def fraud_sql(expr: str) -> str:
    return f"coalesce({expr} = '1', false)"


def class_sql(expr: str) -> str:
    return f"(CASE WHEN {expr} = '1' THEN 'fraud_amount' ELSE 'normal_amount' END)"
