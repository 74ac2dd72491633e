"""Pieces of DuckDB SQL shared by the reference SQL that tests compare queries with."""

from __future__ import annotations

from clinicflow.functions.text import CP1252_HIGH, LATIN1_HIGH


def cp1252_sql(col: str) -> str:
    """DuckDB expression decoding a Windows-1252 BLOB byte by byte."""
    latin1 = (
        f"array_to_string(list_transform(range(octet_length({col})), "
        f"lambda i: chr(('0x' || substr(hex({col}), 2 * i + 1, 2))::INTEGER)), '')"
    )
    return f"translate({latin1}, '{LATIN1_HIGH}', '{CP1252_HIGH}')"


def rtrim_sql(expr: str) -> str:
    return f"rtrim({expr}, ' ')"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ')"


def percent_sql(n: str, d: str) -> str:
    """Half-up one-decimal percentage, 0 when the divisor is 0 (as percent_1dp)."""
    return f"(CASE WHEN ({d}) > 0 THEN ((2000 * ({n}) + ({d})) // (2 * ({d}))) / 10.0 ELSE 0.0 END)"


# DuckDB's weekday index is 0 on Sunday.
WEEKDAYS_SQL_LIST = "['DOMINGO','SEGUNDA-FEIRA','TERÇA-FEIRA','QUARTA-FEIRA','QUINTA-FEIRA','SEXTA-FEIRA','SÁBADO']"


def weekday_sql(date_expr: str) -> str:
    return f"{WEEKDAYS_SQL_LIST}[dayofweek({date_expr}) + 1]"


def status_row_label_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'Pendente' WHEN {c} = 0 THEN 'Agendado' WHEN {c} = 1 THEN 'Confirmado' "
        f"WHEN {c} = 40 THEN 'WhatsApp' WHEN {c} = 41 THEN 'Confirmado' WHEN {c} = 42 THEN 'Cancelado' "
        f"WHEN {c} = 43 THEN 'Remarcado' WHEN {c} = 44 THEN 'Enviado' ELSE 'Desconhecido' END"
    )


def status_chart_label_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IN (0, 1) THEN 'Agendado' WHEN {c} = 40 THEN 'WhatsApp' WHEN {c} = 41 THEN 'Confirmado' "
        f"WHEN {c} = 42 THEN 'Cancelado' WHEN {c} = 43 THEN 'Remarcado' WHEN {c} = 44 THEN 'Enviado' ELSE 'Pendente' END"
    )


def status_bucket_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} IN (0, 1, 40) THEN 'pendente' WHEN {c} = 41 THEN 'confirmado' "
        f"WHEN {c} = 42 THEN 'cancelado' WHEN {c} = 43 THEN 'remarcado' WHEN {c} = 44 THEN 'enviado' END"
    )
