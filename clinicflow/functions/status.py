"""The three readings of an appointment status code (``mar_ligou``).

The same code is labelled differently in the appointment list, in the status
chart and in the list filter; they are kept apart on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENT = 44
CONFIRMED = 41
CANCELLED = 42
RESCHEDULED = 43
WHATSAPP = 40
# Codes that are not part of the funnel: left out of the effective total.
NOT_IN_FUNNEL = [2, 3, 5, 12, 99]
PENDING_CODES = [0, 1, WHATSAPP]

# Row label of each code in the appointment list; NULL reads Pendente, other codes Desconhecido.
ROW_LABELS = {0: "Agendado", 1: "Confirmado", 40: "WhatsApp", 41: "Confirmado", 42: "Cancelado", 43: "Remarcado", 44: "Enviado"}
# Label of each code in the status chart; NULL and other codes read Pendente.
CHART_LABELS = {0: "Agendado", 1: "Agendado", 40: "WhatsApp", 41: "Confirmado", 42: "Cancelado", 43: "Remarcado", 44: "Enviado"}
# Filter bucket of each code; NULL is pendente, other codes have no bucket.
BUCKETS = {0: "pendente", 1: "pendente", 40: "pendente", 41: "confirmado", 42: "cancelado", 43: "remarcado", 44: "enviado"}


def _case(code: Column, mapping: dict[int, str], null_value: str | None, other: str | None) -> Column:
    expr = F.when(code.isNull(), F.lit(null_value))
    for k, v in mapping.items():
        expr = expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit(other))


def row_label(code: Column) -> Column:
    return _case(code, ROW_LABELS, "Pendente", "Desconhecido")


def chart_label(code: Column) -> Column:
    return _case(code, CHART_LABELS, "Pendente", "Pendente")


def bucket(code: Column) -> Column:
    return _case(code, BUCKETS, "pendente", None)


def bucket_filter(code: Column, name: str | None) -> Column | None:
    """Predicate for a list filter bucket; an unknown or absent bucket filters nothing."""
    if name == "pendente":
        return code.isNull() | code.isin(PENDING_CODES)
    codes = [k for k, v in BUCKETS.items() if v == name and name != "pendente"]
    if codes:
        return code.isin(codes)
    return None
