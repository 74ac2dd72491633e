"""Patient-name cleansing used by reminder messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.text import trim_ws

DEFAULT_PATIENT_NAME = "Paciente"
# Replies that patients type into the name field by mistake.
COMMAND_WORDS = ["CANCELAR", "CONFIRMAR", "REAGENDAR"]


def name_reject_reason(raw: Column) -> Column:
    """'empty', 'invalid' or NULL for a raw (decoded) patient name."""
    t = trim_ws(raw)
    return (
        F.when(t.isNull() | (t == ""), F.lit("empty"))
        .when(
            (F.length(t) < 3) | t.rlike("^[0-9]+$") | F.upper(t).isin(COMMAND_WORDS),
            F.lit("invalid"),
        )
    )


def clean_patient_name(raw: Column) -> Column:
    """The trimmed name, or the default when it is unusable."""
    return F.when(name_reject_reason(raw).isNull(), trim_ws(raw)).otherwise(
        F.lit(DEFAULT_PATIENT_NAME)
    )
