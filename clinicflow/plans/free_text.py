"""What patients mean by replies that are no exact keyword.

``replies.reply_label`` understands whole texts such as SIM or CANCELAR only. Here the
words of a text are signs for confirming, cancelling or asking for another date. A text
counts as understood if all its signs agree; one with contrary signs, or a question, is
left to a person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import without_accents
from clinicflow.plans.replies import labelled_replies
from clinicflow.sources.tables import Tables

# Words and phrases in lower case without accents. A phrase is taken out of the text before
# the next kind is looked for, so "nao vou" is no "vou", and "nao vou faltar" no "nao vou".
NOT = r"(?:nao|nem|nunca|n)(?: [a-z]+){0,2}"
KEEPS = rf"{NOT} (?:faltar|faltarei|perder|esquecer|esquecerei)"
KEEPS_BOOKING = rf"{NOT} (?:cancel[a-z]+|desmarc[a-z]+|remarc[a-z]+|reagend[a-z]+)"
OTHER_DATE = r"remarc[a-z]+|reagend[a-z]+|adiar|outr[oa] (?:dia|data|horario|hora)|mudar (?:o dia|a data|o horario|de dia|de data|de horario)"
STAYS_AWAY = (
    rf"{NOT} (?:vou|irei|ir|posso|poderei|poder|consigo|conseguirei|conseguir|quero|confirm[a-z]+|comparec[a-z]+|estarei|da|dara)"
    r"|cancel[a-z]+|desmarc[a-z]+|desist[a-z]+|vou faltar|faltarei|nao"
)
COMES = r"sim|confirm[a-z]+|vou|irei|estarei|comparec[a-z]+|combinado|pode confirmar|ok|certo|👍"


def _matches(text: Column, phrases: str) -> Column:
    return text.rlike(rf" (?:{phrases}) ")


def _without(text: Column, phrases: str) -> Column:
    return F.regexp_replace(text, rf" (?:{phrases})(?= )", " ")


def meaning(text: Column) -> Column:
    """``confirmado``, ``cancelado``, ``reagendar``, ``duvidoso`` for contrary signs or a question, or null without signs."""
    words = F.concat(F.lit(" "), F.regexp_replace(without_accents(text), r"[^a-z0-9👍]+", " "), F.lit(" "))
    after_keeps = _without(words, KEEPS)
    after_booking = _without(after_keeps, KEEPS_BOOKING)
    after_date = _without(after_booking, OTHER_DATE)
    comes = _matches(words, KEEPS) | _matches(_without(after_date, STAYS_AWAY), COMES)
    away, date = _matches(after_date, STAYS_AWAY), _matches(after_booking, OTHER_DATE)
    signs = comes.cast("int") + (away | date).cast("int")
    return (
        F.when((signs > 1) | ((signs == 1) & text.contains("?")), "duvidoso")
        .when(date, "reagendar")  # "I can't come, another day?" asks for a date
        .when(away, "cancelado")
        .when(comes, "confirmado")
    )


def understand_replies(t: Tables) -> DataFrame:
    """One row per reply: ``seq, received_at, path, text, label, meaning, recovered``.

    ``label`` is the keyword's, and stands wherever there is one. ``recovered`` marks the
    replies that no keyword explains and whose meaning is clear.
    """
    r = labelled_replies(t.requisicoes)
    keyword = F.when(F.col("label") != "ignorado", F.col("label"))
    found = r.withColumn("meaning", F.coalesce(keyword, meaning(F.col("text"))))
    clear = F.col("meaning").isin("confirmado", "cancelado", "reagendar")
    return found.select("seq", "received_at", "path", "text", "label", "meaning", F.coalesce((F.col("label") == "ignorado") & clear, F.lit(False)).alias("recovered"))
