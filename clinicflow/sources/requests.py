"""The raw HTTP request log: de-duplication and body parsing.

Requests are logged with an arrival number ``seq``; a request logged twice
carries the same ``seq`` and identical content, so keeping one row per
``seq`` restores the original stream. Bodies are parsed with ``from_json``
into text fields (JSON numbers keep their decimal text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import digits, trim_ws

REPLY_ROUTE = "/webhook/mensagens"
ACTION_ROUTES = {"/api/confirmar": "confirmar", "/api/cancelar": "cancelar", "/api/reagendar": "reagendar"}
RESET_ROUTE = "/api/dashboard/reset-status"
BOOKING_CANCEL_ROUTE = "/api/cancelar-agendamento"

REPLY_BODY = "platform_id string, text string, context_id string, token string"
ACTION_BODY = "codigo string"
BOOKING_BODY = "id string, motivo string"


def once_per_seq(rows: DataFrame) -> DataFrame:
    """One row per arrival number, from raw or parsed request rows.

    A request logged twice is an identical copy, so its parsed fields are
    identical too and a plain ``distinct`` suffices. The parsers below call
    it after parsing, so the shuffle carries only the few parsed fields, not
    the JSON bodies, and the hash aggregate drops copies map-side; keeping
    the first row per ``seq`` would need a sort-based aggregate over text.
    """
    return rows.distinct()


def is_json_object(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


def integer_text(raw: Column) -> Column:
    """A whole number written as JSON number or numeric text, else NULL."""
    t = F.trim(raw)
    return F.when(t.rlike(r"^-?[0-9]+(\.0+)?$"), F.split_part(t, F.lit("."), F.lit(1)).try_cast("long"))


def replies(requests: DataFrame) -> DataFrame:
    """Messaging replies: sender digits, normalised text and reply token.

    ``phone`` is all digits of ``platform_id`` ('' when missing), ``text`` is
    trimmed and upper-cased ('' when missing), ``token`` is the first
    non-empty of ``context_id`` and ``token``. An unparsable body gives
    ``valid_json = false``, empty phone and text, and no token.
    """
    r = requests.where(F.col("rota") == REPLY_ROUTE).select("seq", "received_at", "corpo")
    body = F.from_json(F.col("corpo"), REPLY_BODY)
    ok = is_json_object(F.col("corpo"))
    parsed = r.select("seq", "received_at", ok.alias("valid_json"), body.alias("b"))
    return once_per_seq(parsed.select(
        "seq",
        "received_at",
        "valid_json",
        F.when(F.col("valid_json"), F.coalesce(digits(F.col("b.platform_id")), F.lit(""))).otherwise(F.lit("")).alias("phone"),
        F.when(F.col("valid_json"), F.upper(F.coalesce(trim_ws(F.col("b.text")), F.lit("")))).otherwise(F.lit("")).alias("text"),
        F.when(
            F.col("valid_json"),
            F.coalesce(F.nullif(F.col("b.context_id"), F.lit("")), F.nullif(F.col("b.token"), F.lit(""))),
        ).alias("token"),
    ))


def actions(requests: DataFrame, include_reset: bool = False) -> DataFrame:
    """:func:`logged_actions`, each request once."""
    return once_per_seq(logged_actions(requests, include_reset))


def logged_actions(requests: DataFrame, include_reset: bool = False) -> DataFrame:
    """Patient action (and optionally status reset) requests with their parsed code.

    The path fixes the action; an ``acao`` key in the body is ignored.
    ``codigo`` is NULL when absent, empty or not a whole number.
    """
    routes = dict(ACTION_ROUTES)
    if include_reset:
        routes[RESET_ROUTE] = "reset"
    r = requests.where(F.col("rota").isin(list(routes))).select("seq", "received_at", "rota", "corpo")
    action = F.element_at(F.create_map(*[F.lit(x) for kv in routes.items() for x in kv]), F.col("rota"))
    ok = is_json_object(F.col("corpo"))
    code = F.when(ok, integer_text(F.from_json(F.col("corpo"), ACTION_BODY)["codigo"]))
    return r.select("seq", "received_at", code.alias("codigo"), action.alias("action"))


def booking_cancellations(requests: DataFrame) -> DataFrame:
    """Booking-cancellation requests: booking id and reason (empty text is NULL)."""
    r = requests.where(F.col("rota") == BOOKING_CANCEL_ROUTE).select("seq", "received_at", "corpo")
    ok = is_json_object(F.col("corpo"))
    body = F.from_json(F.col("corpo"), BOOKING_BODY)
    return once_per_seq(r.select(
        "seq",
        "received_at",
        F.when(ok, integer_text(body["id"])).alias("booking_id"),
        F.when(ok, F.nullif(body["motivo"], F.lit(""))).alias("motivo"),
    ))
