"""State changes driven by the request log: patient actions, status resets,
reminder deliveries and booking cancellations.

Each job returns one outcome row per request, in arrival order semantics,
and can publish the next snapshot of the tables it changes. The appointment
table is never shuffled: the codes named by requests are matched against it
with a left-semi join whose small side (the request codes) adaptive
execution broadcasts, and the new snapshot replaces statuses through a join
with the (small) table of final statuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import status as st
from clinicflow.operators.replay import DEFAULT_CHUNK_WIDTH, final_status, replay
from clinicflow.plans.sinks import staged
from clinicflow.sources import requests as rq
from clinicflow.sources import snapshots
from clinicflow.sources.tables import Tables

# Status each action leaves; a confirm (None) depends on the current status.
ACTION_TARGETS = {"confirmar": None, "cancelar": st.CANCELLED, "reagendar": st.RESCHEDULED, "reset": st.WHATSAPP, "sent": st.SENT}
ANSWER_SCHEMA = "seq long, received_at timestamp, codigo long, action string, outcome string, status_before int, status_after int"
OUTCOME_COLUMNS = ["seq", "codigo", "action", "outcome", "status_before", "status_after"]


def known_statuses(t: Tables, codes: DataFrame) -> DataFrame:
    """(code, status) of the appointments among ``codes`` (column ``code``)."""
    return t.marcacao.select(F.col("mar_codigo").alias("code"), F.col("mar_ligou").alias("status")).join(
        codes.select("code"), "code", "left_semi"
    )


def screen_requests(t: Tables, reqs: DataFrame) -> DataFrame:
    """Requests (``seq``, ``codigo``, ``action``, ...) with ``reject_reason`` and the appointment's ``stored_status``.

    missing_code: code absent, empty, non-numeric or 0; unknown_code: no such appointment.
    """
    known = known_statuses(t, reqs.select(F.col("codigo").alias("code"))).select(
        F.col("code").alias("codigo"), F.col("status").alias("stored_status"), F.lit(True).alias("_known")
    )
    return reqs.join(known, "codigo", "left").withColumn(
        "reject_reason",
        F.when(F.col("codigo").isNull() | (F.col("codigo") == 0), F.lit("missing_code"))
        .when(F.col("_known").isNull(), F.lit("unknown_code")),
    ).drop("_known")


def parse_action_requests(t: Tables) -> DataFrame:
    """Patient-action requests with their parsed code and why invalid ones are rejected."""
    return screen_requests(t, rq.actions(t.requisicoes)).select("seq", "codigo", "action", "reject_reason")


def _target(action: F.Column) -> F.Column:
    expr = F.lit(None).cast("int")
    for a, v in ACTION_TARGETS.items():
        if v is not None:
            expr = F.when(action == a, F.lit(v)).otherwise(expr)
    return expr


def _outcome(action: F.Column, before: F.Column, reset_label: str) -> F.Column:
    return (
        F.when((action == "confirmar") & (before == st.CONFIRMED), F.lit("already"))
        .when((action == "confirmar") & before.isin(st.CANCELLED, st.RESCHEDULED), F.lit("rejected"))
        .when((action == "cancelar") & (before == st.CANCELLED), F.lit("rejected"))
        .when((action == "reagendar") & (before == st.RESCHEDULED), F.lit("rejected"))
        .when(action == "reset", F.lit(reset_label))
        .otherwise(F.lit("applied"))
    )


def replay_requests(
    t: Tables, reqs: DataFrame, reset_label: str = "applied", chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Outcome per request (``seq``, ``received_at``, ``codigo``, ``action``) after screening and replay."""
    screened = screen_requests(t, reqs)
    valid = screened.where(F.col("reject_reason").isNull()).select(
        "seq", "received_at", "codigo", "action", F.col("codigo").alias("code"), _target(F.col("action")).alias("target"),
        "stored_status",
    )
    replayed = replay(valid, chunk_width)
    done = replayed.select(
        "seq", "received_at", "codigo", "action",
        _outcome(F.col("action"), F.col("status_before"), reset_label).alias("outcome"),
        F.col("status_before").cast("int").alias("status_before"),
        F.col("status_after").cast("int").alias("status_after"),
    )
    rejected = screened.where(F.col("reject_reason").isNotNull()).select(
        "seq", "received_at", "codigo", "action", F.col("reject_reason").alias("outcome"),
        F.lit(None).cast("int").alias("status_before"), F.lit(None).cast("int").alias("status_after"),
    )
    return done.unionByName(rejected)


def action_outcomes(t: Tables, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Confirm, cancel, reschedule and reset requests applied in arrival order."""
    return replay_requests(t, rq.actions(t.requisicoes, include_reset=True), "applied", chunk_width)


def apply_patient_actions(t: Tables, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    return action_outcomes(t, chunk_width).select(*OUTCOME_COLUMNS)


def with_statuses(appointments: DataFrame, statuses: DataFrame) -> DataFrame:
    """The appointment table with the new ``status`` of each ``mar_codigo`` in ``statuses``; other columns unchanged."""
    last = statuses.select("mar_codigo", F.col("status").alias("_new"))
    return appointments.join(last, "mar_codigo", "left").withColumn(
        "mar_ligou", F.coalesce(F.col("_new"), F.col("mar_ligou")).cast("int")
    ).select(*appointments.columns)


def appointments_with_status(t: Tables, outcomes: DataFrame) -> DataFrame:
    """The appointment table with each replayed appointment's last status."""
    applied = outcomes.where(F.col("status_after").isNotNull()).select(F.col("codigo").alias("code"), "seq", "status_after")
    return with_statuses(t.marcacao, final_status(applied).withColumnRenamed("code", "mar_codigo"))


def booking_outcomes(t: Tables) -> DataFrame:
    """One outcome per booking-cancellation request (``seq``, ``booking_id``, ``outcome``, ``slot_freed``).

    missing_id without an id; unknown_id when the booking does not exist;
    otherwise cancelled, with ``slot_freed`` telling whether the booking's
    slot exists and is set free. The helper columns ``horario_id``,
    ``motivo`` and ``received_at`` are kept for the snapshot writer.
    """
    reqs = rq.booking_cancellations(t.requisicoes)
    ids = reqs.where(F.col("booking_id").isNotNull()).select(F.col("booking_id").alias("id")).distinct()
    bookings = t.agendamento.join(ids, "id", "left_semi")
    slot_ids = bookings.where(F.col("horario_id").isNotNull()).select(F.col("horario_id").alias("id")).distinct()
    slots = t.horarios.join(slot_ids, "id", "left_semi").select(F.col("id").alias("horario_id"), F.lit(True).alias("_slot"))
    known = bookings.select(F.col("id").alias("booking_id"), "horario_id", F.lit(True).alias("_known"))
    joined = reqs.join(known, "booking_id", "left").join(slots, "horario_id", "left")
    outcome = (
        F.when(F.col("booking_id").isNull(), F.lit("missing_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_id"))
        .otherwise(F.lit("cancelled"))
    )
    return joined.select(
        "seq", "received_at", "booking_id", "horario_id", "motivo", outcome.alias("outcome"),
        F.when(outcome == "cancelled", F.coalesce(F.col("_slot"), F.lit(False))).alias("slot_freed"),
    )


def cancel_bookings(t: Tables) -> DataFrame:
    return booking_outcomes(t).select("seq", "booking_id", "outcome", "slot_freed")


def bookings_after(t: Tables, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The bookings and slots tables after the cancellations; other rows unchanged.

    A later request on the same booking overwrites the reason, NULL included.
    """
    done = outcomes.where(F.col("outcome") == "cancelled")
    last = done.groupBy(F.col("booking_id").alias("id")).agg(F.max_by("motivo", "seq").alias("_motivo"), F.lit(True).alias("_hit"))
    b = t.agendamento.join(last, "id", "left")
    new_bookings = b.select(
        "id", "horario_id",
        F.when(F.col("_hit"), F.lit("CANCELADO")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_hit"), F.col("_motivo")).otherwise(F.col("motivo")).alias("motivo"),
    )
    freed = done.where(F.col("slot_freed")).select(F.col("horario_id").alias("id")).distinct().withColumn("_free", F.lit(True))
    h = t.horarios.join(freed, "id", "left")
    new_slots = h.select("id", F.when(F.col("_free"), F.lit(1)).otherwise(F.col("livre")).cast("int").alias("livre"))
    return new_bookings, new_slots


def publish_bookings(t: Tables, outcomes: DataFrame, folder: str) -> DataFrame:
    """Write the new bookings and slots as one snapshot under ``folder/tables``; returns the outcomes."""
    outcomes = staged(outcomes, folder)
    new_bookings, new_slots = bookings_after(t, outcomes)
    snapshots.publish(f"{folder}/tables", 1, {"agendamento": new_bookings, "horarios": new_slots})
    return outcomes


# Reference SQL (DuckDB).
_ACTION_REQUESTS = """
WITH r AS (SELECT DISTINCT seq, received_at, rota, corpo FROM requisicoes WHERE rota IN ({routes})),
p AS (SELECT seq, received_at, rota,
             CASE WHEN coalesce(json_valid(corpo), false) AND json_type(corpo) = 'OBJECT' THEN corpo ->> 'codigo' END AS c
      FROM r)
SELECT seq, received_at, rota,
       CASE WHEN regexp_matches(trim(c, ' '), '^-?[0-9]{{1,18}}$') THEN CAST(trim(c, ' ') AS BIGINT) END AS codigo
FROM p
"""

PARSE_ACTION_REQUESTS_SQL = f"""
WITH a AS ({_ACTION_REQUESTS.format(routes="'/api/confirmar', '/api/cancelar', '/api/reagendar'")})
SELECT seq, codigo, split_part(rota, '/', 3) AS action,
       CASE WHEN codigo IS NULL OR codigo = 0 THEN 'missing_code'
            WHEN NOT EXISTS (SELECT 1 FROM marcacao m WHERE m.mar_codigo = a.codigo) THEN 'unknown_code' END AS reject_reason
FROM a
"""

RESET_STATUS_SQL = f"""
WITH a AS ({_ACTION_REQUESTS.format(routes="'/api/dashboard/reset-status'")}),
s AS (SELECT a.seq, a.codigo,
             CASE WHEN a.codigo IS NULL OR a.codigo = 0 THEN 'missing_code'
                  WHEN m.mar_codigo IS NULL THEN 'unknown_code' ELSE 'reset' END AS outcome,
             m.mar_ligou AS snap
      FROM a LEFT JOIN marcacao m ON m.mar_codigo = a.codigo AND a.codigo <> 0)
SELECT seq, codigo, outcome,
       CASE WHEN outcome = 'reset' THEN
            CASE WHEN row_number() OVER (PARTITION BY codigo, outcome ORDER BY seq) = 1 THEN snap ELSE 40 END END AS status_before,
       CASE WHEN outcome = 'reset' THEN 40 END AS status_after
FROM s
"""

CANCEL_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT seq, corpo FROM requisicoes WHERE rota = '/api/cancelar-agendamento'),
p AS (SELECT seq, CASE WHEN coalesce(json_valid(corpo), false) AND json_type(corpo) = 'OBJECT' THEN corpo ->> 'id' END AS c FROM r),
k AS (SELECT seq, CASE WHEN regexp_matches(trim(c, ' '), '^-?[0-9]{1,18}$') THEN CAST(trim(c, ' ') AS BIGINT) END AS booking_id FROM p)
SELECT k.seq, k.booking_id,
       CASE WHEN k.booking_id IS NULL THEN 'missing_id' WHEN b.id IS NULL THEN 'unknown_id' ELSE 'cancelled' END AS outcome,
       CASE WHEN k.booking_id IS NOT NULL AND b.id IS NOT NULL THEN h.id IS NOT NULL END AS slot_freed
FROM k LEFT JOIN agendamento b ON b.id = k.booking_id
LEFT JOIN horarios h ON h.id = b.horario_id
"""
