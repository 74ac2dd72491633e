"""How patients answered their reminders: replies applied per reminder run.

A reminder run reminds the appointments of its target dates. A reply answers
that reminder when it was applied to the appointment (by token or by phone,
under the reply rules) on a day from the run date through the appointment
date; the last such reply decides whether the patient confirmed or
cancelled. Each date is the target of at most one run, so each appointment
is counted once.

Only the deciding replies of each appointment and day are looked at, so an
appointment matched by very many replies (a front-desk number typed as the
patient's phone) contributes a handful of rows to the join, never one per
reply; the per-run counts are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.rates import percent_1dp
from clinicflow.plans import campaigns, replies
from clinicflow.sources.tables import Tables


def reminded_appointments(t: Tables, runs: DataFrame) -> DataFrame:
    """(``run_date``, ``mar_codigo``, ``mar_data``) of every appointment a run reminds."""
    tg = campaigns.targets(runs, campaigns.reminder_target_dates).select("run_date", F.col("target_date").alias("mar_data"))
    s = F.col("mar_ligou")
    eligible = t.marcacao.where(
        F.col("mar_cadastro").isNotNull() & s.isNotNull() & ~s.isin(list(campaigns.REMINDER_EXCLUDED_STATUSES))
    )
    return eligible.select("mar_codigo", "mar_data").join(tg, "mar_data", "inner").select("run_date", "mar_codigo", "mar_data")


def all_runs(t: Tables) -> DataFrame:
    """Every run date that reminds some appointment: one and three days before each appointment date.

    Candidates that remind nobody (a Saturday or Sunday run, or a Wednesday
    three days before a Saturday) drop out in the target join.
    """
    d = F.col("mar_data")
    return t.marcacao.where(d.isNotNull()).select(
        F.explode(F.array(F.date_sub(d, 1), F.date_sub(d, 3))).alias("run_date")
    ).distinct()


def reminder_responses(t: Tables, runs: DataFrame | None = None) -> DataFrame:
    """Per run date: reminded appointments, those answered, confirmed and cancelled by reply, and the rates.

    ``runs`` (column ``run_date``) defaults to every run the appointment
    table implies (:func:`all_runs`).

    ``por_token`` and ``por_telefone`` split the answered appointments by how
    their deciding reply matched (its token, or the sender's phone).
    ``taxa_resposta`` and ``taxa_confirmacao`` are the answered and
    confirmed shares of the reminded appointments, in percent rounded half
    up to one decimal. Runs that remind nobody are omitted.
    """
    reminded = reminded_appointments(t, runs if runs is not None else all_runs(t))
    applied = replies.deciding_replies(t.marcacao, replies.labelled_replies(t.requisicoes))
    daily = applied.groupBy("mar_codigo", F.to_date("received_at").alias("dia")).agg(
        F.max(F.struct("seq", "label", "path")).alias("last")
    )
    in_window = (reminded["mar_codigo"] == daily["mar_codigo"]) & daily["dia"].between(reminded["run_date"], reminded["mar_data"])
    per_app = reminded.join(daily, in_window, "left").groupBy(reminded["run_date"], reminded["mar_codigo"]).agg(
        F.max("last").alias("last")
    )
    label, path = F.col("last.label"), F.col("last.path")
    per_run = per_app.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("lembretes"),
        F.count("last").alias("respondidos"),
        F.count_if(label == "confirmado").alias("confirmados"),
        F.count_if(label == "cancelado").alias("cancelados"),
        F.count_if(path == "token").alias("por_token"),
        F.count_if(path == "phone").alias("por_telefone"),
    )
    return per_run.select(
        "run_date", "lembretes", "respondidos", "confirmados", "cancelados", "por_token", "por_telefone",
        percent_1dp(F.col("respondidos"), F.col("lembretes")).alias("taxa_resposta"),
        percent_1dp(F.col("confirmados"), F.col("lembretes")).alias("taxa_confirmacao"),
    )


def reply_daily_summary(t: Tables) -> DataFrame:
    """Per reply day, label and match path: replies, replies applied somewhere, replies that reached nobody.

    Every messaging reply in the log counts once (a reply logged twice is one
    reply); ``dia`` is the day it was received. ``aplicadas`` counts replies
    applied to at least one appointment and ``sem_agendamento`` replies that
    matched no appointment, so failed phone matches and stale tokens show up
    day by day. One grouped aggregate over the per-reply outcomes.
    """
    outcomes, _ = replies.apply_replies(t.marcacao, replies.labelled_replies(t.requisicoes), carry=("received_at",))
    return outcomes.groupBy(F.to_date("received_at").alias("dia"), "label", "path").agg(
        F.count(F.lit(1)).alias("respostas"),
        F.count_if(F.col("applied") > 0).alias("aplicadas"),
        F.count_if(F.col("matched") == 0).alias("sem_agendamento"),
    )
