"""Settling reminder runs with the messaging provider's receipts and contact book.

A message, one (run date, appointment) pair, passes three stages: its contact is
found or created, its fields are written to the contact, and it is sent. Each
try leaves a receipt in ``receipts``; ``contacts`` is the provider's book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import status as st
from clinicflow.plans.campaigns import REMINDER, composed_reminders, message_id, reminder_audience
from clinicflow.plans.contacts import CONTACT_ID_PATHS, merged_fields, strip_first_country_code
from clinicflow.plans.sinks import publish, staged
from clinicflow.sources import snapshots
from clinicflow.sources.requests import integer_text, is_json_object
from clinicflow.sources.tables import Tables

MESSAGE = ["run_date", "mar_codigo"]
FIELDS_TYPE = "map<string,string>"


def contact_id(response: Column) -> Column:
    """The contact's number from a contact response: the first non-empty id, if it is a whole number."""
    ids = [F.nullif(F.get_json_object(response, path), F.lit("")) for path in CONTACT_ID_PATHS]
    return F.when(is_json_object(response), integer_text(F.coalesce(*ids)))


def delivered_stages(t: Tables) -> DataFrame:
    """One row per message: what its successful receipts say; a failed try before a success does not matter.

    ``fields_receipt`` is the last successful write of its fields,
    ``first_receipt`` the message's first receipt of any kind.
    """
    stage, receipt = F.col("stage"), F.col("receipt_id")
    ok = F.col("http_status").between(200, 299)
    found = F.when(ok & (stage == "contact"), contact_id(F.col("response")))
    r = t.receipts.where(F.col("run_date").isNotNull() & F.col("mar_codigo").isNotNull()).withColumn("found", found)
    return r.groupBy(*MESSAGE).agg(
        F.max_by("found", F.when(F.col("found").isNotNull(), receipt)).alias("contact_id"),
        F.max(F.when(ok & (stage == "fields"), receipt)).alias("fields_receipt"),
        F.count_if(ok & (stage == "send")).alias("sends"),
        F.min(F.when(ok & (stage == "send"), F.col("received_at"))).alias("first_send"),
        F.min(receipt).alias("first_receipt"),
    )


def message_receipts(t: Tables, messages: DataFrame) -> DataFrame:
    """The receipts of reminder ``messages``, each with its message and phone and whether its stage succeeded.

    A contact stage without a usable contact id in its response has failed.
    """
    ok = F.col("http_status").between(200, 299) & ((F.col("stage") != "contact") | contact_id(F.col("response")).isNotNull())
    found = t.receipts.where(F.col("run_date").isNotNull() & F.col("mar_codigo").isNotNull()).select(
        message_id(F.lit(REMINDER), F.col("run_date"), F.col("mar_codigo")).alias("message_id"),
        F.col("receipt_id").alias("seq"), "received_at", "stage", F.coalesce(ok, F.lit(False)).alias("ok"), "response",
    )
    return found.join(messages.select("message_id", F.col("platform_id").alias("phone")), "message_id")


def contact_book(t: Tables) -> DataFrame:
    """The provider's contacts with all columns that a new contact gets; the stored book lacks some, which are null."""
    return t.contacts.select(
        "contact_id", "phone", "name", strip_first_country_code(F.col("phone")).alias("number"), F.lit(None).cast("int").alias("ddi"),
        F.lit(None).cast("string").alias("default_language"), F.lit(None).cast("string").alias("opt_in"),
        contact_fields(F.col("fields")).alias("fields"),
    )


def message_outcomes(t: Tables) -> DataFrame:
    """One row per message: its outcome and the appointment's status before and after."""
    outcome = (
        F.when(F.col("contact_id").isNull(), "contact_failed")
        .when(F.col("fields_receipt").isNull(), "fields_failed")
        .when(F.col("sends") == 0, "send_failed")
        .otherwise("sent")
    )
    m = delivered_stages(t).withColumn("outcome", outcome)
    sent = F.col("outcome") == "sent"
    # Receipts are few beside appointments, so the appointments are only scanned.
    stored = t.marcacao.select("mar_codigo", F.col("mar_ligou").alias("status_before"), F.lit(True).alias("known")).join(
        m.select("mar_codigo"), "mar_codigo", "left_semi"
    )
    return m.join(stored, "mar_codigo", "left").select(
        *MESSAGE, "outcome", "contact_id", F.when(sent, F.col("first_send")).alias("sent_at"), "status_before",
        F.when(sent & F.col("known"), F.lit(st.SENT)).otherwise(F.col("status_before")).cast("int").alias("status_after"),
    )


def close_reminder_runs(t: Tables, folder: str) -> DataFrame:
    """Settle every reminder run and return the message outcomes.

    Below ``folder``: ``tables`` holds the appointments with the sent ones
    marked (status 44, send time), ``history`` the status changes and ``audit``
    one row per message, both by run date. A rerun replaces its run dates.
    """
    done = staged(message_outcomes(t), folder)
    runs = done.select("run_date").distinct()
    sent = done.where("outcome = 'sent' AND status_after IS NOT NULL")

    last = sent.groupBy("mar_codigo").agg(F.max("sent_at").alias("_sent_at"), F.lit(True).alias("_sent"))
    m = t.marcacao
    marked = m.join(last, "mar_codigo", "left").withColumns({
        "mar_ligou": F.when(F.col("_sent"), F.lit(st.SENT)).otherwise(F.col("mar_ligou")).cast("int"),
        "mar_confirmacao": F.when(F.col("_sent"), F.col("_sent_at")).otherwise(F.col("mar_confirmacao")),
    }).select(*m.columns)
    snapshots.publish(f"{folder}/tables", 1, {"marcacao": marked})

    # An appointment reminded in several runs changed with the first.
    changed = sent.where(~F.col("status_before").eqNullSafe(F.lit(st.SENT))).groupBy("mar_codigo").agg(
        F.min(F.struct("run_date", "sent_at", "status_before", "status_after")).alias("change")
    )
    publish(changed.select("mar_codigo", "change.*"), f"{folder}/history", ["run_date"], covers=runs)
    publish(done.withColumn("logged_at", F.current_timestamp()), f"{folder}/audit", ["run_date"], covers=runs)
    return done


def delivery_report(t: Tables, runs: DataFrame) -> DataFrame:
    """Per run of ``runs`` and every other run with messages: what was due and what became of it.

    Audience and messages are counted together, by message: those due that were never
    tried, and those sent to appointments that weren't due, show up beside the outcomes.
    """
    messages = message_outcomes(t).select(*MESSAGE, "outcome")
    succeeded = F.col("http_status").between(200, 299) & ((F.col("stage") != "contact") | contact_id(F.col("response")).isNotNull())
    failures = t.receipts.where(F.col("stage").isin("contact", "fields", "send") & ~F.coalesce(succeeded, F.lit(False)))
    runs = runs.select("run_date").unionByName(t.receipts.where("run_date IS NOT NULL AND mar_codigo IS NOT NULL").select("run_date")).distinct()
    no, yes, none = F.lit(False), F.lit(True), F.lit(None).cast("string")
    parts = reminder_audience(t, runs).select(*MESSAGE, yes.alias("due"), none.alias("outcome"), no.alias("failed")).unionByName(
        messages.select(*MESSAGE, no.alias("due"), "outcome", no.alias("failed"))
    ).unionByName(failures.select(*MESSAGE, no.alias("due"), none.alias("outcome"), yes.alias("failed")).where("run_date IS NOT NULL AND mar_codigo IS NOT NULL"))
    each = parts.groupBy(*MESSAGE).agg(F.bool_or("due").alias("due"), F.max("outcome").alias("outcome"), F.bool_or("failed").alias("failed"))
    outcome, due = F.col("outcome"), F.col("due")
    counts = {
        "previstos": due, "enviados": outcome == "sent", "falha_contato": outcome == "contact_failed", "falha_campos": outcome == "fields_failed",
        "falha_envio": outcome == "send_failed", "nao_tentados": due & outcome.isNull(), "fora_da_lista": ~due & outcome.isNotNull(),
        "recuperados": (outcome == "sent") & F.col("failed"),
    }
    found = each.groupBy("run_date").agg(*[F.count_if(condition).alias(name) for name, condition in counts.items()])
    return runs.join(found, "run_date", "left").select("run_date", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts])


def contact_fields(text: Column) -> Column:
    """The fields of a contact from their JSON text; an empty map when there is none or it cannot be read."""
    empty = F.create_map().cast(FIELDS_TYPE)
    return F.coalesce(F.when(is_json_object(text), F.from_json(text, FIELDS_TYPE)), empty)


def contacts_after_runs(t: Tables) -> DataFrame:
    """The contact book with the contacts that reminder runs created and the fields they wrote.

    Fields are reduced to the last value per contact and key before they are
    gathered, so a contact with very many messages fills no task.
    """
    reached = delivered_stages(t).where(F.col("contact_id").isNotNull())
    appointments = t.marcacao.join(reached.select("mar_codigo"), "mar_codigo", "left_semi")
    written = reached.join(
        composed_reminders(t, appointments.join(reached.select(*MESSAGE), "mar_codigo")).select(
            "run_date", F.col("source_id").alias("mar_codigo"), "platform_id", "contact_name", "fields"
        ), MESSAGE,
    )
    book = t.contacts.select("contact_id", "phone", "name", contact_fields(F.col("fields")).alias("fields"))
    created = written.join(book.select("contact_id"), "contact_id", "left_anti").groupBy("contact_id").agg(
        F.min_by(F.struct("platform_id", "contact_name"), "first_receipt").alias("first")
    ).select(
        "contact_id", F.col("first.platform_id").alias("phone"), F.col("first.contact_name").alias("name"),
        F.create_map().cast(FIELDS_TYPE).alias("fields"),
    )
    latest = written.where(F.col("fields_receipt").isNotNull()).select(
        "contact_id", "fields_receipt", F.explode("fields").alias("key", "value")
    ).groupBy("contact_id", "key").agg(F.max_by("value", "fields_receipt").alias("value"))
    new = latest.groupBy("contact_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_new"))
    return book.unionByName(created).join(new, "contact_id", "left").select(
        "contact_id", "phone", "name", merged_fields(F.col("fields"), F.col("_new")).alias("fields")
    )


def refresh_contacts(t: Tables, folder: str) -> DataFrame:
    """Publish :func:`contacts_after_runs` as a version of the contact book and return it."""
    as_json = F.to_json("fields", {"ignoreNullFields": "false"})
    snapshots.publish(folder, 1, {"contacts": contacts_after_runs(t).withColumn("fields", as_json)})
    return snapshots.read_table(t.spark, folder, 1, "contacts").withColumn("fields", contact_fields(F.col("fields")))
