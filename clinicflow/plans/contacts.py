"""Messaging contacts and delivery receipts.

The messaging provider keeps one contact per phone. A campaign run finds the
contact of each outgoing message, creates the missing ones, writes the
message fields onto the contact, and later learns from delivery receipts
what succeeded. All of it is set-based: contacts are reduced to one row per
phone with a partial aggregate before any join, and a phone shared by many
messages (a front-desk number) never gathers its messages in one task.

Tables
------
contacts: ``contact_id, phone, name, number, ddi, default_language, opt_in, fields``
receipts: ``message_id, phone, seq, received_at, stage, ok, response`` where
``stage`` is ``contact`` (lookup or creation, keyed by phone), ``fields`` or
``send``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.names import DEFAULT_PATIENT_NAME
from clinicflow.functions.text import default_if_blank
from clinicflow.plans.campaigns import REMINDER
from clinicflow.sources.tables import Tables

COUNTRY_CODE = "55"
DEFAULT_LANGUAGE = "pt-BR"
STAGES = ["contact", "fields", "send"]
CONTACT_ID_PATHS = ["$.data._id", "$._id", "$.id", "$.contact._id"]
CONTACT_SCHEMA = (
    "contact_id string, phone string, name string, number string, ddi int, default_language string, "
    "opt_in string, fields map<string,string>"
)


def _message_order(df: DataFrame):
    return F.struct(F.col("run_date"), F.col("campaign"), F.col("source_id"))


def strip_first_country_code(phone):
    """The phone without its first occurrence of the country code, as the provider's number field."""
    pos = F.instr(phone, COUNTRY_CODE)
    return F.when(pos > 0, F.concat(F.substring(phone, F.lit(1), pos - 1), F.substring(phone, pos + 2, F.lit(1 << 20)))).otherwise(phone)


def resolve_contacts(messages: DataFrame, contacts: DataFrame, opt_in: str = "1") -> tuple[DataFrame, DataFrame]:
    """Contact of each message: (per-message resolution, contacts to create).

    The first existing contact (lowest id) of a phone is used; an empty
    phone never matches and creates nothing. A phone without a contact gets
    one, built from its first message: name (default Paciente), phone,
    number without the first country code, ddi 55, language pt-BR and the
    caller's ``opt_in``.
    """
    existing = contacts.where(F.col("phone").isNotNull() & (F.col("phone") != "")).groupBy("phone").agg(
        F.min("contact_id").alias("contact_id")
    )
    msgs = messages.select("message_id", "campaign", "run_date", "source_id", F.col("platform_id").alias("phone"), "contact_name")
    resolved = msgs.join(existing, "phone", "left").select(
        "message_id", "campaign", "run_date", "source_id", "phone", "contact_id",
        F.when(F.col("phone") == "", F.lit("no_phone"))
        .when(F.col("contact_id").isNotNull(), F.lit("existing"))
        .otherwise(F.lit("create"))
        .alias("resolution"),
    )
    needed = msgs.where(F.col("phone") != "").join(existing.select("phone"), "phone", "left_anti")
    first = needed.groupBy("phone").agg(F.min_by(F.col("contact_name"), _message_order(needed)).alias("name"))
    created = first.select(
        F.lit(None).cast(contacts.schema["contact_id"].dataType).alias("contact_id"),
        "phone",
        default_if_blank(F.col("name"), DEFAULT_PATIENT_NAME).alias("name"),
        strip_first_country_code(F.col("phone")).alias("number"),
        F.lit(int(COUNTRY_CODE)).alias("ddi"),
        F.lit(DEFAULT_LANGUAGE).alias("default_language"),
        F.lit(opt_in).alias("opt_in"),
        F.create_map().cast("map<string,string>").alias("fields"),
    )
    return resolved, created


def reconcile_contact_ids(created: DataFrame, receipts: DataFrame) -> DataFrame:
    """Fill new contacts' ids from the stored creation responses.

    The id is the first non-empty of ``data._id``, ``_id``, ``id`` and
    ``contact._id`` in the response; a contact with no such id (or no
    successful response) is reported with ``created = false``.
    """
    ids = F.coalesce(*[F.nullif(F.get_json_object(F.col("response"), p), F.lit("")) for p in CONTACT_ID_PATHS])
    answers = receipts.where((F.col("stage") == "contact") & F.col("ok")).select("phone", "seq", ids.alias("new_id"))
    per_phone = answers.where(F.col("new_id").isNotNull()).groupBy("phone").agg(F.min_by("new_id", "seq").alias("new_id"))
    new_id = F.col("new_id").try_cast(created.schema["contact_id"].dataType)
    out = created.join(per_phone.withColumn("new_id", new_id), "phone", "left")
    return out.select(
        F.coalesce(F.col("contact_id"), F.col("new_id")).alias("contact_id"),
        *[c for c in created.columns if c != "contact_id"],
        F.col("new_id").isNotNull().alias("created"),
    )


def merged_fields(old, new):
    """``old`` with the entries of ``new`` written over it; ``old`` itself where there are none."""
    kept = F.map_filter(F.coalesce(old, F.create_map().cast("map<string,string>")), lambda k, v: ~F.array_contains(F.map_keys(new), k))
    return F.when(new.isNull(), old).otherwise(F.map_concat(kept, new))


def update_contact_fields(contacts: DataFrame, messages: DataFrame) -> DataFrame:
    """Contacts with every message's fields written onto them, the last write winning per key.

    Of contacts that share a phone, the one that messages resolve to (the lowest
    id) gets the fields.

    Writes are ordered by run date, campaign and source row. The per-key
    reduction is a partial aggregate, so a phone with many messages is
    merged without collecting its messages anywhere.
    """
    writes = messages.where(F.col("platform_id") != "").select(
        F.col("platform_id").alias("phone"), _message_order(messages).alias("_order"), F.explode("fields").alias("key", "value")
    )
    latest = writes.groupBy("phone", "key").agg(F.max_by("value", "_order").alias("value"))
    merged_new = latest.groupBy("phone").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_new"))
    chosen = contacts.groupBy("phone").agg(F.min("contact_id").alias("_id"))
    merged_new = merged_new.join(chosen, "phone").withColumnRenamed("phone", "_phone")
    c = contacts.join(merged_new, (F.col("phone") == F.col("_phone")) & F.col("contact_id").eqNullSafe(F.col("_id")), "left")
    return c.select(
        *[
            merged_fields(F.col("fields"), F.col("_new")).alias("fields") if name == "fields" else F.col(name)
            for name in contacts.columns
        ]
    )


def delivery_status(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per message: whether contact, fields and send all succeeded, else the first failed stage."""
    per_stage = receipts.groupBy("message_id", "stage").agg(F.max(F.col("ok").cast("int")).alias("ok"))
    flags = per_stage.groupBy("message_id").agg(
        *[F.max(F.when(F.col("stage") == s, F.col("ok"))).alias(s) for s in STAGES]
    )
    o = outbox.select("message_id", "campaign", "run_date", "source_id").join(flags, "message_id", "left")
    failed = F.lit(None).cast("string")
    for s in reversed(STAGES):
        failed = F.when(F.coalesce(F.col(s), F.lit(0)) != 1, F.lit(f"{s}_failure")).otherwise(failed)
    return o.select("message_id", "campaign", "run_date", "source_id", failed.alias("failure"),
                    failed.isNull().alias("delivered"))


def mark_sent(t: Tables, outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Reminder messages with their appointment status before and after delivery.

    An appointment becomes 44 only when its reminder was fully delivered; a
    failed one keeps its status. Survey messages write nothing back.
    """
    d = delivery_status(outbox.where(F.col("campaign") == REMINDER), receipts)
    codes = d.select(F.col("source_id").alias("mar_codigo")).distinct()
    status = t.marcacao.select("mar_codigo", "mar_ligou").join(codes, "mar_codigo", "left_semi")
    j = d.join(status.withColumnRenamed("mar_codigo", "source_id"), "source_id", "left")
    return j.select(
        "message_id", "run_date", F.col("source_id").alias("mar_codigo"), "delivered", "failure",
        F.col("mar_ligou").alias("status_before"),
        F.when(F.col("delivered"), F.lit(44)).otherwise(F.col("mar_ligou")).cast("int").alias("status_after"),
    )


def appointments_marked_sent(t: Tables, marked: DataFrame) -> DataFrame:
    """The appointment table after delivery: delivered reminders' appointments become 44."""
    sent = marked.where("delivered").select("mar_codigo").distinct().withColumn("_sent", F.lit(True))
    m = t.marcacao
    return m.join(sent, "mar_codigo", "left").withColumn(
        "mar_ligou", F.when(F.col("_sent"), F.lit(44)).otherwise(F.col("mar_ligou")).cast("int")
    ).select(*m.columns)


def audit_log(outbox_outcomes: DataFrame, delivery: DataFrame, logged_at: dt.datetime) -> DataFrame:
    """One timestamped outcome per recipient: bad_name, bad_phone, contact/fields/send failure or sent.

    ``outbox_outcomes``: (campaign, run_date, source_id, message_id, outcome)
    from the message build (queued, bad_name, bad_phone). Delivery results
    replace 'queued'; rejected rows keep their reason.
    """
    d = delivery.select("message_id", F.when(F.col("delivered"), F.lit("sent")).otherwise(F.col("failure")).alias("_delivery"))
    j = outbox_outcomes.join(d, "message_id", "left")
    outcome = F.when(F.col("outcome") == "queued", F.coalesce(F.col("_delivery"), F.lit("queued"))).otherwise(F.col("outcome"))
    return j.select(
        "campaign", "run_date", F.lit(logged_at).cast("timestamp").alias("logged_at"), "source_id", outcome.alias("outcome"),
        F.col("_delivery").alias("detail"),
    )
