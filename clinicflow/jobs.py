"""Ready-to-run jobs: each opens the clinic tables under ``root`` and returns
one report as a DataFrame, with the parameters a caller would pass by default.

The defaults describe the reporting week that ends on Friday 2024-01-19 and
the campaign runs of 15-21 January 2024; every job also takes its
parameters explicitly. Nothing runs until the caller acts on the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.plans import (
    appointments, attendance, availability, campaigns, catalog, cleansing, conflicts, contacts, current, free_text, funnel, messages, offers,
    patient_links, patients, provider, references, reminders, replies, reports, responses, sinks, snapshot, stored_days, timeline,
    transitions,
)
from clinicflow.session import output_folder
from clinicflow.sources import requests, snapshots
from clinicflow.sources.tables import Tables, load_tables

AS_OF = dt.date(2024, 1, 19)


def funnel_metrics(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.funnel_metrics(load_tables(spark, root), as_of, **kw)


def effective_total(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.effective_total(load_tables(spark, root), as_of, **kw)


def daily_stats(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.daily_stats(load_tables(spark, root), as_of, **kw)


def status_distribution(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.status_distribution(load_tables(spark, root), as_of, **kw)


def hourly_distribution(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.hourly_distribution(load_tables(spark, root), as_of, **kw)


def top_specialties(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.top_specialties(load_tables(spark, root), as_of, **kw)


def top_doctors(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.top_doctors(load_tables(spark, root), as_of, **kw)


def active_specialties(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.active_specialties(load_tables(spark, root), as_of, **kw)


def active_doctors(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.active_doctors(load_tables(spark, root), as_of, **kw)


def active_sites(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.active_sites(load_tables(spark, root), as_of, **kw)


def dashboard_charts(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return funnel.dashboard_charts(load_tables(spark, root), as_of, **kw)


def daily_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every day's statistics, from totals that are kept and refreshed only for days that changed."""
    return stored_days.daily_totals(load_tables(spark, root), out or output_folder(spark, "daily-totals", root))


# Cleansing -------------------------------------------------------------------

def decode_legacy_text(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.decoded_appointments(load_tables(spark, root))


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.normalize_phones(load_tables(spark, root))


def clean_patient_names(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.clean_patient_names(load_tables(spark, root))


def split_site_addresses(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.split_site_addresses(load_tables(spark, root))


def label_statuses(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.label_statuses(load_tables(spark, root))


def add_calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.add_calendar_columns(load_tables(spark, root))


def parse_replies(spark: SparkSession, root: str) -> DataFrame:
    return replies.parse_replies(load_tables(spark, root))


def classify_replies(spark: SparkSession, root: str) -> DataFrame:
    return replies.classify_replies(load_tables(spark, root))


# Appointment listings -------------------------------------------------------

def list_appointments(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return appointments.list_appointments(load_tables(spark, root), start, end)


def appointment_details(spark: SparkSession, root: str) -> DataFrame:
    """Details for every appointment code named by a patient-action request."""
    return appointments.appointment_details(load_tables(spark, root))


def list_confirmations(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return appointments.list_confirmations(load_tables(spark, root), as_of, **kw)


def search_appointments(spark: SparkSession, root: str, as_of: dt.date = AS_OF, term: str = appointments.SEARCH_TERM, **kw) -> DataFrame:
    return appointments.search_appointments(load_tables(spark, root), as_of, term, **kw)


def validated_confirmations(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return appointments.validated_confirmations(load_tables(spark, root), as_of, **kw)


def page_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    return appointments.page_summary(load_tables(spark, root), as_of, **kw)


def confirmations_export(spark: SparkSession, root: str, as_of: dt.date = AS_OF, out: str | None = None, **kw) -> DataFrame:
    """The unpaged confirmation list, written as JSON by date and read back."""
    df = appointments.confirmations_export(load_tables(spark, root), as_of, **kw)
    first, last = funnel.date_range(as_of, kw.get("start"), kw.get("end"), funnel.METRICS_LOOKBACK_DAYS)
    days = campaigns.run_dates(spark, first, last).withColumnRenamed("run_date", "data")
    return sinks.export_json(df, out or output_folder(spark, "confirmations", root), ["data"], covers=days)


# Catalogs ---------------------------------------------------------------------

def list_doctors(spark: SparkSession, root: str, page: int | None = None, size: int | None = None) -> DataFrame:
    return catalog.list_doctors(load_tables(spark, root), page, size)


def list_insurers(spark: SparkSession, root: str, page: int | None = None, size: int | None = None) -> DataFrame:
    return catalog.list_insurers(load_tables(spark, root), page, size)


def list_specialties(spark: SparkSession, root: str, page: int | None = None, size: int | None = None) -> DataFrame:
    return catalog.list_specialties(load_tables(spark, root), page, size)


def list_sites(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_sites(load_tables(spark, root))


def search_doctors(spark: SparkSession, root: str, term: str = catalog.DOCTOR_TERM, **kw) -> DataFrame:
    return catalog.search_doctors(load_tables(spark, root), term, **kw)


def search_insurers(spark: SparkSession, root: str, term: str = catalog.INSURER_TERM, **kw) -> DataFrame:
    return catalog.search_insurers(load_tables(spark, root), term, **kw)


def search_specialties(spark: SparkSession, root: str, term: str = catalog.SPECIALTY_TERM, **kw) -> DataFrame:
    return catalog.search_specialties(load_tables(spark, root), term, **kw)


def specialties_by_insurer(spark: SparkSession, root: str) -> DataFrame:
    return catalog.specialties_by_insurer(load_tables(spark, root))


def doctors_by_insurer_specialty(spark: SparkSession, root: str) -> DataFrame:
    return catalog.doctors_by_insurer_specialty(load_tables(spark, root))


# Availability -----------------------------------------------------------------

def occupied_slots(spark: SparkSession, root: str, site: int | None = None) -> DataFrame:
    return availability.occupied_slots(load_tables(spark, root), site)


def free_slots_horizon(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = availability.HORIZON_DAYS, **kw) -> DataFrame:
    return availability.free_slots_horizon(load_tables(spark, root), as_of, days, **kw)


def earliest_slots(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = availability.HORIZON_DAYS) -> DataFrame:
    """The earliest free appointment for each insurer and specialty."""
    return availability.earliest_slots(load_tables(spark, root), as_of, days)


def slot_utilisation(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    """Booked share of the generated slots per doctor and site, over the 30 days up to ``as_of`` by default."""
    return availability.slot_utilisation(load_tables(spark, root), as_of, **kw)


# Campaigns --------------------------------------------------------------------

def _runs(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return campaigns.run_dates(spark, first, last)


def reminder_audience(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    return campaigns.reminder_audience(load_tables(spark, root), _runs(spark, first, last))


def holiday_reminder_audience(
    spark: SparkSession, root: str, start: dt.date = AS_OF, end: dt.date = AS_OF + dt.timedelta(days=7)
) -> DataFrame:
    return campaigns.holiday_reminder_audience(load_tables(spark, root), start, end)


def reminder_messages(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    t = load_tables(spark, root)
    return campaigns.reminder_messages(campaigns.reminder_audience(t, _runs(spark, first, last)))


def route_templates(spark: SparkSession, root: str, as_of: dt.date = AS_OF, clinic_name: str = campaigns.CLINIC_NAME) -> DataFrame:
    return campaigns.route_templates(load_tables(spark, root), as_of, clinic_name)


def survey_audience(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    return campaigns.survey_audience(load_tables(spark, root), _runs(spark, first, last))


def survey_messages(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    t = load_tables(spark, root)
    return campaigns.survey_messages(campaigns.survey_audience(t, _runs(spark, first, last)))


def campaign_summary(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    return campaigns.campaign_summary(load_tables(spark, root), _runs(spark, first, last))


def _campaign_paths(spark: SparkSession, root: str, out: str | None) -> list[str]:
    folder = out or output_folder(spark, "campaigns", root)
    return [f"{folder}/{name}" for name in ("outbox", "audit", "runs")]


def daily_reminder_run(
    spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN,
    template: str = campaigns.REMINDER_TEMPLATE, out: str | None = None,
) -> DataFrame:
    """The reminder messages of each run date, published with their audit log and run summaries."""
    return campaigns.run_reminder_campaign(
        load_tables(spark, root), _runs(spark, first, last), dt.datetime.now(dt.timezone.utc), *_campaign_paths(spark, root, out), template
    )


def daily_survey_run(
    spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN,
    template: str = campaigns.SURVEY_TEMPLATE, out: str | None = None,
) -> DataFrame:
    """The survey invitations of each run date, published with their audit log and run summaries."""
    return campaigns.run_survey_campaign(
        load_tables(spark, root), _runs(spark, first, last), dt.datetime.now(dt.timezone.utc), *_campaign_paths(spark, root, out), template
    )


# State changes ------------------------------------------------------------------
# Each job writes the tables it changes below ``out``, by default the session's
# shared folder, and returns one outcome per request.

def parse_action_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Screened patient-action requests; the rejected ones are also kept apart for good, with their reason."""
    folder = out or output_folder(spark, "action-requests", root)
    screened = sinks.staged(transitions.parse_action_requests(load_tables(spark, root)), folder)
    timeline.record_once(screened.where("reject_reason IS NOT NULL"), f"{folder}/rejected", "seq")
    return screened


def apply_patient_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer the logged requests; the answers and the appointments they leave are kept (see :mod:`clinicflow.plans.timeline`)."""
    t = load_tables(spark, root)
    done = timeline.apply_requests(t, requests.actions(t.requisicoes, include_reset=True), out or output_folder(spark, "patient-actions", root))
    return done.select(*transitions.OUTCOME_COLUMNS)


def status_timeline(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every status change of every appointment: those stored before, then those of all applied logs."""
    return timeline.status_timeline(load_tables(spark, root), out or output_folder(spark, "patient-actions", root))


def reset_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set every appointment that a reset request names to status 40, whatever its status or date."""
    t = load_tables(spark, root)
    resets = requests.actions(t.requisicoes.where(F.col("rota") == requests.RESET_ROUTE), include_reset=True)
    done = timeline.apply_requests(t, resets, out or output_folder(spark, "status-resets", root), "reset")
    return done.select("seq", "codigo", "outcome", "status_before", "status_after")


def cancel_bookings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load_tables(spark, root)
    done = transitions.publish_bookings(t, transitions.booking_outcomes(t), out or output_folder(spark, "cancelled-bookings", root))
    return done.select("seq", "booking_id", "outcome", "slot_freed")


def current_appointments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The appointment table after every logged action, reset and messaging reply."""
    return current.publish_current(load_tables(spark, root), out or output_folder(spark, "current-appointments", root))


def ingest_snapshot(spark: SparkSession, root: str, out: str | None = None, version: int | None = None) -> DataFrame:
    """Publish a typed, decoded snapshot of every table (the next version by default) and report the row counts."""
    target = out or output_folder(spark, "snapshots", root)
    if version is None:
        version = (snapshots.latest_version(spark, target) or 0) + 1
    return snapshot.ingest_snapshot(load_tables(spark, root), target, version)


def apply_message_replies(spark: SparkSession, root: str) -> DataFrame:
    return replies.apply_message_replies(load_tables(spark, root))


def confirmation_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.confirmation_messages(load_tables(spark, root))


# Nested reports -------------------------------------------------------------------

def dashboard_metrics_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    """The dashboard's metrics as one nested row (period, funnel, per-day rows)."""
    return reports.dashboard_metrics_report(load_tables(spark, root), as_of, **kw)


def confirmations_page_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF, **kw) -> DataFrame:
    """One page of the confirmation list with its counters, as one nested row."""
    return reports.confirmations_page_report(load_tables(spark, root), as_of, **kw)


# Attendance and patient records ---------------------------------------------------

def no_show_rates(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Attended and missed visits per week, doctor and specialty, over the whole visit table by default."""
    return attendance.no_show_rates(load_tables(spark, root), **kw)


def frequent_no_shows(spark: SparkSession, root: str, min_missed: int = 2, **kw) -> DataFrame:
    """Patients with at least ``min_missed`` missed visits, with name and phone for a follow-up."""
    return attendance.frequent_no_shows(load_tables(spark, root), min_missed, **kw)


def reminder_responses(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per reminder run: reminded appointments answered, confirmed and cancelled by reply (every run by default)."""
    t = load_tables(spark, root)
    runs = _runs(spark, first, last) if first and last else None
    return responses.reminder_responses(t, runs)


def reply_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messaging replies per day, label and match path: applied, and reaching no appointment."""
    return responses.reply_daily_summary(load_tables(spark, root))


def duplicate_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient codes sharing a cleaned CPF or document, or a normalised name, with another code."""
    return patients.duplicate_patients(load_tables(spark, root))


# Messages, contacts and deliveries ---------------------------------------------------

def _messages(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> tuple[Tables, DataFrame, DataFrame]:
    """The tables, the campaigns' messages but rejected surveys, and the receipts of these."""
    t = load_tables(spark, root)
    messages = campaigns.outgoing_messages(t, _runs(spark, first, last)).where((F.col("campaign") == campaigns.REMINDER) | (F.col("outcome") == "queued"))
    return t, messages, provider.message_receipts(t, messages)


def resolve_contacts(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    """The contact that each outgoing message goes to, or that one must be created."""
    t, messages, _ = _messages(spark, root, first, last)
    return contacts.resolve_contacts(messages, provider.contact_book(t))[0]


def reconcile_contact_ids(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    """The contacts that the messages need to be created, with the ids from the provider's responses."""
    t, messages, receipts = _messages(spark, root, first, last)
    return contacts.reconcile_contact_ids(contacts.resolve_contacts(messages, provider.contact_book(t))[1], receipts)


def update_contact_fields(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    """The contact book with the created contacts and every message's fields written to its contact."""
    t, messages, receipts = _messages(spark, root, first, last)
    book = provider.contact_book(t)
    created = contacts.reconcile_contact_ids(contacts.resolve_contacts(messages, book)[1], receipts).where("created").drop("created")
    # the provider may have answered with a contact that the book has under another phone
    return contacts.update_contact_fields(book.unionByName(created.join(book, "contact_id", "left_anti")), messages)


def mark_sent(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    """Each reminder with its appointment's status: 44 once contact, fields and message were delivered."""
    t, messages, receipts = _messages(spark, root, first, last)
    return contacts.mark_sent(t, messages, receipts)


def write_audit_log(
    spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN, out: str | None = None,
) -> DataFrame:
    """One timestamped outcome per campaign recipient, written by campaign and day; a rerun replaces its days."""
    t = load_tables(spark, root)
    messages = campaigns.outgoing_messages(t, _runs(spark, first, last))
    delivered = contacts.delivery_status(messages, provider.message_receipts(t, messages))
    # a message without any receipt has not been tried
    tried = delivered.join(provider.message_receipts(t, messages), "message_id", "left_semi")
    path, by = out or output_folder(spark, "audit-log", root), ["campaign", "run_date"]
    log = contacts.audit_log(messages, tried, dt.datetime.now(dt.timezone.utc))
    sinks.write_parquet(log, path, by, covers=_runs(spark, first, last).withColumn("campaign", F.explode(F.array(F.lit(campaigns.REMINDER), F.lit(campaigns.SURVEY)))))
    return sinks.read_published(spark, path, by, log.schema).select(*log.columns)


# Reminders and what came of them ----------------------------------------------------

def close_reminder_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One outcome per reminder message from the delivery receipts; sent appointments are marked."""
    return provider.close_reminder_runs(load_tables(spark, root), out or output_folder(spark, "reminder-runs", root))


def delivery_report(spark: SparkSession, root: str, first: dt.date = campaigns.FIRST_RUN, last: dt.date = campaigns.LAST_RUN) -> DataFrame:
    """Per reminder run: appointments due, messages sent, failed at each stage or never tried."""
    return provider.delivery_report(load_tables(spark, root), _runs(spark, first, last))


def refresh_contacts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The contact book after the reminder runs."""
    return provider.refresh_contacts(load_tables(spark, root), out or output_folder(spark, "contact-book", root))


def confirmations_after_send(spark: SparkSession, root: str) -> DataFrame:
    """Sent reminders and the confirmations that followed them, per appointment day and doctor."""
    return reminders.confirmations_after_send(load_tables(spark, root))


def reminder_effect(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed, cancelled and missed appointments with a reminder against those without."""
    return reminders.reminder_effect(load_tables(spark, root))


def no_show_risk(spark: SparkSession, root: str, cutoff: dt.date = reminders.RISK_CUTOFF) -> DataFrame:
    """The estimated chance that each appointment from ``cutoff`` on is missed."""
    return reminders.no_show_risk(load_tables(spark, root), cutoff)


# Clashes ------------------------------------------------------------------------------

def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Live appointments at a doctor's taken time or outside the working hours."""
    return conflicts.schedule_conflicts(load_tables(spark, root))


def broken_references(spark: SparkSession, root: str) -> DataFrame:
    """Ids that point to no row, for every link between the clinic's tables."""
    return references.broken_references(load_tables(spark, root))


def slot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Slots whose free flag contradicts their bookings."""
    return conflicts.slot_audit(load_tables(spark, root))


# Patients behind appointments and replies ------------------------------------------------

def link_patients(spark: SparkSession, root: str) -> DataFrame:
    """The registered patient behind each appointment, by phone and name."""
    return patient_links.link_patients(load_tables(spark, root))


def understand_replies(spark: SparkSession, root: str) -> DataFrame:
    """What patients mean by replies that are no exact keyword."""
    return free_text.understand_replies(load_tables(spark, root))


def reschedule_offers(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = availability.HORIZON_DAYS) -> DataFrame:
    """A free time with the same doctor for every coming appointment whose patient asked for another date."""
    t = load_tables(spark, root)
    # Past appointments get no offer and take no free time, so only the requests for coming ones are replayed.
    coming = t.with_table("marcacao", t.marcacao.where(F.col("mar_data") >= F.lit(as_of)))
    now = transitions.appointments_with_status(coming, transitions.action_outcomes(coming))
    return offers.reschedule_offers(coming.with_table("marcacao", now), as_of, days)
