"""clinicflow: a clinic's scheduling analytics and messaging jobs on Apache Spark.

The package turns the tables of an appointment system (appointments, visits,
patients, catalogs, weekly schedules, bookings and a raw request log) into
confirmation-funnel reports, catalog searches, patient matches, free-slot
calendars, reminder and survey campaigns, replayed appointment state, and
attendance, slot-utilisation and reminder-response reports.

Every operator is a function from DataFrames to DataFrames; nothing collects
rows to the driver, reads the wall clock or calls the network.
"""

from clinicflow.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
