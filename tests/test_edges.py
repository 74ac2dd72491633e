"""Values at the edge of what the request log and the tables hold."""

import datetime as dt

from pyspark.sql import functions as F

from builders import request
from clinicflow.functions.calendar import minutes_of_day
from clinicflow.plans import contacts
from clinicflow.sources.requests import integer_text


def test_whole_numbers_of_any_length_are_ids(spark):
    texts = ["1234567890123456789", "2.0", " 7 ", "2.5", "99999999999999999999", "x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", integer_text(F.col("t")).alias("n"))
    assert [r.n for r in sorted(rows.collect())] == [1234567890123456789, 2, 7, None, None, None, None]


def test_huge_time_counts_as_midnight(spark):
    row = spark.createDataFrame([("99999999",)], "t string").select(minutes_of_day(F.col("t")).alias("m")).first()
    assert row.m == 0


def test_fields_go_to_the_resolved_contact_only(spark):
    book = spark.createDataFrame([("a", "5511", {"k": "old"}), ("b", "5511", {"k": "old"})], "contact_id string, phone string, fields map<string,string>")
    messages = spark.createDataFrame([("5511", dt.date(2024, 1, 15), "reminder", 1, {"k": "new"})], "platform_id string, run_date date, campaign string, source_id long, fields map<string,string>")
    got = {r.contact_id: r.fields["k"] for r in contacts.update_contact_fields(book, messages).collect()}
    assert got == {"a": "new", "b": "old"}
