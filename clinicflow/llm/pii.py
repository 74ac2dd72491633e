"""Personal data in documents: patterns propose spans, checks confirm them and
nearby words adjust their score.

A document's matches and the text between them come from one pattern each, so
the place of every match follows from running lengths. All of it is built-in
array and text functions: documents are neither exploded nor shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.shared import read_table, text_of

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.6
RUN = 128


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _ip(match: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return match.rlike(rf"^{part}(\.{part}){{3}}$")


def _iban(match: Column) -> Column:
    """ISO 7064 mod 97: country and check digits go last, letters count 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise((acc * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


def _always(match: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` never starts inside a run that it could have started earlier, so
    long runs of letters or digits take linear time. ``score`` is what a confirmed
    match is worth without context; kinds below ``MIN_SCORE`` need a word of
    ``context`` before them.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.7, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip, 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.6, "phone|call|tel|mobile|fax"),
)
ADDED_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _iban, 0.7, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", _always, 0.4, "ssn|social|security"),
)


def running_total(lengths: Column) -> Column:
    """Running sums of an array, in runs of ``RUN`` so that long arrays stay cheap."""
    add = lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x))
    zero = F.array(F.lit(0).cast("long"))
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / RUN).cast("int")), lambda i: F.aggregate(F.slice(lengths, i * RUN + 1, RUN), zero, add))
    before = F.aggregate(F.transform(runs, lambda r: F.element_at(r, -1)), zero, add)
    return F.flatten(F.transform(runs, lambda r, i: F.transform(F.slice(r, F.lit(2), F.size(r)), lambda x: x + F.get(before, i))))


def _spans(kind: Kind, matches: Column, between: Column, ends: Column) -> Column:
    """Confirmed matches as structs ``kind, start, end, score``."""

    def span(m: Column, i: Column) -> Column:
        near = F.lower(F.right(F.get(between, i), F.lit(CONTEXT_CHARS))).rlike(kind.context)
        end = F.get(ends, i)
        return F.struct(
            F.lit(kind.name).alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"),
            (F.lit(kind.score) + F.when(near, F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))).alias("score"), kind.confirmed(m).alias("ok"),
        )

    kept = F.filter(F.transform(matches, span), lambda s: s["ok"] & (s["score"] >= MIN_SCORE))
    return F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"]))


SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = BASE_KINDS + ADDED_KINDS) -> DataFrame:
    """``doc_id`` and one array of spans per kind, named after it.

    Places count code points, ``end`` is exclusive. Per kind, matches are the
    leftmost ones that do not overlap; a match that fails its check is dropped.
    Null and empty texts have no spans. Repeated rows each get their row.
    """
    out = docs.select("doc_id", text_of(docs).alias("text"))
    out = out.select("*", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"m_{k.name}") for k in kinds])
    some = {k.name: F.size(f"m_{k.name}") > 0 for k in kinds}
    out = out.select("doc_id", *[f"m_{k.name}" for k in kinds], *[F.when(some[k.name], F.split("text", k.pattern, -1)).alias(f"b_{k.name}") for k in kinds])
    sizes = lambda k: F.transform(f"m_{k.name}", lambda m, i: (F.length(m) + F.length(F.get(f"b_{k.name}", i))).cast("long"))
    out = out.select("*", *[F.when(some[k.name], running_total(sizes(k))).alias(f"e_{k.name}") for k in kinds])
    spans = [F.when(some[k.name], _spans(k, F.col(f"m_{k.name}"), F.col(f"b_{k.name}"), F.col(f"e_{k.name}"))).otherwise(F.array().cast(SPANS)).alias(k.name) for k in kinds]
    return out.select("doc_id", *spans)


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by kind and then by start."""
    texts = F.transform(F.concat(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(texts, ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read_table(spark, root, "documents"))
    base = [k.name for k in BASE_KINDS]
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(span_list(*base), 256).alias("base_sha256"), span_list(*base, *[k.name for k in ADDED_KINDS]).alias("spans"),
    )
