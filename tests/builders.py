"""Small clinic tables written by the tests themselves, read back through the normal loader."""

from __future__ import annotations

import json
import os

from clinicflow.sources.tables import SCHEMAS, load_tables
from pyspark.sql import types as T


def _value(field: T.StructField, v):
    if isinstance(field.dataType, T.BinaryType) and isinstance(v, str):
        return v.encode("cp1252")
    return v


def write_tables(spark, root: str, **data):
    """Write every clinic table under ``root`` (empty unless given as a list of dicts) and open them."""
    os.makedirs(root, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [tuple(_value(f, r.get(f.name)) for f in schema.fields) for r in data.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return load_tables(spark, root)


def request(seq: int, rota: str, body, received_at=None):
    """A logged request; ``body`` is a dict (sent as JSON) or raw text."""
    import datetime as dt

    text = body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)
    return {"seq": seq, "received_at": received_at or dt.datetime(2024, 1, 15, 9, 0) + dt.timedelta(minutes=seq), "rota": rota, "corpo": text}
