"""The clinic tables read straight from the scheduling database over JDBC.

Each table with a numeric key is read in parallel: one small query fetches
the key's minimum, maximum and row count, and Spark splits the key range into
``ceil(rows / rows_per_partition)`` strided ranges (at most
``max_partitions``), one query per task. Tables without a key (the weekly
blocks and the doctor-insurer bridge) are catalog-sized and read in one task.
The request log is not a database table; it is read from Parquet files.

Column names are lower-cased and cast by the same typing as the Parquet
loader, so every job runs unchanged on either source. Reading a snapshot
from a live database is not repeatable; publish one with
``clinicflow.plans.snapshot`` when jobs must agree on the same data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from clinicflow.sources.tables import Tables

# Key column of each table that has one; the range of this column is split across tasks.
KEYS = {
    "marcacao": "mar_codigo", "mov": "mov_codigo", "paciente": "pac_codigo", "medico": "med_codigo",
    "especialidade": "esp_codigo", "convenio": "con_codigo", "unidade": "loc_codigo",
    "agendamento": "id", "horarios": "id", "status_history": "id", "contacts": "contact_id", "receipts": "receipt_id",
}

# Names in the database where they differ from the bundle's names.
DATABASE_NAMES = {"unidade": "local"}

ROWS_PER_PARTITION = 1_000_000
MAX_PARTITIONS = 4096


def partition_plan(lo: int | None, hi: int | None, rows: int, rows_per_partition: int = ROWS_PER_PARTITION,
                   max_partitions: int = MAX_PARTITIONS) -> tuple[int, int, int] | None:
    """(lowerBound, upperBound, numPartitions) for a key range, or None to read in one task.

    Spark's JDBC reader turns the bounds into strided ranges whose first and
    last are open, so rows outside the bounds are still read.
    """
    if lo is None or hi is None or rows <= rows_per_partition or hi <= lo:
        return None
    n = min(max_partitions, math.ceil(rows / rows_per_partition), hi - lo + 1)
    return (int(lo), int(hi) + 1, int(n)) if n > 1 else None


class JdbcTables(Tables):
    """A :class:`Tables` bundle whose tables come from a JDBC database.

    ``url`` and ``properties`` (user, password, driver) are passed to
    ``spark.read.jdbc``; ``events_root`` is the folder holding the request
    log as ``requisicoes.parquet``.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None, events_root: str | None = None,
                 names: dict | None = None, rows_per_partition: int = ROWS_PER_PARTITION,
                 max_partitions: int = MAX_PARTITIONS, decode: bool = True):
        super().__init__(spark, events_root or "", ".parquet", decode)
        self.url = url
        self.properties = dict(properties or {})
        self.names = {**DATABASE_NAMES, **(names or {})}
        self.rows_per_partition = rows_per_partition
        self.max_partitions = max_partitions

    def _read(self, table: str, **kw) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties, **kw)

    def raw(self, name: str) -> DataFrame:
        if name == "requisicoes":
            if not self.root:
                raise ValueError("the request log needs events_root")
            return super().raw(name)
        table = self.names.get(name, name)
        key = KEYS.get(name)
        if key is None:
            return self._read(table)
        row = self._read(f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {table}) bounds").first()
        plan = partition_plan(row[0], row[1], int(row[2] or 0), self.rows_per_partition, self.max_partitions)
        if plan is None:
            return self._read(table)
        lo, hi, n = plan
        return self._read(table, column=key, lowerBound=lo, upperBound=hi, numPartitions=n)


def load_jdbc_tables(spark: SparkSession, url: str, properties: dict | None = None, events_root: str | None = None,
                     **kw) -> JdbcTables:
    """Open the clinic tables in a database; each table is read when a job first uses it."""
    return JdbcTables(spark, url, properties, events_root, **kw)
