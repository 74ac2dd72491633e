"""Typed access to the clinic tables.

``load_tables`` returns a :class:`Tables` bundle. Each table is read lazily
with lower-case column names cast to the declared types; Windows-1252 byte
columns are decoded to text (without trimming: each query trims as its
output requires). Column pruning and filters still reach the Parquet scan,
because decoding is a projection over the scan.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.text import decode_cp1252

L, I, S, B, D, TS, DB = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.BinaryType(),
    T.DateType(),
    T.TimestampType(),
    T.DoubleType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "marcacao": _schema(
        ("mar_codigo", L), ("mar_data", D), ("mar_hora", S), ("mar_nome", B), ("mar_telefone", B),
        ("mar_ligou", I), ("mar_cadastro", L), ("mar_medico", L), ("mar_local", L), ("mar_esp", L),
        ("mar_chegada", I), ("mar_confirmacao", TS), ("mar_notif_token", S), ("mar_confirmado", I),
        ("mar_dtconf", TS), ("mar_cancelado", I), ("mar_dtcanc", TS), ("mar_motivo", S),
    ),
    "mov": _schema(
        ("mov_codigo", L), ("mov_data", D), ("mov_status", S), ("mov_paciente", L), ("mov_medico", L), ("mov_esp", L),
    ),
    "paciente": _schema(("pac_codigo", L), ("pac_nome", B), ("pac_cpf", S), ("pac_doc", S), ("pac_celular", S)),
    "medico": _schema(
        ("med_codigo", L), ("med_nome", S), ("med_apelido", S), ("med_crm", S), ("med_crmuf", S), ("med_cpf", S),
        ("med_espec", L),
    ),
    "especialidade": _schema(("esp_codigo", L), ("esp_nome", B), ("esp_cbo", S), ("esp_ativo", S)),
    "convenio": _schema(("con_codigo", L), ("con_nome", B), ("con_tipo", S), ("con_bloq", S)),
    "unidade": _schema(("loc_codigo", L), ("loc_nome", B), ("loc_endereco", B), ("loc_mapa", S)),
    "servicos_medico_convenio": _schema(("medico_id", L), ("convenio_id", L), ("servico_id", L), ("valor", DB)),
    "agenda": _schema(
        ("age_medico", L), ("age_local", L), ("age_dia", S), ("age_inicio", S), ("age_fim", S), ("age_int", I),
    ),
    "agendamento": _schema(("id", L), ("horario_id", L), ("status", S), ("motivo", S)),
    "horarios": _schema(("id", L), ("livre", I)),
    "requisicoes": _schema(("seq", L), ("received_at", TS), ("rota", S), ("corpo", S)),
    "status_history": _schema(
        ("id", L), ("mar_codigo", L), ("mar_data", D), ("status_before", I), ("status_after", I), ("changed_at", TS),
    ),
    "appointment_visits": _schema(("mar_codigo", L), ("mov_codigo", L)),
    "contacts": _schema(("contact_id", L), ("phone", S), ("name", S), ("fields", S)),
    "receipts": _schema(
        ("receipt_id", L), ("run_date", D), ("mar_codigo", L), ("stage", S), ("received_at", TS), ("http_status", I),
        ("response", S),
    ),
}

# Tables kept beside the clinic's own: what happened to appointments, and the messaging provider's side.
RECORD_TABLES = ["status_history", "appointment_visits", "contacts", "receipts"]
TABLE_NAMES = [name for name in SCHEMAS if name not in RECORD_TABLES]

def legacy_text_columns(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, T.BinaryType)]


def typed(df: DataFrame, name: str, decode: bool = True) -> DataFrame:
    """Select the declared columns of ``name`` under lower-case names and types.

    With ``decode``, Windows-1252 byte columns become text; a column that is
    already text (a published snapshot) is taken as it is.
    """
    by_lower = {c.lower(): c for c in df.columns}
    source_types = {c.lower(): t for c, t in df.dtypes}
    cols = []
    for field in SCHEMAS[name].fields:
        src = by_lower.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(S if decode and isinstance(field.dataType, T.BinaryType) else field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src}`")
        if isinstance(field.dataType, T.BinaryType):
            if source_types[field.name] == "string":
                c = c if decode else c.cast(B)
            elif decode:
                c = decode_cp1252(c.cast(B))
            else:
                c = c.cast(B)
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


class Tables:
    """The clinic tables under one root folder, read lazily and typed.

    ``root`` holds one Parquet dataset per table, named ``<table><suffix>``.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet", decode: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self.decode = decode
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def raw(self, name: str) -> DataFrame:
        """The table as stored, with no casting."""
        return self.spark.read.parquet(self.path(name))

    def undecoded(self, name: str) -> DataFrame:
        """The typed table with legacy text left as Windows-1252 bytes."""
        return typed(self.raw(name), name, decode=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = typed(self.raw(name), name, self.decode)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of the bundle in which ``name`` is replaced by ``df`` (already typed)."""
        other = copy.copy(self)
        other._cache = dict(self._cache)
        other._cache[name] = df
        return other


def load_tables(spark: SparkSession, root: str, suffix: str = ".parquet", decode: bool = True) -> Tables:
    """Open the clinic tables under ``root``; nothing is read until an action."""
    return Tables(spark, root, suffix, decode)
