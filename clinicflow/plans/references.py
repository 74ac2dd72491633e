"""Ids that lead nowhere: the legacy database declares no keys, so its links can break."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.tables import SCHEMAS, Tables

#: Each table's columns that hold ids of another table, with that table.
LINKS = {
    "marcacao": {"mar_medico": "medico", "mar_esp": "especialidade", "mar_local": "unidade"},
    "mov": {"mov_medico": "medico", "mov_esp": "especialidade", "mov_paciente": "paciente"},
    "medico": {"med_espec": "especialidade"},
    "servicos_medico_convenio": {"medico_id": "medico", "convenio_id": "convenio"},
    "agenda": {"age_medico": "medico", "age_local": "unidade"},
    "agendamento": {"horario_id": "horarios"},
    "status_history": {"mar_codigo": "marcacao"},
    "appointment_visits": {"mar_codigo": "marcacao", "mov_codigo": "mov"},
    "receipts": {"mar_codigo": "marcacao"},
}


def broken_references(t: Tables) -> DataFrame:
    """Every id that its link's target lacks, with the number of rows that hold it.

    A table is read once for all of its links, and its ids are counted before they
    meet the target's.
    """
    used = []
    for table, links in LINKS.items():
        ids = F.explode(F.array(*[
            F.struct(F.lit(column).alias("coluna"), F.lit(target).alias("target"), F.col(column).alias("valor")) for column, target in links.items()
        ]))
        rows = t[table].select(ids.alias("link")).select(F.lit(table).alias("tabela"), "link.*").where("valor IS NOT NULL")
        used.append(rows.groupBy("tabela", "coluna", "target", "valor").agg(F.count("*").alias("linhas")))
    targets = sorted({target for links in LINKS.values() for target in links.values()})
    known = reduce(DataFrame.unionAll, [
        t[name].select(F.lit(name).alias("target"), F.col(SCHEMAS[name].fields[0].name).alias("valor")) for name in targets
    ])
    return reduce(DataFrame.unionByName, used).join(known, ["target", "valor"], "left_anti").select("tabela", "coluna", "valor", "linhas")


# Reference SQL (DuckDB).
BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS tabela, '{column}' AS coluna, {column} AS valor, count(*) AS linhas FROM {table} "
    f"WHERE {column} NOT IN (SELECT {SCHEMAS[target].fields[0].name} FROM {target}) GROUP BY {column}"
    for table, links in LINKS.items() for column, target in links.items()
)
