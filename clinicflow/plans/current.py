"""The appointment table as it stands after the whole request log.

Patient actions and resets change only the status, messaging replies only the
reply columns, so the two replays run independently and meet in one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinicflow.plans import replies, transitions
from clinicflow.plans.snapshot import open_snapshot
from clinicflow.sources import snapshots
from clinicflow.sources.tables import Tables

CURRENT_COLUMNS = [
    "mar_codigo", "mar_data", "mar_ligou", "mar_notif_token", "mar_confirmado", "mar_dtconf", "mar_cancelado", "mar_dtcanc",
    "mar_motivo",
]


def appointments_now(t: Tables) -> DataFrame:
    """Every appointment with all its columns, changed or not."""
    _, state = replies.apply_replies(t.marcacao, replies.labelled_replies(t.requisicoes))
    return replies.with_reply_state(transitions.appointments_with_status(t, transitions.action_outcomes(t)), state)


def publish_current(t: Tables, folder: str) -> DataFrame:
    """Publish :func:`appointments_now` as a snapshot under ``folder`` and return its state columns.

    ``snapshot.open_snapshot(t, folder)`` reads it beside all other tables of
    ``t``. A rerun replaces the version with the same rows.
    """
    snapshots.publish(folder, 1, {"marcacao": appointments_now(t)})
    return open_snapshot(t, folder).marcacao.select(*CURRENT_COLUMNS)
