"""Streams equal the batch jobs for any in-order split into files, across a restart."""

import time

from pyspark.sql import functions as F

from clinicflow import jobs
from clinicflow.streaming import actions as stream_actions
from clinicflow.streaming import replies as stream_replies
from oracle import data_root


def _stream(spark, module, tmp_path, files=3):
    root = data_root("sf0.001")
    req = spark.read.parquet(f"{root}/requisicoes.parquet")
    lo, hi = req.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // files + 1
    src, state, out, ckpt = (str(tmp_path / x) for x in ("src", "state", "out", "ckpt"))
    for i in range(files):
        part = req.where((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width))
        part.coalesce(1).write.parquet(f"{src}/part={i:03d}")
        time.sleep(1.1)
        if i in (0, files - 1):
            module.start(spark, root, f"{src}/*", state, out, ckpt).awaitTermination()
    return root, {tuple(r) for r in module.outcomes(spark, out).collect()}


def test_action_stream_equals_batch(spark, tmp_path):
    root, got = _stream(spark, stream_actions, tmp_path)
    assert got == {tuple(r) for r in jobs.apply_patient_actions(spark, root).collect()}


def test_reply_stream_equals_batch(spark, tmp_path):
    root, got = _stream(spark, stream_replies, tmp_path)
    assert got == {tuple(r) for r in jobs.apply_message_replies(spark, root).collect()}


def test_request_logged_again_in_a_later_batch_is_skipped(spark, tmp_path):
    import datetime as dt

    from builders import request, write_tables
    from clinicflow.sources.tables import SCHEMAS

    base = str(tmp_path / "base")
    # Made-up phone numbers and reply texts.
    reqs = [
        request(1, "/api/confirmar", {"codigo": 1}),
        request(2, "/api/cancelar", {"codigo": 2}),
        request(3, "/webhook/mensagens", {"platform_id": "5500900000001", "text": "sim"}),
        request(4, "/api/confirmar", {"codigo": 2}),
        request(5, "/webhook/mensagens", {"platform_id": "5500900000002", "text": "cancelar"}),
    ]
    day = dt.date(2024, 1, 16)
    appts = [{"mar_codigo": 1, "mar_ligou": 44, "mar_data": day, "mar_telefone": "(00) 90000-0001"},
             {"mar_codigo": 2, "mar_ligou": 44, "mar_data": day, "mar_telefone": "(00) 90000-0002"}]
    write_tables(spark, base, marcacao=appts, requisicoes=reqs)
    schema = SCHEMAS["requisicoes"]
    cols = [f.name for f in schema.fields]
    # The second file repeats requests 2 and 3 after newer ones, as a retried log delivery would.
    files = [reqs[:3], [reqs[3], reqs[1], reqs[2], reqs[4]]]
    for module in (stream_actions, stream_replies):
        src, state, out, ckpt = (str(tmp_path / f"{module.__name__}-{x}") for x in ("src", "state", "out", "ckpt"))
        for i, rows in enumerate(files):
            spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema).coalesce(1).write.parquet(f"{src}/part={i:03d}")
            time.sleep(1.1)
            module.start(spark, base, f"{src}/*", state, out, ckpt).awaitTermination()
        got = sorted(tuple(r) for r in module.outcomes(spark, out).collect())
        batch = jobs.apply_patient_actions if module is stream_actions else jobs.apply_message_replies
        want = sorted(tuple(r) for r in batch(spark, base).collect())
        assert got == want and len({r[0] for r in got}) == len(got)


def test_retried_batch_is_read_once_and_keeps_both_attempts(spark, tmp_path):
    from clinicflow import load_tables

    root = data_root("sf0.001")
    batch = spark.read.parquet(f"{root}/requisicoes.parquet")
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    for _ in range(2):
        stream_actions.apply_batch(load_tables(spark, root), batch, 0, state, out)
    got = stream_actions.outcomes(spark, out)
    n = got.count()
    assert n == got.select("seq").distinct().count() == jobs.apply_patient_actions(spark, root).count()
    assert spark.read.parquet(out).count() == 2 * n


def test_batches_without_actions_change_nothing(spark, tmp_path):
    from builders import request, write_tables

    # Made-up phone number and reply text.
    reqs = [request(1, "/webhook/mensagens", {"platform_id": "5500900000001", "text": "sim"}), request(2, "/api/confirmar", {"codigo": 1}),
            request(3, "/api/cancelar", {"codigo": 1})]
    t = write_tables(spark, str(tmp_path / "base"), marcacao=[{"mar_codigo": 1, "mar_ligou": 44}], requisicoes=reqs)
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    for i, rows in enumerate(["seq = 1", "false", "seq = 2", "seq >= 2"]):
        stream_actions.apply_batch(t, t.requisicoes.where(rows), i, state, out)
    got = {(r.seq, r.outcome, r.status_before, r.status_after) for r in stream_actions.outcomes(spark, out).collect()}
    assert got == {(2, "applied", 44, 41), (3, "applied", 41, 42)}
