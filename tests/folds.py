"""Plain sequential models of the state-changing jobs, row by row in Python,
used to check the set-based Spark plans on real tables."""

from __future__ import annotations

import json
import re

ACTION_ROUTES = {"/api/confirmar": "confirmar", "/api/cancelar": "cancelar", "/api/reagendar": "reagendar"}
RESET_ROUTE = "/api/dashboard/reset-status"


def parse_code(body: str):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    v = obj.get("codigo")
    if v is None or isinstance(v, bool):
        return None
    text = str(v).strip() if not isinstance(v, float) else repr(v)
    if re.fullmatch(r"-?[0-9]{1,18}", text):
        return int(text)
    return None


def fold_actions(requests, statuses, routes):
    """requests: iterable of (seq, rota, corpo); statuses: {code: status}. Returns {seq: outcome tuple}."""
    state = dict(statuses)
    seen = {}
    for seq, rota, corpo in sorted(requests, key=lambda r: r[0]):
        if seq in seen or rota not in routes:
            continue
        action = routes[rota]
        code = parse_code(corpo)
        if code is None or code == 0:
            seen[seq] = (code, action, "missing_code", None, None)
            continue
        if code not in state:
            seen[seq] = (code, action, "unknown_code", None, None)
            continue
        before = state[code]
        if action == "confirmar":
            if before == 41:
                outcome, after = "already", 41
            elif before in (42, 43):
                outcome, after = "rejected", before
            else:
                outcome, after = "applied", 41
        elif action == "cancelar":
            outcome, after = ("rejected", 42) if before == 42 else ("applied", 42)
        elif action == "reagendar":
            outcome, after = ("rejected", 43) if before == 43 else ("applied", 43)
        else:
            outcome, after = "applied", 40
        state[code] = after
        seen[seq] = (code, action, outcome, before, after)
    return seen, state


def parse_reply(body: str):
    """(phone digits, upper-cased trimmed text, token) of a webhook body."""
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return "", "", None
    if not isinstance(obj, dict):
        return "", "", None

    def text_of(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v)
        return str(v)

    phone = re.sub(r"[^0-9]", "", text_of(obj.get("platform_id")) or "")
    text = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text_of(obj.get("text")) or "").upper()
    token = text_of(obj.get("context_id")) or text_of(obj.get("token")) or None
    return phone, text, token


def reply_label(text, token):
    if text in ("1", "SIM", "CONFIRMAR"):
        return "confirmado"
    if text in ("3", "CANCELAR", "NAO", "NÃO"):
        return "cancelado"
    if text in ("2", "REAGENDAR") and token is not None:
        return "reagendar"
    return "ignorado"


def fold_replies(requests, appointments):
    """requests: (seq, received_at, rota, corpo); appointments: dicts with code, date, digits, token, cancelado.

    Returns ({seq: (label, path, matched, applied)}, {code: final state dict}).
    """
    import datetime as dt

    by_token, by_date = {}, {}
    state = {}
    for a in appointments:
        state[a["code"]] = dict(a, confirmado=a.get("confirmado"), dtconf=a.get("dtconf"), dtcanc=a.get("dtcanc"),
                               motivo=a.get("motivo"), live_token=a["token"], touched=False)
        if a["token"] is not None:
            by_token.setdefault(a["token"], []).append(a["code"])
        by_date.setdefault(a["date"], []).append(a["code"])
    out = {}
    seen = set()
    for seq, received_at, rota, corpo in sorted(requests, key=lambda r: r[0]):
        if rota != "/webhook/mensagens" or seq in seen:
            continue
        seen.add(seq)
        phone, text, token = parse_reply(corpo)
        label = reply_label(text, token)
        matched = applied = 0
        path = "token" if token is not None else "phone" if len(phone) >= 8 else "short_phone"
        if label in ("confirmado", "cancelado"):
            if token is not None:
                codes = by_token.get(token, [])
            elif len(phone) >= 8:
                day = received_at.date()
                codes = [c for k in range(4) for c in by_date.get(day + dt.timedelta(days=k), [])
                         if len(state[c]["digits"]) >= 8 and state[c]["digits"].endswith(phone)]
            else:
                codes = []
            if token is not None:
                codes = [c for c in codes if state[c]["live_token"] == token]
            matched = len(codes)
            for c in codes:
                s = state[c]
                cancelled = s["cancelado"] not in (None, 0)
                if label == "confirmado":
                    if cancelled:
                        continue
                    s["confirmado"], s["dtconf"] = 1, received_at
                else:
                    s["cancelado"], s["dtcanc"], s["motivo"] = 1, received_at, "Paciente respondeu CANCELAR via WhatsApp"
                if token is not None:
                    s["live_token"] = None
                s["touched"] = True
                s.setdefault("applied", []).append((seq, label, received_at, path))
                applied += 1
        out[seq] = (label, path, matched, applied)
    return out, state
