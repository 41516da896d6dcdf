"""Plain-Python models of the event jobs, applied one message at a time.

They follow the listeners' documented rules directly (parse, route, apply in
arrival order) and are the brute-force check of the Spark jobs.
"""

from __future__ import annotations

import json
import re

import pandas as pd

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
FAILED_CODE = "DEVICE_UPDATE_PROCESS_FAILED"
FAILED_TEXT = "DeviceUpdateProcess#processDeviceAcceptedUpdate failed"


def _time(text):
    if not isinstance(text, str):
        return None
    try:
        ts = pd.Timestamp(text)
    except (ValueError, TypeError):
        return None
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.floor("ms")


def parse(msgs: pd.DataFrame) -> list[dict]:
    seen, out = set(), []
    for m in msgs.itertuples(index=False):
        key = (m.topic, m.partition, m.offset)
        if key in seen:
            continue
        seen.add(key)
        base = {"topic": m.topic, "partition": m.partition, "offset": m.offset, "produced_at": m.produced_at}
        try:
            v = json.loads(m.value)
        except (ValueError, TypeError):
            v = None
        if not isinstance(v, dict):
            out.append({**base, "kind": "bad_record"})
            continue
        ev = v.get("event") if isinstance(v.get("event"), dict) else {}
        device = {"device-update-events": v.get("deviceUuid"), "device-events": ev.get("deviceUuid"),
                  "device-deletion-requests": v.get("uuid")}.get(m.topic)
        if device is None:
            out.append({**base, "kind": "bad_record"})
            continue
        rec = {**base, "namespace": v.get("namespace"), "device_id": device}
        if m.topic == "device-update-events":
            t = v.get("type")
            rec["kind"] = {"DeviceUpdateCompleted": "completed", "DeviceUpdateCanceled": "canceled"}.get(t, "update_other")
            corr = v.get("correlationId")
            kind, cid = (corr.split(":", 1) + [None])[:2] if isinstance(corr, str) and ":" in corr else (corr, None)
            rec.update(correlation_kind=kind, correlation_id=cid, event_time=_time(v.get("eventTime")),
                       campaign_id=cid if kind == "campaign" else None)
            res = v.get("result") if isinstance(v.get("result"), dict) else {}
            rec.update(success=res.get("success"), result_code=res.get("code"), result_description=res.get("description"))
        elif m.topic == "device-events":
            et = ev.get("eventType") if isinstance(ev.get("eventType"), dict) else {}
            payload = ev.get("payload")
            rec.update(kind="device_event", event_type=et.get("id"), event_version=et.get("version"),
                       event_time=_time(ev.get("receivedAt")),
                       campaign_id=payload.get("campaignId") if isinstance(payload, dict) else None)
        else:
            rec.update(kind="deletion", event_time=_time(v.get("timestamp")))
        out.append(rec)
    return out


def route(events: list[dict]) -> list[dict]:
    out = []
    for e in events:
        k = e["kind"]
        action = reason = None
        if k == "bad_record":
            action, reason = "error", "bad_record"
        elif k in ("completed", "canceled") and e.get("correlation_kind") == "campaign":
            action = "report" if k == "completed" else "cancel"
        elif k == "device_event" and e.get("event_type") == "campaign_accepted":
            cid = e.get("campaign_id")
            if e.get("event_version") != 0:
                action, reason = "error", "bad_version"
            elif not (isinstance(cid, str) and UUID.match(cid)):
                action, reason = "error", "bad_payload"
            else:
                action = "accept"
        elif k == "deletion":
            action = "delete"
        if action:
            out.append({**e, "action": action, "reason": reason})
    return out


def replay(tables: dict[str, pd.DataFrame], actions=("report", "cancel", "accept", "delete")):
    """Final rows by key, the change feed, and the keys written."""
    rows = {(r.campaign_id, r.device_id): dict(update_id=r.update_id, status=r.status, result_code=r.result_code,
                                               result_description=r.result_description, updated_at=r.updated_at)
            for r in tables["device_updates"].itertuples(index=False)}
    camps = {r.campaign_id: (r.namespace, r.update_id) for r in tables["campaigns"].itertuples(index=False)}
    ext = {r.update_id: r.external_id for r in tables["updates"].itertuples(index=False)}
    tasks = set(tables["campaign_cancels"].campaign_id)
    dr = tables["director_replies"]
    affected = {(r.namespace, r.external_id, r.device_id) for r in dr[dr.kind == "affected"].itertuples(index=False)}
    by_device: dict[str, set] = {}
    for key in rows:
        by_device.setdefault(key[1], set()).add(key)
    evs = [e for e in route(parse(tables["bus_messages"])) if e["action"] in actions]
    evs.sort(key=lambda e: (e["produced_at"], e["topic"], e["partition"], e["offset"]))
    feed: dict[tuple, list] = {}
    written = set()

    def write(key, status, code, text, at, feed_text=None):
        r = rows[key]
        r.update(status=status, result_code=code, result_description=text, updated_at=at)
        feed.setdefault(key, []).append((status, code, feed_text if feed_text is not None else text, at))
        written.add(key)

    for e in evs:
        a = e["action"]
        key = (e.get("campaign_id"), e["device_id"])
        at = e["event_time"]
        if a == "report":
            if key in rows and rows[key]["status"] in ("requested", "scheduled", "accepted", "rejected", "failed"):
                status = "successful" if e.get("success") else "failed"
                text = e.get("result_description")
                write(key, status, e.get("result_code"), text[:1024] if text is not None else None, at, text)
        elif a == "cancel":
            if key in rows:
                write(key, "cancelled", None, None, at)
        elif a == "accept":
            cid = e["campaign_id"]
            if cid not in camps or cid in tasks:
                continue
            ns, update = camps[cid]
            if key not in rows:
                rows[key] = dict(update_id=update, status=None, result_code=None, result_description=None,
                                 updated_at=None)
                by_device.setdefault(key[1], set()).add(key)
            if (ns, ext.get(update), key[1]) in affected:
                write(key, "accepted", None, None, at)
            else:
                feed.setdefault(key, []).append(("scheduled", None, None, at))
                write(key, "failed", FAILED_CODE, FAILED_TEXT, at)
        elif a == "delete":
            for k in sorted(by_device.get(e["device_id"], ())):
                if rows[k]["status"] in ("requested", "scheduled"):
                    write(k, "cancelled", None, None, at)
    return rows, feed, written
