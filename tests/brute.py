"""Plain-Python restatements of the event rules, used as independent checks."""

import json
import re
from datetime import datetime, timezone

FIELDS = ("event_id", "user_id", "amount", "device_type", "country", "timestamp")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


class _Reject(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise _Reject(name)


def decode(value: bytes):
    """(outcome, python value)"""
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "unknown", None
    try:
        obj = json.loads(text, object_pairs_hook=_no_dups, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "json_decode", None
    return "decoded", obj


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def validate(value: bytes):
    outcome, obj = decode(value)
    if outcome != "decoded":
        return outcome, None
    if not isinstance(obj, dict):
        return "schema_validation", None
    if set(obj) != set(FIELDS):
        return "schema_validation", None
    ok = (
        isinstance(obj["event_id"], str) and len(obj["event_id"]) >= 1
        and isinstance(obj["user_id"], str) and len(obj["user_id"]) >= 1
        and _is_num(obj["amount"]) and obj["amount"] >= 0
        and isinstance(obj["device_type"], str) and obj["device_type"] in ("mobile", "web", "tablet")
        and isinstance(obj["country"], str) and 2 <= len(obj["country"]) <= 3
        and isinstance(obj["timestamp"], str)
    )
    return ("valid", obj) if ok else ("schema_validation", None)


def event_time_us(ts: str, broker_us: int):
    if ISO.fullmatch(ts):
        text = ts.replace(" ", "T")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        try:
            dt = datetime.fromisoformat(text)
        except ValueError:
            return broker_us, False
        if dt.tzinfo is None:
            dt = dt.replace(tzinfo=timezone.utc)
        delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds, True
    return broker_us, False


def velocities(events, window_us=600_000_000):
    """events: list of (seq, user, us). Returns {seq: velocity} by brute force."""
    by_user = {}
    for seq, user, us in events:
        by_user.setdefault(user, []).append((us, seq))
    out = {}
    for rows in by_user.values():
        rows.sort()
        for i, (us, seq) in enumerate(rows):
            out[seq] = sum(1 for j in range(i + 1) if rows[j][0] > us - window_us)
    return out


def broken_rules(value: bytes) -> set:
    """Every rule a raw record breaks; field rules only for present fields of objects."""
    outcome, obj = decode(value)
    if outcome == "unknown":
        return {"not_utf8"}
    if outcome == "json_decode":
        return {"not_json"}
    if not isinstance(obj, dict):
        return {"not_object"}
    rules = set()
    if any(k not in obj for k in FIELDS):
        rules.add("missing_field")
    if any(k not in FIELDS for k in obj):
        rules.add("extra_field")
    for key in ("event_id", "user_id"):
        if key in obj and not (isinstance(obj[key], str) and len(obj[key]) >= 1):
            rules.add(f"bad_{key}")
    if "amount" in obj and not (_is_num(obj["amount"]) and obj["amount"] >= 0):
        rules.add("bad_amount")
    if "device_type" in obj and obj["device_type"] not in ("mobile", "web", "tablet"):
        rules.add("bad_device_type")
    if "country" in obj and not (isinstance(obj["country"], str) and 2 <= len(obj["country"]) <= 3):
        rules.add("bad_country")
    if "timestamp" in obj and not isinstance(obj["timestamp"], str):
        rules.add("bad_timestamp")
    return rules
