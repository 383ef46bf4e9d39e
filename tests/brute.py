"""Plain-Python statements of event semantics, used to check the Spark jobs."""

import datetime as dt
import hashlib
import json
import re

EPOCH = dt.datetime(1970, 1, 1)
MILLISECOND = dt.timedelta(milliseconds=1)


def parse(value):
    """The event object, or None when the text is not a JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def src(obj):
    s = obj.get("source") if obj else None
    return s if isinstance(s, dict) else None


def order_position(obj):
    s = src(obj)
    if not s:
        return None
    f, p = s.get("file"), s.get("pos")
    m = re.search(r"\.([0-9]+)$", f) if isinstance(f, str) else None
    if not m or not isinstance(p, int) or isinstance(p, bool):
        return None
    r = s.get("row")
    return (int(m.group(1)), p, r if isinstance(r, int) else 0)


def replay_group(obj):
    s = src(obj)
    if not s:
        return None
    f, p, r = s.get("file"), s.get("pos"), s.get("row")
    if not (isinstance(f, str) and f != "" and isinstance(p, int) and isinstance(r, int)):
        return None
    op = obj.get("op")
    return (s.get("db"), s.get("table"), f, p, r, None if op is None else str(op))


def log_order_key(seq, obj):
    p = order_position(obj)
    return (1, p, seq) if p else (0, (0, 0, 0), seq)


def fingerprint(value):
    return hashlib.sha256(("null" if value is None else value).encode("utf-8")).hexdigest()[:16]


def _text(v):
    """A JSON member as keying reads it: string content, numbers as written, 'null' when missing."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def _is_int(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    return isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v) is not None


def business_key(value, rules):
    """(key, key_kind) of one landed value, following the key steps in order."""
    fp = fingerprint(value)
    obj = parse(value)
    if obj is None:
        return "error-" + fp, "error"
    after, before = obj.get("after"), obj.get("before")
    img = after if isinstance(after, dict) else before if isinstance(before, dict) else None
    s = src(obj)
    t = s.get("table") if s else None
    t = None if t is None else _text(t)
    if img is not None:
        if t in rules:
            prefix, column = rules[t]
            return prefix + _text(img.get(column)), "rule"
        return (t if t else "unknown_table") + "_" + _text(img.get("id")), "default"
    ts = obj.get("ts_ms")
    if ts is not None and not _is_int(ts):
        return "error-" + fp, "error"
    sts = (s or {}).get("ts_ms")
    tsv = int(ts) if ts is not None and int(ts) != 0 else int(sts) if _is_int(sts) and int(sts) != 0 else 0
    s = s or {}
    f = s.get("file")
    if (f is not None and _text(f) != "") or s.get("pos") is not None or s.get("row") is not None or tsv != 0:
        parts = ["unknown", str(tsv), _text(f), _text(s.get("pos")), _text(s.get("row")), _text(obj.get("op"))]
        return "-".join(parts), "position"
    return "unknown-" + fp, "content"
