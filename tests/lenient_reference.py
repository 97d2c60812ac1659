"""A plain-Python statement of the lenient decoding rules, row by row, for tests."""

from __future__ import annotations

import json
import re

FIELDS = [
    ("messageId", 64), ("timestamp", 64), ("visitOrigin", None), ("deviceType", None), ("os", None),
    ("location", None), ("department", None), ("productId", 64), ("quantity", 32), ("action", None),
    ("transactionId", 64), ("paymentType", None), ("shipmentType", None),
]
MALFORMED = object()


def _double_quote(text: str) -> str:
    # Rewrite single-quoted strings and names as double-quoted JSON strings.
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c == '"':
            j = i + 1
            while j < n and text[j] != '"':
                j += 2 if text[j] == "\\" else 1
            out.append(text[i : j + 1])
            i = j + 1
        elif c == "'":
            j = i + 1
            buf = []
            while j < n and text[j] != "'":
                if text[j] == "\\" and j + 1 < n:
                    buf.append(text[j : j + 2] if text[j + 1] != "'" else "'")
                    j += 2
                else:
                    buf.append('\\"' if text[j] == '"' else text[j])
                    j += 1
            out.append('"' + "".join(buf) + '"')
            i = j + 1
        else:
            out.append(c)
            i += 1
    return "".join(out)


def decode(value):
    """The 13 decoded fields, or MALFORMED."""
    if value is None or not value.strip():
        return MALFORMED
    try:
        obj = json.loads(_double_quote(value))
    except (ValueError, RecursionError):
        return MALFORMED
    if not isinstance(obj, dict):
        return MALFORMED
    out = {}
    for name, bits in FIELDS:
        v = obj.get(name)
        if bits is None:
            if v is None:
                out[name] = None
            elif isinstance(v, str):
                out[name] = v
            elif isinstance(v, bool):
                out[name] = "true" if v else "false"
            elif isinstance(v, (int, float)):
                out[name] = json.dumps(v)
            else:
                out[name] = json.dumps(v, separators=(",", ":"))
            continue
        if v is None:
            out[name] = 0
            continue
        if isinstance(v, bool) or isinstance(v, float):
            return MALFORMED
        if isinstance(v, str):
            if not re.fullmatch(r"-?[0-9]+", v):
                return MALFORMED
            v = int(v)
        if not isinstance(v, int):
            return MALFORMED
        lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
        if not lo <= v <= hi:
            return MALFORMED
        out[name] = v
    return out


def reject_reason(value):
    d = decode(value)
    if d is MALFORMED:
        return "malformed"
    if d["location"] is None:
        return "null_location"
    if not -(2**31) <= d["productId"] <= 2**31 - 1:
        return "product_id_out_of_range"
    return None
