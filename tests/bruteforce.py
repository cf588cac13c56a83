"""Plain-Python restatements of the parsing and geo rules, for brute-force checks."""

import json
import re
import unicodedata

JAVA_TRIM = "".join(chr(i) for i in range(0x21))
_DOUBLE = re.compile(r"[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)", re.ASCII)
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def java_int(s):
    if not s:
        return None
    sign, t = 1, s
    if t[0] in "+-":
        sign, t = (-1 if t[0] == "-" else 1), t[1:]
    if not t:
        return None
    v = 0
    for ch in t:
        d = unicodedata.decimal(ch, None)
        if d is None:
            return None
        v = v * 10 + d
    v *= sign
    return v if -(2**31) <= v < 2**31 else None


def java_double(s):
    if s is None:
        return None
    t = s.strip(JAVA_TRIM)
    if not _DOUBLE.fullmatch(t):
        return None
    t = t.rstrip("fFdD") if t[-1] in "fFdD" and "Infinity" not in t else t
    if "NaN" in t:
        return float("nan")
    if "Infinity" in t:
        return float("-inf") if t.startswith("-") else float("inf")
    return float(t)


def geohash(lat, lon, precision=8):
    lat_r, lon_r = [-90.0, 90.0], [-180.0, 180.0]
    out, even, bits, value = [], True, 0, 0
    while len(out) < precision:
        r, v = (lon_r, lon) if even else (lat_r, lat)
        mid = (r[0] + r[1]) / 2
        if v >= mid:
            value, r[0] = value * 2 + 1, mid
        else:
            value, r[1] = value * 2, mid
        even, bits = not even, bits + 1
        if bits == 5:
            out.append(ALPHABET[value])
            bits, value = 0, 0
    return "".join(out)


def in_box(lon, lat):
    return 73 <= lon <= 135 and 3 <= lat <= 54


def blank(s):
    ws = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f     　") | {chr(c) for c in range(0x2000, 0x200B) if c != 0x2007}
    return s is None or all(ch in ws for ch in s)


def java_split(s, d):
    parts = s.split(d)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if s != "" and parts == [""]:
        return []
    return parts


def parse(body):
    try:
        return True, json.loads(body)
    except (ValueError, TypeError):
        return False, None


def _status_ok(doc):
    st = doc.get("status") if isinstance(doc, dict) else None
    if isinstance(st, bool) or st is None:
        return False
    try:
        return float(st) != 0
    except (TypeError, ValueError):
        return False


def _text(v):
    if v is None:
        return "null"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def business_areas(doc):
    if not _status_ok(doc):
        return ""
    rg = doc.get("regeocode")
    if not isinstance(rg, dict) or not rg:
        return ""
    ac = rg.get("addressComponent")
    if not isinstance(ac, dict) or not ac:
        return ""
    ba = ac.get("businessAreas")
    if not isinstance(ba, list) or not ba:
        return ""
    return ",".join(_text(e.get("name")) for e in ba if isinstance(e, dict))


def reply_ok(doc):
    if not _status_ok(doc):
        return False
    rg = doc.get("regeocode")
    if not isinstance(rg, dict) or not rg:
        return False
    pois = rg.get("pois")
    return isinstance(pois, list) and len(pois) > 0


def poi_objects(doc):
    return [e for e in doc["regeocode"]["pois"] if isinstance(e, dict)]
