"""Plain-Python statements of what some queries return, for comparison on small tables."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

LONGS = {"time", "volume", "pvolume", "openInt", "transactionNum"}
INTS = {"stockStatus"}
DOUBLES = {"lastPrice", "open", "high", "low", "lastClose", "amount", "lastSettlementPrice", "settlementPrice"}
STRINGS = {"_id", "stock_code"}
DOUBLE_LISTS = {"askPrice", "bidPrice"}
LONG_LISTS = {"askVol", "bidVol"}


def rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def _int(v, bits):
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def _double(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return None


def _list(v, conv):
    if not isinstance(v, list):
        return None
    out = []
    for x in v:
        if x is None:
            out.append(None)
            continue
        c = conv(x)
        if c is None:
            return None
        out.append(c)
    return out


def decode_tick(value: bytes | None) -> tuple[bool, dict]:
    """(is_object, fields) of a tick payload, with the topic's permissive typing."""
    empty = {k: None for k in LONGS | INTS | DOUBLES | STRINGS | DOUBLE_LISTS | LONG_LISTS}
    if value is None:
        return False, empty
    try:
        obj = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return False, empty
    if not isinstance(obj, dict):
        return False, empty
    out = dict(empty)
    for k, v in obj.items():
        if k in LONGS:
            out[k] = _int(v, 64)
        elif k in INTS:
            out[k] = _int(v, 32)
        elif k in DOUBLES:
            out[k] = _double(v)
        elif k in STRINGS:
            out[k] = v if isinstance(v, str) else None
        elif k in DOUBLE_LISTS:
            out[k] = _list(v, _double)
        elif k in LONG_LISTS:
            out[k] = _list(v, lambda x: _int(x, 64))
    return True, out


def message_text(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return None
    if isinstance(obj, dict) and isinstance(obj.get("message"), str):
        return obj["message"]
    return None


def late_report(base: str) -> dict[int, tuple[int, int, int]]:
    per: dict[int, list] = {}
    for r in rows(base, "tick_messages"):
        ok, t = decode_tick(r["value"])
        if t["time"] is not None:
            per.setdefault(r["partition"], []).append((r["offset"], t["time"]))
    out = {}
    for p, msgs in per.items():
        msgs.sort()
        best, n_late, worst = None, 0, 0
        for _, t in msgs:
            if best is not None and t < best:
                n_late += 1
                worst = max(worst, best - t)
            best = t if best is None else max(best, t)
        out[p] = (len(msgs), n_late, worst)
    return out


# Java regex semantics written out for Python: \s is [ \t\n\x0B\f\r] and '.' stops at line terminators.
_JWS = " \t\n\x0b\x0c\r"
_URL = re.compile(rf"http[^{_JWS}]+|www[^\n\r\u0085\u2028\u2029][^{_JWS}]+")
_NON_LETTER = re.compile(rf"[^a-zA-Z{_JWS}\u4e00-\u9fff]")
_RUN = re.compile(rf"[{_JWS}]+")


def clean_tokens(text: str | None) -> list[str] | None:
    if text is None:
        return None
    s = _NON_LETTER.sub("", _URL.sub("", text.lower()))
    return _RUN.sub(" ", s).strip(" ").split(" ")


def java_tokenize(text: str) -> list[str]:
    """Lower-case and split at each single whitespace character; trailing empty strings dropped."""
    parts = re.split(rf"[{_JWS}]", text.lower())
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _fmix(h: int) -> int:
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    return h ^ (h >> 16)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit as a signed int."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h = _fmix(h)
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str, n: int = 1 << 18) -> int:
    return murmur3_32(term.encode("utf-8")) % n
