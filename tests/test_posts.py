"""Post envelopes: validation, merging, shaping, archiving, and the approximate post statistics."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from quotelens.operators import posts as ps

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z")


def parse_iso(s, max_frac=None):
    if s is None or not ISO.fullmatch(s):
        return None
    frac = s[20:-1] if "." in s else ""
    if max_frac is not None and len(frac) > max_frac:
        return None
    try:
        base = dt.datetime.strptime(s[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return base + dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)


def reason(e):
    d = e["data"]
    if d is None:
        return "no_data"
    if d["text"] is None or d["text"].strip() == "":
        return "no_text"
    hist = d["edit_history_tweet_ids"]
    if not d["id"] or not hist or hist[-1] != d["id"]:
        return "bad_id"
    if d["created_at"] is not None and parse_iso(d["created_at"], 6) is None:
        return "bad_time"
    rules = e["matching_rules"]
    if not rules:
        return "no_rule"
    if any(r is None or r["id"] is None or not re.fullmatch(r"[0-9]{1,20}", r["id"]) for r in rules):
        return "bad_rule_id"
    return None


def _rank(d):
    nullable = lambda v: (0,) if v is None else (1, v)
    text = None if d["text"] is None else d["text"].encode("utf-8")
    return (len(d["edit_history_tweet_ids"]), nullable(parse_iso(d["created_at"])), nullable(d["id"]), nullable(text))


def test_merge_is_idempotent_and_order_safe(spark, sf001, tmp_path):
    env = spark.read.parquet(f"{sf001}/post_envelopes.parquet")
    root = str(tmp_path / "posts")
    once = ps.merge_into_post_table(spark, env, root)
    twice = ps.merge_into_post_table(spark, env, root)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # Newest versions first, then the older ones arriving later: the result is unchanged.
    newest = env.where(F.size("data.edit_history_tweet_ids") > 1)
    older = env.where(F.size("data.edit_history_tweet_ids") <= 1)
    root2 = str(tmp_path / "posts2")
    ps.merge_into_post_table(spark, newest, root2)
    late = ps.merge_into_post_table(spark, older, root2)
    assert late.exceptAll(once).count() == 0 and once.exceptAll(late).count() == 0


def test_archive_writes_unescaped_utf8(spark, sf0001, tmp_path):
    from quotelens.sources.tables import write_json_archive
    env = spark.read.parquet(f"{sf0001}/post_envelopes.parquet")
    out = tmp_path / "archive"
    write_json_archive(env, str(out))
    text = "".join(p.read_text(encoding="utf-8") for p in out.glob("part-*.json"))
    assert any(ord(ch) > 0x4E00 for ch in text)
    assert "\\u" not in text.replace("\\\\u", "")
    assert len(text.strip().splitlines()) == env.count()
