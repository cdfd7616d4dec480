"""Spelling variants, near-duplicate embeddings and filter interactions against brute force. All rows are made up for the tests."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelens.llm import embeddings, filter_audit, spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants(spark):
    random = np.random.default_rng(5)
    counts = Counter({"aabbaab": 900, "aabbaa": 80, "aabbaaab": 81, "straße": 30, "straßen": 2, "Étranger": 9, "étranger": 200, "a" * 40_000: 2, "a" * 40_001: 50, "rare": 1})
    for word in ["".join(random.choice(list("ab"), random.integers(5, 9))) for _ in range(300)]:
        counts[word] += int(2 ** random.integers(0, 12))
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 5}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and v != w and one_apart(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 3), ("", 3)], "word string, n int")
    rows = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n"))
    assert {tuple(r) for r in spelling.spelling_variants(rows, least_letters=5).collect()} == want and len(form) > 20
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Été, ABC-DÉf x1y İb",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(spelling.letter_runs(F.col("text"))).collect()] == [["Été", "abc", "dÉf", "x", "y", "b"], [], []]
    assert [r[0] for r in texts.select(spelling.letter_runs(F.col("text"), 3)).collect()] == [["Été", "abc", "dÉf"], [], []]


def brute_links(rows, cosine):
    """(links, smallest id reachable) of each row."""
    unit = [None if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v) else np.array(v) / max(map(abs, v)) for _, v in rows]
    unit = [None if v is None else v / np.linalg.norm(v) for v in unit]
    links = [[j for j, b in enumerate(unit) if j != i and a is not None and b is not None and len(a) == len(b) and a @ b >= cosine] for i, a in enumerate(unit)]
    root = list(range(len(rows)))
    while True:
        after = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
        if after == root:
            break
        root = after
    groups = {}
    for i, r in enumerate(root):
        groups.setdefault(r, []).append(rows[i][0])
    return Counter((i, len(links[k]), min((x for x in groups[root[k]] if x is not None), default=None)) for k, (i, _) in enumerate(rows))


@pytest.mark.parametrize("block", [1024, 7])
def test_near_duplicate_embeddings(spark, monkeypatch, block):
    """Groups of all widths: tight ones are balls, wide ones hang together by some of their members only."""
    monkeypatch.setattr(embeddings, "BLOCK", block)
    monkeypatch.setattr(embeddings, "RECALL", 0.9999)
    random = np.random.default_rng(8)
    vectors = []
    for spread in (0, 0.002, 0.01, 0.015, 0.02, 0.025, 0.03, 0.035):
        for centre in random.normal(size=(4, 64)) / 8:
            second = centre + random.normal(size=64) * 0.037
            vectors += [(c + random.normal(size=64) * spread) * random.uniform(0.1, 9) for c in (centre, second) for _ in range(12)]
    rows = [(1000 - i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1, None), (2, []), (3, [0.0] * 64), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [1.0, 2.0]), (7, [2.0, 4.0]), (7, [2.0, 4.0]), (None, [1e300, 2e300]), (None, [5.0]), (8, [float("inf")] * 64)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, ball int").repartition(3)
    found = embeddings.near_duplicate_embeddings(table).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in found) == brute_links(rows, 0.95)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert embeddings.near_duplicate_embeddings(table.limit(0)).count() == 0


def test_share_of_links_found_at_the_threshold(spark):
    """Pairs exactly at a cosine of 0.95, the hardest to find."""
    random = np.random.default_rng(2)
    rows = []
    for i in range(1500):
        a, b = np.linalg.qr(random.normal(size=(64, 2)))[0].T
        rows += [(2 * i, a.tolist()), (2 * i + 1, (0.9501 * a + math.sqrt(1 - 0.9501**2) * b).tolist())]
    found = embeddings.near_duplicate_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.filter("n_links = 1 and component_id = vec_id - vec_id % 2").count() > 0.95 * 3000


def test_filter_interactions(spark):
    random = np.random.default_rng(4)
    texts = [None, "", "x # y", "ABC " * 200, "a b c"] + [" ".join(random.choice(["Ab", "c|", "d", "e", "É"] if k % 3 else [f"w{j}" for j in range(300)], random.integers(1, 250))) for k in range(60)]
    docs = [(i, texts[random.integers(len(texts))], [None, "", "de", "en"][random.integers(4)]) for i in range(250)]
    labels = [(i, [None, 0, 1][random.integers(3)], int(random.integers(2))) for i in range(0, 250, 2)] + [(4, 1, 1), (999, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    seen, fails = set(), {}
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {f for f, failed in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), text in seen), strict=True) if failed}
        seen.add(text)
    want, shapley = {}, Counter()
    for part in ("", "de", "en"):
        for order in itertools.permutations("ABCDE"):
            left = {i for i, _, lang in docs if (lang or "") == part}
            everything = set(left)
            for step, f in enumerate(order, 1):
                failing = {i for i in everything if f in fails[i]}
                removed = left & failing
                left = left - removed
                shapley[part, f] += len(removed)
                want[part, "".join(order), step] = (len(left), len(removed), len(failing - removed), sum(fails[i] == {f} for i in everything), len(removed & good), len(removed & toxic))
    found = filter_audit.filter_orders(filter_audit.failure_cells(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, mask string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == want and len(found) == 3 * 600
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert filter_audit.filter_orders(filter_audit.failure_cells(spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
