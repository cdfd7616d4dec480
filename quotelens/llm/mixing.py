"""Mix documents of several sources to target weights by balanced sampling.

Every source gets a target size from its weight. A document is taken a whole number of times, or once more
with some probability. The cube method settles these probabilities: within small blocks it moves
them along directions that change neither the number of words nor the number of documents taken, until almost
all are 0 or 1. What is left of the blocks is gathered and treated again, until a handful of documents per source
remains. These join one block of their source that has waited untouched, and decisions are exchanged among all of them
until the words come closest to the target: what is left tends to be long, and only shorter documents can make up for it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import saved, text_or_empty

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source and no document is taken more often than this.
MOST = 3
#: Documents of a source that one task balances together, about.
BLOCK = 4096
_NEAR = 1e-9


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> dict[str | None, float]:
    """Words to take from each source: all words shared by weight, at most ``most`` times a source's size, the excess shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_names, target = float(sum(sizes.values())), [s for s in names if sizes[s]], dict.fromkeys(names, 0.0)
    while open_names:
        share = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if share * weight[s] > most * sizes[s]]
        if not full:
            target |= {s: share * weight[s] for s in open_names}
            break
        for s in full:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_names = [s for s in open_names if s not in full]
    return target


def settle(chance: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Move probabilities to 0 or 1 while their sum and their sum weighted by size stay as they are; at most two stay between."""
    chance, random = chance.astype(float), np.random.Generator(np.random.PCG64(seed))
    waiting = iter(np.flatnonzero((chance > _NEAR) & (chance < 1 - _NEAR)).tolist())
    held: list[int] = []
    while True:
        while len(held) < 3 and (i := next(waiting, None)) is not None:
            held.append(i)
        if len(held) < 3:
            return chance
        a, b, c = held
        # The direction that keeps both sums: its entries and their products with the sizes add up to 0.
        way = [float(size[b] - size[c]), float(size[c] - size[a]), float(size[a] - size[b])]
        if not any(way):
            way = [1.0, -1.0, 0.0]
        up = min((1 - chance[i]) / w if w > 0 else -chance[i] / w for i, w in zip(held, way, strict=True) if w)
        down = min(chance[i] / w if w > 0 else (chance[i] - 1) / w for i, w in zip(held, way, strict=True) if w)
        step = up if random.random() * (up + down) < down else -down
        for i, w in zip(held, way, strict=True):
            chance[i] += step * w
            if chance[i] < _NEAR or chance[i] > 1 - _NEAR:
                chance[i] = round(chance[i])
        held = [i for i in held if 0 < chance[i] < 1]


def land(chance: np.ndarray, settled: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round what ``settle`` left, then exchange decisions, largest document first, while that brings the words closer to their expectation.

    Only documents whose ``chance`` was open are exchanged. The early exchanges do nearly all of it.
    """
    taken = np.rint(settled)
    away = float(taken @ size - chance @ size)
    for i in np.argsort(-size, kind="stable").tolist():
        change = (1 - 2 * taken[i]) * size[i]
        if 0 < chance[i] < 1 and abs(away + change) < abs(away):
            taken[i] = 1 - taken[i]
            away += change
    return taken


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """How often each document is taken, so that each source comes near its target.

    Returns one row per input row: ``id_col``, size (words separated by ASCII white space; null text: 0), source_size, target
    (of its source, in words), copies and taken (copies * size). A missing source is a source of its own, sorted last. The same table
    gives the same mix. Documents without words are never taken. Other input columns are not looked at.
    """
    words = F.size(F.filter(F.split(text_or_empty(text_col), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), words.cast("long").alias("size")), "sizes")
    # One row per source.
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in per_source}
    target = source_targets(sizes, weights, most)
    rates = docs.sparkSession.createDataFrame(
        [(r["source"], r["size"], target[r["source"]], target[r["source"]] / r["size"] if r["size"] else 0.0, -(-r["n"] // BLOCK)) for r in per_source],
        "name string, source_size long, target double, rate double, blocks long")
    rows = sized.join(rates, sized["source"].eqNullSafe(rates["name"])).drop("name")
    rows = rows.withColumn("whole", F.when(F.col("size") > 0, F.least(F.floor("rate"), F.lit(most))).otherwise(0).cast("long"))
    rows = rows.withColumn("chance", F.when((F.col("size") > 0) & (F.col("whole") < most), F.col("rate") - F.col("whole")).otherwise(0.0))

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)

    def balance(last: bool):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop(columns="block").sort_values(["id", "size"], kind="stable").reset_index(drop=True)
            size = rows["size"].to_numpy()
            seed = int(pd.util.hash_pandas_object(rows[["id", "size"]], index=False).to_numpy().sum())
            chance = rows["chance"].to_numpy()
            settled = settle(chance, size, seed)
            return rows.assign(chance=land(chance, settled, size) if last else settled)
        return run

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", F.pmod(F.xxhash64("id", "size"), F.col("blocks")))

    blocks = max((-(-r["n"] // BLOCK) for r in per_source), default=0)
    # One block of each source waits for the last pass; of most sources that is all.
    rows = dealt(rows)
    waiting, rows, done = rows.filter("block = 0"), rows.filter("block > 0"), []
    between = (F.col("chance") > 0) & (F.col("chance") < 1)
    while blocks > 1:
        rows = saved(rows.groupBy("source", "block").applyInPandas(balance(False), schema), "mix")
        done.append(rows.filter(~between))
        # Each block leaves two documents at most.
        rows = dealt(rows.filter(between).withColumn("blocks", F.ceil(F.col("blocks") * 2 / BLOCK).cast("long")))
        blocks = -(-blocks * 2 // BLOCK)
    rows = saved(waiting.unionByName(rows).groupBy("source").applyInPandas(balance(True), schema), "mix")
    for part in done:
        rows = rows.unionByName(part)
    copies = F.col("whole") + F.round("chance").cast("long")
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
