"""Near duplicates among embeddings by hashing for the Euclidean distance.

On normalised vectors a cosine is a distance. Random projections, cut into steps of WIDTH, put vectors that lie
close together into the same bucket of most tables and others into different ones. What shares a bucket is
compared exactly.

Copies come first: vectors around one centre, all so near to it that any two of them are linked, count as one ball.
Balls, not their members, are compared with each other, so a large group of copies costs no more than its size. Only where
the centres leave open whether members of two balls are linked, these members are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.components import connected_components
from quotelens.llm.tables import saved
from quotelens.llm.wordhash import mix

WIDTH = 2.0
#: Share of the pairs exactly at the threshold that the tables find; closer pairs are found more often.
RECALL = 0.97
#: Vectors compared in one task, and in one block of a bucket that holds more.
FRAGMENT, BLOCK = 20_000, 1024
#: Angles are compared with this slack before the exact comparison.
SLACK = 1e-7


def collision(distance: float) -> float:
    """Chance that one projection puts two vectors at this distance into the same step."""
    r = WIDTH / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, cosine: float) -> tuple[int, int]:
    """(projections per table, tables): about one unrelated vector in ten shares a bucket with another one, whatever their number."""
    projections = math.ceil(math.log(10 * max(vectors, 10)) / -math.log(collision(math.sqrt(2))))
    found = collision(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, math.ceil(math.log(1 - RECALL) / math.log(1 - found))


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length 1."""
    m = np.stack(vectors.to_numpy()).astype(np.float64)
    m /= np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt(np.einsum("ij,ij->i", m, m))[:, None]


def _buckets(projections: int, tables: int, seed: int, keep: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """(bucket, ``keep``) of every vector in every table, each once a batch."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn: dict[int, tuple] = {}
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                if size not in drawn:
                    random = np.random.default_rng((seed, size))
                    drawn[size] = (random.normal(size=(size, tables * projections)), random.uniform(0, WIDTH, tables * projections),
                                   random.integers(1, 2**63, (tables, projections), dtype=np.uint64) | np.uint64(1))
                axes, shifts, factors = drawn[size]
                steps = np.floor((units(rows["vector"]) @ axes + shifts) / WIDTH).astype(np.int64).view(np.uint64)
                keys = mix((steps.reshape(len(rows), tables, projections) * factors).sum(axis=2) + np.arange(tables, dtype=np.uint64))
                yield pd.DataFrame({"bucket": keys.view(np.int64).ravel(), keep: np.repeat(rows[keep].to_numpy(), tables)}).drop_duplicates()
    return hashed


def _cosines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The columns of each batch with the cosine of ``vector`` and ``other`` in their place."""
    for batch in batches:
        if len(batch):
            same = (batch["vector"].map(len) == batch["other"].map(len)).to_numpy()
            cosine = np.full(len(batch), -1.0)
            for _, rows in batch[same].groupby(batch["vector"].map(len)[same]):
                cosine[batch.index.get_indexer(rows.index)] = np.einsum("ij,ij->i", units(rows["vector"]), units(rows["other"]))
            yield batch.drop(columns=["vector", "other"]).assign(cosine=cosine)


def _near_centres(limit: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pairs of centres in one bucket whose balls come as near as the angle ``limit``."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64"), "cosine": pd.Series(dtype="float64")})]
        for _, part in rows.groupby(rows["vector"].map(len)):
            part = part.sort_values(["bucket", "low", "high", "ball"])
            cell = part.groupby(["bucket", "low", "high"], sort=False).ngroup().to_numpy()
            ball, radius, unit = part["ball"].to_numpy(), part["radius"].to_numpy(), units(part["vector"])
            for step in range(1, len(part)):
                # Rows of one bucket stand together: each meets the one that follows ``step`` places on.
                i = np.flatnonzero(cell[step:] == cell[:-step])
                if not len(i):
                    break
                cosine = np.einsum("ij,ij->i", unit[i], unit[i + step])
                near = np.arccos(np.clip(cosine, -1, 1)) <= limit + radius[i] + radius[i + step] + SLACK
                found.append(pd.DataFrame({"a": ball[i][near], "b": ball[i + step][near], "cosine": cosine[near]}))
        return pd.concat(found)
    return compare


def near_duplicate_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Links between vectors with at least this cosine, above 0, as one row per input row.

    Returns ``id_col``, n_links (other rows linked directly), component_id (the smallest id reachable by links, itself included) and kept
    (the id is that smallest one). Vectors that are null, empty or zero, hold a null or non-finite component, or have another length
    link with nothing. Rows that repeat an id count as rows of their own; a missing id names a component only where no row of it has
    one. Other columns are not looked at. Pairs below the threshold are never linked; of those at it, RECALL are found, and more the closer they are.
    """
    widest = math.acos(cosine)
    item = vectors.schema[vector_col].dataType.elementType.simpleString()
    vector = F.col(vector_col).cast(f"array<{item if item == 'float' else 'double'}>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    # Written, so that a row keeps its number.
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.when(usable, vector).alias("vector")), "vectors")
    whole = rows.filter("vector is not null").select("row", "vector")
    count = whole.count()
    projections, tables = table_sizes(count, cosine)

    # Balls: what shares a bucket of a table with twice the projections, and lies within half the angle of its first row.
    cells = saved(whole.mapInPandas(_buckets(2 * projections, 1, 1, "row"), "bucket long, row long"), "cells")
    centres = cells.groupBy("bucket").agg(F.min("row").alias("ball"), F.count("*").alias("n")).filter("n > 1")
    around = cells.join(centres, "bucket").join(whole, "row").join(whole.select(F.col("row").alias("ball"), F.col("vector").alias("other")), "ball")
    angle = F.when(F.col("row") == F.col("ball"), 0.0).otherwise(F.acos(F.least("cosine", F.lit(1.0))))
    inside = saved(around.select("row", "ball", "vector", "other").mapInPandas(_cosines, "row long, ball long, cosine double")
                   .select("row", "ball", angle.alias("angle")).filter(F.col("angle") <= widest / 2 - SLACK), "balls")
    placed = whole.join(inside, "row", "left").select("row", F.coalesce("ball", "row").alias("ball"), F.coalesce("angle", F.lit(0.0)).alias("angle"), "vector")
    balls = saved(placed.groupBy("ball").agg(F.count("*").alias("size"), F.max("angle").alias("radius")), "sizes")

    # Buckets that hold several balls; more than BLOCK of them meet block by block.
    entries = placed.select("ball", "vector").mapInPandas(_buckets(projections, tables, 2, "ball"), "bucket long, ball long").repartition("bucket").distinct()
    shared = entries.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    block = F.pmod(F.xxhash64("ball"), blocks)
    met = shared.select("bucket", "ball", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")).select(
        "bucket", "ball", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    met = saved(met, "met")
    fragments = 1 + met.count() // FRAGMENT
    compared = met.join(balls, "ball").join(whole.withColumnRenamed("row", "ball"), "ball").groupBy(F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(fragments))).applyInPandas(
        _near_centres(widest), "a long, b long, cosine double")
    sides = [balls.select(F.col("ball").alias(s), F.col("size").alias(f"size_{s}"), F.col("radius").alias(f"radius_{s}")) for s in "ab"]
    near = compared.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).join(sides[0], "a").join(sides[1], "b")
    reach = F.col("radius_a") + F.col("radius_b")
    near = saved(near.withColumn("linked", F.when(reach == 0, F.col("cosine") >= cosine).when(F.acos(F.least("cosine", F.lit(1.0))) + reach <= widest - SLACK, True)), "near")

    links = near.filter("linked").select(F.explode(F.array(
        F.struct(F.col("a").alias("ball"), F.col("size_b").alias("n"), F.col("b").alias("other")), F.struct(F.col("b").alias("ball"), F.col("size_a").alias("n"), F.col("a").alias("other")))).alias("l")).select("l.*")
    single = saved(_member_links(near.filter("linked is null"), placed, cosine), "members")

    # A ball hangs together; its number stands for it.
    edges = links.select(F.col("ball").alias("a"), F.col("other").alias("b")).unionByName(single.select("a", "b").distinct())
    joined = connected_components(edges)
    of_ball = balls.join(links.groupBy("ball").agg(F.sum("n").alias("n")), "ball", "left").join(joined.withColumnRenamed("node", "ball"), "ball", "left").select(
        "ball", (F.col("size") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "ball").alias("component"))
    of_row = single.groupBy("row").agg(F.sum("n").alias("more"))
    found = rows.select("row", "id").join(inside.select("row", "ball"), "row", "left").withColumn("ball", F.coalesce("ball", "row")).join(of_ball, "ball", "left").join(of_row, "row", "left")
    found = found.withColumn("component", F.coalesce("component", "row"))
    first = found.groupBy("component").agg(F.min("id").alias("component_id"))
    return found.join(first, "component").select(
        F.col("id").alias(id_col), (F.coalesce("n", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _member_links(open_pairs: DataFrame, placed: DataFrame, cosine: float) -> DataFrame:
    """(a, b, row, n): linked members of the pairs of balls whose centres don't decide, with the number of their links in the other ball."""
    blocks = {s: F.ceil(F.col(f"size_{s}") / BLOCK) for s in "ab"}
    sides = []
    for own, other in ("ab", "ba"):
        pairs = open_pairs.select("a", "b", F.col(own).alias("ball"), blocks[own].alias("blocks"), F.explode(F.sequence(F.lit(0).cast("long"), blocks[other] - 1)).alias(f"block_{other}"))
        sides.append(pairs.join(placed, "ball").withColumn(f"block_{own}", F.pmod(F.xxhash64("row"), F.col("blocks")))
                     .select("a", "b", "block_a", "block_b", F.lit(own == "a").alias("first"), "row", "vector"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["first"].to_numpy()
        if first.all() or not first.any():
            return pd.DataFrame(columns=["a", "b", "row", "n"])
        unit = units(rows["vector"])
        linked = unit[first] @ unit[~first].T >= cosine
        n = np.empty(len(rows), np.int64)
        n[first], n[~first] = linked.sum(axis=1), linked.sum(axis=0)
        return rows[["a", "b", "row"]].assign(n=n)[n > 0]

    return sides[0].unionByName(sides[1]).groupBy("a", "b", "block_a", "block_b").applyInPandas(count, "a long, b long, row long, n long")
