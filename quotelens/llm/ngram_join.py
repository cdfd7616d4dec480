"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

The set of all n-grams is put into one global order (rarest first) and cut vertically
into fragments by hash. Every document is cut along: each fragment receives one
segment of each document and counts, without seeing the rest, which of its n-grams
other documents hold too. Summed over the fragments this bounds a document's overlap
with anything else; the few documents that can reach the threshold are compared in
full, again as sums of partial overlaps over cuts of their n-grams.

Exact: a pair is linked if and only if its similarity reaches the threshold. Documents
with the same set are one node from the start, and links inside a large group of near
copies are counted in blocks and leave a task as a spanning forest, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.components import connected_components
from quotelens.llm.tables import limit_batches, saved, shuffle_partitions
from quotelens.llm.wordhash import hash_words, mix, text_runs

#: Characters of text whose n-grams meet in one fragment, at most.
FRAGMENT_CHARACTERS = 4_000_000
#: Documents in one block of an all-against-all count.
BLOCK = 256
#: Columns of one vertical cut of a block's n-gram matrix.
CUT = 4096


def ngram_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct n-gram hashes, document index of each), ordered by document and hash.

    A text of fewer than ``words`` words has its whole word sequence as its only n-gram.
    """
    hashes, counts = hash_words(texts)
    doc = np.repeat(np.arange(len(counts)), counts)
    m = max(0, len(hashes) - words + 1)
    grams = np.zeros(m, np.uint64)
    for k in range(words):
        grams = mix(grams + hashes[k:k + m] * np.uint64(2 * k + 3))
    whole = doc[:m] == doc[words - 1:words - 1 + m]
    grams, owner = grams[whole], doc[:m][whole]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        first = np.cumsum(counts) - counts
        sequence = counts[short].astype(np.uint64)
        for k in range(words - 1):
            more = counts[short] > k
            sequence[more] = mix(sequence[more] + hashes[first[short[more]] + k] * np.uint64(2 * k + 3))
        grams, owner = np.concatenate((grams, sequence)), np.concatenate((owner, short))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], owner[new]


def _segments(words: int, fragments: int):
    """Batches of (id, text) to one row per fragment, holding a segment of each document of the batch."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), batch["text"].tolist()
            for run in text_runs(texts):
                grams, owner = ngram_sets(texts[run], words)
                n = np.bincount(owner, minlength=run.stop - run.start)
                # A set's sum of mixed hashes with its size names the set.
                upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))))
                ends = np.cumsum(n)
                node = mix(upto[ends] - upto[ends - n] + n.astype(np.uint64)).view(np.int64)
                piece = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((owner, piece))
                grams, owner, piece = grams[order], owner[order], piece[order]
                bounds = np.searchsorted(piece, np.arange(fragments + 1))
                rows = []
                for f, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    if b > a:
                        first = np.flatnonzero(np.concatenate(([True], owner[a + 1:b] != owner[a:b - 1])))
                        lengths = np.diff(first, append=b - a).astype(np.int32)
                        rows.append((f, grams[a:b].tobytes(), lengths.tobytes(), node[owner[a:b][first]].tobytes(), None, None))
                # Any fragment may carry the ids; their sum spreads them, however often a text repeats.
                home = int(mix(ids[run].astype(np.int64).view(np.uint64).sum(keepdims=True))[0] % np.uint64(fragments))
                rows.append((home, None, None, node.tobytes(), n.tobytes(), ids[run].astype(np.int64).tobytes()))
                yield pd.DataFrame(rows, columns=["fragment", "grams", "lengths", "nodes", "sizes", "ids"])
    return cut


PACKED = ["bucket", "nodes", "lengths", "grams", "counts", "sizes", "ids"]


def _buckets(nodes: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, start, end) of each bucket's stretch in ``nodes``, which are ordered by bucket."""
    bucket = _bucket(nodes, buckets)
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(nodes) else np.zeros(0, np.int64)
    return zip(bucket[first].tolist(), first.tolist(), [*first[1:].tolist(), len(nodes)], strict=False)


def _bucket(nodes: np.ndarray, buckets: int) -> np.ndarray:
    return (nodes.view(np.uint64) % np.uint64(buckets)).astype(np.int64)


def _shared_grams(buckets: int):
    """One fragment: every document's n-grams that another document holds too, with their document counts, packed by bucket of documents."""
    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        listed = rows["ids"].notna()
        out = [(int(key[0]), r.nodes, None, None, None, r.sizes, r.ids) for r in rows[listed].itertuples()]
        if out:
            # The size of each set, once per fragment, for the bucket that decides on it.
            nodes, first = np.unique(np.frombuffer(b"".join(rows["nodes"][listed]), np.int64), return_index=True)
            sizes = np.frombuffer(b"".join(rows["sizes"][listed]), np.int64)[first]
            order = np.argsort(_bucket(nodes, buckets), kind="stable")
            nodes, sizes = nodes[order], sizes[order]
            out += [(k, nodes[a:b].tobytes(), None, None, None, sizes[a:b].tobytes(), None) for k, a, b in _buckets(nodes, buckets)]
        parts = rows[~listed]
        grams = np.frombuffer(b"".join(parts["grams"]), np.uint64)
        nodes = np.repeat(np.frombuffer(b"".join(parts["nodes"]), np.int64), np.frombuffer(b"".join(parts["lengths"]), np.int32))
        order = np.argsort(grams, kind="stable")
        grams, nodes = grams[order], nodes[order]
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        several = ~new
        several[:-1] |= ~new[1:]
        grams, nodes, group = grams[several], nodes[several], np.cumsum(new)[several]
        # Copies of one set count once.
        order = np.lexsort((nodes, group))
        grams, nodes, group = grams[order], nodes[order], group[order]
        new = np.ones(len(grams), bool)
        new[1:] = (group[1:] != group[:-1]) | (nodes[1:] != nodes[:-1])
        grams, nodes, group = grams[new], nodes[new], group[new]
        _, group, counts = np.unique(group, return_inverse=True, return_counts=True)
        several = counts[group] > 1
        grams, nodes, counts = grams[several], nodes[several], counts[group][several].astype(np.int32)
        order = np.lexsort((nodes, _bucket(nodes, buckets)))
        grams, nodes, counts = grams[order], nodes[order], counts[order]
        for k, a, b in _buckets(nodes, buckets):
            first = np.flatnonzero(np.concatenate(([True], nodes[a + 1:b] != nodes[a:b - 1])))
            out.append((k, nodes[a:b][first].tobytes(), np.diff(first, append=b - a).astype(np.int32).tobytes(), grams[a:b].tobytes(), counts[a:b].tobytes(), None, None))
        return pd.DataFrame(out, columns=PACKED)
    return count


def _near_sets(percent: int):
    """One bucket of documents: its ids, and the n-grams of each set that can reach the threshold with any other, rarest first.

    Of a set's rarest n-grams, ``prefix``, it shares at least one with every set it may link to.
    """
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        listed, sized = rows["ids"].notna(), rows["sizes"].notna()

        def joined(which: pd.Series, column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(rows[column][which]), kind)

        members = pd.DataFrame({"node": joined(listed, "nodes", np.int64), "size": joined(listed, "sizes", np.int64),
                                "id": pd.array(joined(listed, "ids", np.int64), "Int64"), "grams": None, "prefix": None})
        known, first = np.unique(joined(sized & ~listed, "nodes", np.int64), return_index=True)
        size = joined(sized & ~listed, "sizes", np.int64)[first]
        lengths = joined(~sized, "lengths", np.int32)
        owner = np.repeat(np.searchsorted(known, joined(~sized, "nodes", np.int64)), lengths)
        held = np.bincount(owner, minlength=len(known))
        near = (held > 0) & (held * 100 >= size * percent)
        use = near[owner]
        owner, grams, counts = owner[use], joined(~sized, "grams", np.int64)[use], joined(~sized, "counts", np.int32)[use]
        grams = grams[np.lexsort((grams, counts, owner))]
        known, size, held = known[near], size[near], held[near]
        if not len(known):
            return members
        # N-grams that no other document holds come first in the order and need no row.
        length = held - -(-percent * size // 100) + 1
        ends = np.cumsum(held)
        sets = pd.DataFrame({"node": known, "size": size, "id": pd.array([None] * len(known), "Int64"),
                             "grams": [grams[a:b].tobytes() for a, b in zip(ends - held, ends, strict=True)],
                             "prefix": [grams[a:a + n] for a, n in zip(ends - held, length, strict=True)]})
        return pd.concat((members, sets), ignore_index=True) if len(members) else sets
    return decide


def _links(percent: int):
    """Links within a block, or between two blocks, as a spanning forest."""
    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        nodes, size = rows["node"].to_numpy(), rows["size"].to_numpy()
        _, low, high = key
        left = np.flatnonzero(rows["block"].to_numpy() == low)
        right = np.flatnonzero(rows["block"].to_numpy() == high)
        sets = [np.frombuffer(g, np.int64) for g in rows["grams"]]
        lengths = [len(s) for s in sets]
        grams, column = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.bincount(column)
        owner = np.repeat(np.arange(len(nodes)), lengths)
        # N-grams of one document only can't overlap.
        place = np.cumsum(held > 1) - 1
        use = held[column] > 1
        column, owner = place[column[use]], owner[use]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        overlap = np.zeros((len(left), len(right)), np.float32)
        total = int(column[-1]) + 1 if len(column) else 0
        for begin in range(0, total, CUT):
            a, b = np.searchsorted(column, (begin, begin + CUT))
            part = np.zeros((len(nodes), min(CUT, total - begin)), np.float32)
            part[owner[a:b], column[a:b] - begin] = 1
            overlap += part[left] @ part[right].T
        overlap = np.rint(overlap).astype(np.int64)
        union = size[left][:, None] + size[right][None, :] - overlap
        linked = 100 * overlap >= percent * union
        i, j = np.nonzero(linked)
        i, j = left[i], right[j]
        return _forest(nodes, i, j)
    return count


def _forest(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> pd.DataFrame:
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, root[i], least)
        np.minimum.at(after, root[j], least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[child], "b": nodes[root[child]]})


def _linked_sets(near: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all sets with a link.

    Each set is first compared with one other, the hub it shares most of its rarest n-grams with, which joins most groups
    of near copies at a cost in proportion to their size. Left are sets that share a rare n-gram and don't hang together yet.
    """
    sets = near.select("node", "size", "grams")
    prefix = near.select("node", F.explode("prefix").alias("gram"))
    hubs = prefix.groupBy("gram").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    shared = saved(prefix.join(hubs, "gram").select("gram", "node", "hub"), "prefixes")
    chosen = (shared.filter("node <> hub").groupBy("node", "hub").count()
              .groupBy("node").agg(F.max(F.struct("count", "hub"))["hub"].alias("component")))
    parts = chosen.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part, hub = F.pmod(F.xxhash64("node"), F.col("parts")), F.lit(-1).cast("long")
    columns = ["component", "low", "high", "block", "node", "size", "grams"]
    around = sets.join(chosen.join(parts, "component"), "node").withColumns({"low": hub, "high": part, "block": part})
    hub_sets = (sets.join(parts.withColumn("node", F.col("component")), "node")
                .withColumn("high", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumns({"low": hub, "block": hub}))
    joined = saved(connected_components(_counted(around.select(columns).unionByName(hub_sets.select(columns)), percent)), "joined")

    # Sets that share a rare n-gram but don't hang together are compared within the groups they form.
    labelled = shared.join(joined, "node", "left").select("gram", "node", "hub", F.coalesce("component", "node").alias("label"))
    undecided = labelled.groupBy("gram").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least <> most")
    groups = connected_components(shared.join(undecided, "gram", "left_semi").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    groups = groups.join(joined.withColumnRenamed("component", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    # The largest part of a group that hangs together has blocks of its own, which are not compared with each other.
    blocks = (groups.groupBy("component", "label").count().groupBy("component")
              .agg(F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("n"))
              .select("component", F.col("main.label").alias("main"), F.ceil(F.col("main.count") / BLOCK).alias("own"),
                      F.ceil((F.col("n") - F.col("main.count")) / BLOCK).alias("rest")))
    inside, number = F.col("label") == F.col("main"), F.xxhash64("node")
    placed = (sets.join(groups.join(blocks, "component"), "node")
              .withColumn("block", F.when(inside, F.pmod(number, F.col("own"))).otherwise(F.col("own") + F.pmod(number, F.col("rest"))))
              .withColumn("other", F.explode(F.sequence(F.when(inside, F.col("own")).otherwise(F.lit(0).cast("long")), F.col("own") + F.col("rest") - 1)))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return connected_components(_counted(placed.select(columns), percent).unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _counted(placed: DataFrame, percent: int) -> DataFrame:
    return placed.groupBy("component", "low", "high").applyInPandas(_links(percent), "a long, b long")


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """Components of documents whose n-gram sets have a Jaccard similarity of ``percent``/100 or more.

    Returns one row per input row: ``id_col`` (as long), n_shingles (size of the set) and
    component_id (the smallest id reachable by links). A-Z is folded; words are separated by
    ASCII white space. Null, empty and blank texts have an empty set and link with nothing.
    Rows without an id never name a component unless no row of it has one; rows that repeat an id
    each return their own row. Other input columns are not looked at.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    # A missing id travels as the largest long, which is never the smallest id of a component.
    none = 2**63 - 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(none)).alias("id"), F.col(text_col).cast("string").alias("text"))
    # Enough fragments for all tasks, and more where these would outgrow a task's memory.
    fragments = max(2 * shuffle_partitions(spark), (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // FRAGMENT_CHARACTERS + 1)
    found = saved(rows.mapInPandas(_segments(words, fragments), "fragment long, grams binary, lengths binary, nodes binary, sizes binary, ids binary")
                  .groupBy("fragment").applyInPandas(_shared_grams(fragments), "bucket long, nodes binary, lengths binary, grams binary, counts binary, sizes binary, ids binary")
                  .groupBy("bucket").applyInPandas(_near_sets(percent), "node long, size long, id long, grams binary, prefix array<long>"), "ngrams")
    members = found.filter("id is not null").select("id", "node", "size")
    linked = _linked_sets(found.filter("grams is not null"), percent)

    # Equal sets are one node; its smallest id stands for it, then the smallest id of the component.
    least = members.filter("size > 0").groupBy("node").agg(F.min("id").alias("least"))
    joined = least.join(linked, "node")
    best = joined.groupBy("component").agg(F.min("least").alias("first"))
    named = least.join(joined.select("node", "component").join(best, "component").select("node", "first"), "node", "left") \
                 .select("node", F.coalesce("first", "least").alias("component_id"))
    own = F.when(F.col("id") != none, F.col("id"))
    return members.join(named, "node", "left").select(
        own.alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.when(F.col("component_id") != none, F.col("component_id"))).otherwise(own).alias("component_id"))
