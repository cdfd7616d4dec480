"""Token ids of a corpus on disk, with keyed access in constant time.

A store is a folder with two Parquet tables:

- ``payload``: blocks of raw ids (little-endian, 16 or 32 bits each), documents in ascending order of
  their key, in range order of (part, block); ``keys`` and ``lengths`` list what a block holds;
- ``index``: minimal perfect hash functions, one per bucket of keys. Each maps a key to a slot of its own,
  which stores the key's fingerprint and the place of the document's ids. Keys are not stored.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelens.config import fresh_dir
from quotelens.llm.bpe import REMEMBERED_LENGTH, byte_letters
from quotelens.llm.tables import CLEANUP, limit_batches
from quotelens.llm.wordhash import mix

#: Ids in a block of the payload, from which on it is closed.
BLOCK_IDS = 1 << 20
#: Keys of one hash function, about.
BUCKET_KEYS = 50_000
#: Encoded words that a task remembers, and as many pieces of words.
REMEMBERED = 600_000
MARK = "\x01"
#: Matches words of printable ASCII and Latin letters, which composing (NFC) leaves as they are.
PLAIN = re.compile("[!-~¡-ſ]+").fullmatch
#: From bytes, as Latin-1 letters, to the letters that stand for them in byte-level vocabularies.
BYTES = str.maketrans({byte: letter for letter, byte in byte_letters().items()})
#: Stands for a missing key.
NO_KEY = -2**63

SLOT = np.dtype([("fingerprint", "<u4"), ("part", "<i4"), ("block", "<i4"), ("first", "<i8"), ("length", "<i8")])
_GOLDEN = 0x9E3779B97F4A7C15


def _piece_pattern(definition: str) -> str | None:
    """The pattern whose matches are encoded one by one, if the vocabulary does nothing to plain words but lower-case and cut them."""
    described = json.loads(definition)
    match described.get("normalizer"), described.get("pre_tokenizer"):
        case (
            {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
            {"type": "Sequence", "pretokenizers": [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                                                   {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]},
        ):
            return pattern
    return None


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, so that every word can be encoded on its own, once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}
        # Unknown words are encoded in one string, with a control character as a word between them.
        ids = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark_id = ids[0] if len(ids) == 1 else None
        # Plain words are cut here: "Word," and "word" share a piece, and pieces need no normalising.
        pattern = _piece_pattern(definition)
        self.pieces = regex.compile(pattern) if pattern else None
        self.model = self.tokenizer.model
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        used = words.values.dictionary_encode()
        distinct = used.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self.known.get, distinct))
        new = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(new, self._encode_new([distinct[i] for i in new]), strict=True):
            encoded[i] = ids
            if len(self.known) < REMEMBERED and len(distinct[i]) <= REMEMBERED_LENGTH:  # common words come early
                self.known[distinct[i]] = ids
        found = pa.array(encoded, pa.large_binary()).take(used.indices)
        _, ends, raw = found.buffers()
        cuts = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        raw = memoryview(raw or b"")
        return [bytes(raw[a:b]) for a, b in itertools.pairwise(cuts)]

    def _encode_new(self, words: list[str]) -> list[bytes]:
        # The lower case of plain words, None for others, which the tokenizer takes whole.
        plain = [w.lower() if self.pieces and PLAIN(w) else None for w in words]
        plain = [None if w is None or any(a in w for a in self.added) else w for w in plain]
        others = iter(self._encode_words([w for w, p in zip(words, plain, strict=True) if p is None]))
        return [next(others) if p is None else b"".join(map(self._encode_piece, self.pieces.findall(p))) for p in plain]

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.known_pieces.get(piece)
        if ids is None:
            tokens = self.model.tokenize(piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTES))
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            if len(self.known_pieces) < REMEMBERED and len(piece) <= REMEMBERED_LENGTH:
                self.known_pieces[piece] = ids
        return ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        joined = f" {MARK} ".join(words)
        if self.mark_id is None or joined.count(MARK) != len(words) - 1:
            return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)) * 4
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(np.append(0, ends[:-1] + 4).tolist(), ends.tolist(), strict=True)]


@functools.lru_cache(maxsize=2)
def encoder_of(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * _GOLDEN % 2**64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hashes(keys, -2) >> np.uint64(32)).astype(np.uint32)


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimal perfect hash function of distinct keys: (bits of all levels, size of each level).

    A level gives a bit to each key that no other key meets there; the others go on to the next level.
    A key's slot is the number of set bits before its own.
    """
    levels, sizes = [], []
    while len(keys):
        size = max(8, 2 * len(keys))
        place = (_hashes(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        sizes.append(size)
        keys = keys[~alone[place]]
    return (np.concatenate(levels) if levels else np.zeros(0, bool)), np.array(sizes, np.int64)


def find_slots(keys: np.ndarray, bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slot of each key; keys the function wasn't built of get any slot, or -1."""
    before = np.cumsum(bits) - bits
    slots, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        place = start + (_hashes(keys[left], level) % np.uint64(size)).astype(np.int64)
        hit = bits[place]
        slots[left[hit]] = before[place[hit]]
        left, start = left[~hit], start + int(size)
    return slots


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each and write the store to ``path``, which must not exist.

    Null counts as the empty text. A row without a key sorts first and is found under a null key. Of rows that repeat a key
    all are written, next to each other, and the index leads to the first. Other input columns are not looked at.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(definition)
    width = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 2**16 else "<u4"

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = encoder_of(shared.value), TaskContext.get().partitionId()
        keys, found, size, block = [], [], 0, 0
        end = np.array([end_id], "<u4").tobytes()

        def closed() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(found), "<u4").astype(width)
            return pd.DataFrame([(part, block, len(ids), ids.tobytes(), np.array(keys, "<i8").tobytes(), np.array([len(f) // 4 for f in found], "<i8").tobytes())],
                                columns=["part", "block", "n_ids", "ids", "keys", "lengths"])

        for batch in batches:
            texts, names = batch["text"].tolist(), batch["key"].tolist()
            for i in range(0, len(texts), 1000):
                for key, ids in zip(names[i:i + 1000], encoder.encode(texts[i:i + 1000]), strict=True):
                    keys.append(key)
                    found.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield closed()
                        keys, found, size, block = [], [], 0, block + 1
        if keys:
            yield closed()

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_KEY)).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        rows.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
            blocks, "part int, block int, n_ids long, ids binary, keys binary, lengths binary").write.option("compression", "zstd").parquet(f"{path}/payload")
        _write_index(spark, path)
    finally:
        spark.conf.set(CLEANUP, before)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (_hashes(keys, -3) % np.uint64(buckets)).astype(np.int64)


def _write_index(spark: SparkSession, path: str) -> None:
    held = spark.read.parquet(f"{path}/payload").select("part", "block", "keys", "lengths")
    n = held.agg(F.sum(F.octet_length("keys") / 8)).first()[0] or 0
    buckets = int(n // BUCKET_KEYS) + 1

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, block, keys, lengths in batch.itertuples(index=False):
                keys, lengths = np.frombuffer(keys, "<i8"), np.frombuffer(lengths, "<i8")
                yield pd.DataFrame({"bucket": _bucket(keys, buckets), "key": keys, "part": part, "block": block, "first": np.cumsum(lengths) - lengths, "length": lengths})

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "part", "block", "first"]).drop_duplicates("key")
        keys = rows["key"].to_numpy()
        bits, sizes = build_hash(keys)
        slots = np.zeros(len(keys), SLOT)
        at = find_slots(keys, bits, sizes)
        slots["fingerprint"][at] = _fingerprints(keys)
        for name in ("part", "block", "first", "length"):
            slots[name][at] = rows[name]
        return pd.DataFrame([(rows["bucket"].iloc[0], buckets, len(bits), np.packbits(bits).tobytes(), sizes.tobytes(), slots.tobytes())],
                            columns=["bucket", "buckets", "n_bits", "bits", "sizes", "slots"])

    held.mapInPandas(entries, "bucket long, key long, part int, block int, first long, length long").groupBy("bucket").applyInPandas(
        build, "bucket long, buckets long, n_bits long, bits binary, sizes binary, slots binary").write.parquet(f"{path}/index")


def find_documents(keys: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """Where the ids of each key stand: (key, part, block, first, length); keys that the store lacks are left out.

    A foreign key passes the fingerprint with a probability of 2^-32.
    """
    index = keys.sparkSession.read.parquet(f"{path}/index")
    first = index.select("buckets").first()
    buckets = first[0] if first else 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(bucket=_bucket(batch["key"].to_numpy(), buckets))

    def find(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = ["key", "part", "block", "first", "length"]
        if asked.empty or held.empty:
            return pd.DataFrame(columns=names)
        row, wanted = held.iloc[0], asked["key"].to_numpy()
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=row["n_bits"]).astype(bool)
        slots = np.frombuffer(row["slots"], SLOT)
        at = find_slots(wanted, bits, np.frombuffer(row["sizes"], np.int64))
        found = slots[at]
        right = (at >= 0) & (found["fingerprint"] == _fingerprints(wanted))
        return pd.DataFrame({"key": wanted[right], **{n: found[n][right] for n in names[1:]}})

    asked = keys.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_KEY)).alias("key")).mapInPandas(place, "key long, bucket long")
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(find, "key long, part int, block int, first long, length long")


def read_documents(keys: DataFrame, path: str, id_col: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """The stored ids of each key: ``id_col``, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers) and, with ``keep_ids``, the ids themselves in that form."""
    payload = keys.sparkSession.read.parquet(f"{path}/payload")
    # One row per part, of which there are as many as the write had shuffle partitions.
    parts = payload.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "part_start", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    earlier = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = payload.select("part", "block", "n_ids").withColumn("earlier", F.coalesce(earlier, F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("earlier")).alias("block_start"))
    places = find_documents(keys, path, id_col).join(starts, ["part", "block"])

    def read(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(held):
            raw = held["ids"].iloc[0]
            ids = np.frombuffer(raw, f"<u{len(raw) // held['n_ids'].iloc[0]}")
            for key, first, length, start in asked[["key", "first", "length", "block_start"]].itertuples(index=False):
                own = ids[first:first + length].astype("<u4").tobytes()
                rows.append((key, start + first, length, zlib.crc32(own), *([own] if keep_ids else [])))
        return pd.DataFrame(rows, columns=["key", "start", "n_tokens", "ids_crc32", *(["ids"] if keep_ids else [])])

    schema = "key long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids
    found = places.groupBy("part", "block").cogroup(payload.select("part", "block", "n_ids", "ids").groupBy("part", "block")).applyInPandas(read, schema)
    return found.select(F.when(F.col("key") != NO_KEY, F.col("key")).alias(id_col), *found.columns[1:])


def new_store_path(spark: SparkSession) -> str:
    return fresh_dir(spark, "token-store")
