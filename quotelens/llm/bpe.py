"""Exact byte-pair encoding in linear time, and decoding by an offset table.

Instead of merging pairs in order of rank, the encoder walks the text once: an Aho-Corasick automaton
gives the longest token at every position, and a token is accepted when it is compatible with the one
before it, that is when merging would keep the boundary between the two. Where no token fits, the
walk takes a step back and tries the next shorter token.
"""

from __future__ import annotations

import functools
import hashlib
import json
import struct
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import limit_batches

#: How byte-level vocabularies cut text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Encoded strings that a worker remembers, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 40


def byte_letters() -> dict[str, str]:
    """Letters that stand for the 256 bytes in byte-level vocabularies: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


class _Memory(dict):
    """Encoded strings, encoding what it lacks. Common ones come early, so a full memory keeps what it has."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        encoded = self.encode(text)
        if len(self) < REMEMBERED and len(text) <= REMEMBERED_LENGTH:
            self[text] = encoded
        return encoded


@functools.lru_cache(maxsize=2)
def codec_of(definition: str) -> BytePairCodec:
    """The codec of a definition, built once per worker process."""
    return BytePairCodec(definition)


class BytePairCodec:
    """Encoder and decoder of a byte-level vocabulary given as the JSON text of the tokenizers library."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        letters = str.maketrans(byte_letters())
        vocabulary = described["model"]["vocab"]
        names = {i: t.translate(letters) for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.ids = {name: i for i, name in names.items()}
        # A token's rank is the place of the merge that makes it; single bytes have none.
        top = max(names) + 1
        self.rank, self.left, self.right = [-1] * top, [0] * top, [0] * top
        self.merge_rank: dict[int, int] = {}
        for rank, pair in enumerate(described["model"]["merges"]):
            left, right = (self.ids[p.translate(letters)] for p in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merge_rank[left << 32 | right] = rank
            made = self.ids[names[left] + names[right]]
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, left, right
        self.lengths = [len(names.get(i, "")) for i in range(top)]
        self.automaton = ahocorasick.Automaton()
        for i, name in names.items():
            self.automaton.add_word(name, i)
        self.automaton.make_automaton()
        self.shorter = [self._longest_prefix(names.get(i, "")) for i in range(top)]
        self.compatible: dict[tuple[int, int], bool] = {}
        # Tokens that their own text doesn't encode to, for which a whole piece needs the walk.
        self.unreachable = {i for i in names if not self._makes(i)}
        self.encoded_pieces = _Memory(lambda piece: self._encode_piece(piece if piece.isascii() else piece.encode("utf-8", "surrogatepass").decode("latin-1")))
        #: Words as they follow a space.
        self.encoded_words = _Memory(lambda word: self._encode_text(" " + word))
        self.pieces = regex.compile(PIECES)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Bytes of all tokens in one run, token i from offsets[i] to offsets[i + 1].
        spelled = {**{i: n.encode("latin-1") for i, n in names.items()}, **{i: n.encode() for n, i in self.special.items()}}
        in_order = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.spelling = np.frombuffer(b"".join(in_order), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(b) for b in in_order])))

    def _longest_prefix(self, name: str) -> int | None:
        return next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids), None)

    def _keeps_boundary(self, left: int, right: int, undone: int) -> bool:
        """Whether two neighbouring tokens stay apart under all merges ranked before ``undone``.

        Merges next to the boundary are undone, latest first. The boundary falls if at some moment the two tokens beside
        it could merge before the merge that was undone last; of equal merges the left one is made first.
        """
        find, ranks, lefts, rights = self.merge_rank.get, self.rank, self.left, self.right
        from_left = True
        while True:
            rank = find(left << 32 | right)
            if rank is not None and (rank < undone or rank == undone and not from_left):
                return False
            a, b = ranks[left], ranks[right]
            if a > b:
                undone, from_left, left = a, True, rights[left]
            elif b >= 0:
                undone, from_left, right = b, False, lefts[right]
            else:
                return True

    def _makes(self, token: int) -> bool:
        """Whether merging the token's own text yields the token."""
        rank, left, right = self.rank[token], self.left[token], self.right[token]
        return rank < 0 or self._makes(left) and self._makes(right) and self._keeps_boundary(left, right, rank)

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one piece, whose bytes are given as Latin-1 letters."""
        whole = self.ids.get(piece)
        if whole is not None and whole not in self.unreachable:
            return struct.pack("<I", whole)
        longest: list[int | None] = [None] * (len(piece) + 1)
        lengths = self.lengths
        for end, token in self.automaton.iter(piece):
            longest[end - lengths[token] + 1] = token
        compatible, latest = self.compatible, len(self.merge_rank)
        if len(compatible) > 2 * REMEMBERED:
            compatible.clear()
        ids: list[int] = []
        open_ends = bytearray(b"\x01") * (len(piece) + 1)
        at, token, last = 0, longest[0], None
        while token is not None:
            end = at + lengths[token]
            if open_ends[end]:
                fits = last is None
                if not fits:
                    pair = last << 32 | token
                    fits = compatible.get(pair)
                    if fits is None:
                        fits = compatible[pair] = self._keeps_boundary(last, token, latest)
                if fits:
                    ids.append(token)
                    at, last, token = end, token, longest[end]
                    continue
            token = self.shorter[token]
            if token is None:
                # Nothing fits after the last token: its end is a dead end.
                open_ends[at] = 0
                token = ids.pop()
                at -= lengths[token]
                last = ids[-1] if ids else None
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_text(self, text: str) -> bytes:
        return b"".join(map(self.encoded_pieces.__getitem__, self.pieces.findall(text)))

    def _encode_part(self, text: str) -> bytes:
        first, *words = text.split(" ")
        # Where single spaces stand between words, each word with its space is cut and encoded on its own.
        if first and first[-1:].strip() and all(words) and words == list(map(str.strip, words)):
            return self._encode_text(first) + b"".join(map(self.encoded_words.__getitem__, words))
        return self._encode_text(text)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as unsigned 32-bit integers. The names of special tokens stand for themselves."""
        parts = self.cut.split(text) if self.cut else [text]
        return np.frombuffer(b"".join(np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._encode_part(p) for p in parts), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are not UTF-8 become U+FFFD."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
        return self.spelling[places].tobytes().decode("utf-8", "replace")


def encoded_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: ``id_col``, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (of the decoded text in UTF-8), and with ``keep_ids`` the ids themselves as a
    binary column. Null counts as the empty text, which has no ids. Other input columns are not looked at.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_of(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = codec.encode(text)
                decoded = codec.decode(ids)
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode("utf-8", "surrogatepass")).hexdigest(), *([ids.tobytes()] if keep_ids else [])))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", *(["ids"] if keep_ids else [])])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = "id string, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    return rows.mapInPandas(run, schema).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
