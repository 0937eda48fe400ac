"""Byte-pair encoding with a word-end vocabulary, by a tokenization automaton.

The merge list is compiled once into a deterministic automaton whose states are
the tokens (the one emitted last) and whose arcs are labelled with the next
token.  It starts with every arc present.  Each merge, taken in the order of the
list, adds a gadget: a new token whose two halves stay joined from then on, and
which removes the arcs across which that merge would have happened.  What is
left are exactly the token sequences that merging produces, so a word is encoded
by following arcs, and decoded by writing the labels of the arcs.

Texts are split into words before that: special tokens, then Unicode
normalization, lower case, and runs of letters, single digits or runs of other
signs.  White space is dropped, so decoding gives the tokens' text joined by
spaces, not the original spacing.

Null texts are encoded as empty ones (no tokens).  Repeated rows give repeated
results; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from carrel.sources.tables import load_table

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words, or arcs, that one task remembers.
MEMORY_ENTRIES = 120_000
#: Texts encoded at a time.
TEXTS_AT_ONCE = 100


@lru_cache(maxsize=1)
def byte_signs() -> dict[int, str]:
    """The printable sign that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others for signs from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class _Memory(dict):
    """Results by argument, worked out when first asked for.  When full, the later half is
    forgotten: what is frequent came early."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        if len(self) >= MEMORY_ENTRIES:
            for _ in range(len(self) // 2):
                self.popitem()
        value = self[key] = self.work(key)
        return value


class MergeAutomaton:
    """The automaton of one vocabulary: ``encode`` words, ``decode`` token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        self.ids, self.special = vocabulary, special
        self.labels = {i: token for token, i in (vocabulary | special).items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        self.longest = max((len(t.removesuffix(WORD_END)) for t in vocabulary), default=1)
        for rank, pair in enumerate(merges):
            self.rank[pair], self.halves[pair[0] + pair[1]] = rank, pair
        self.follows = _Memory(self._follows)
        self.words = _Memory(self._encode_word)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces that stood at the left (0) or right (1) edge of a token while it was being
        merged, smallest first, each with the merge that ended it."""
        pieces = [(token, len(self.rank))]
        while halves := self.halves.get(token):
            token = halves[side]
            pieces.append((token, self.rank[halves]))
        return pieces[::-1]

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Whether the arc from the first to the second token is left.  A merge
        across it happens while both pieces stand at the edge; of two equal merges
        that overlap, the left one comes first."""
        born_left, facing = -1, self._edge(pair[1], 0)
        for left, left_ends in self._edge(pair[0], 1):
            born_right = -1
            for right, right_ends in facing:
                rank = self.rank.get((left, right))
                if rank is not None and born_left < rank < left_ends and born_right < rank <= right_ends:
                    return False
                born_right = right_ends
            born_left = left_ends
        return True

    def _encode_word(self, word: str) -> tuple[bytes, str]:
        text = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(byte_signs())
        known, follows, longest = self.ids, self.follows, self.longest
        last, came = [None] * (len(text) + 1), [0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            tail = WORD_END if end == len(text) else ""
            for start in range(max(0, end - longest), end):
                token = text[start:end] + tail
                if token in known and (start == 0 or last[start] and follows[last[start], token]):
                    last[end], came[end] = token, start
                    break
        tokens, end = [], len(text)
        while end:
            tokens.append(last[end])
            end = came[end]
        tokens.reverse()
        return struct.pack(f"<{len(tokens)}I", *[self.ids[t] for t in tokens]), " ".join(tokens)

    def pieces(self, text: str) -> list[str]:
        """The words of a text without special tokens, normalized and lower-cased."""
        if not text.isascii():
            # sign by sign, so a capital sigma at a word's end becomes the plain one
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return _WORDS.findall(text.lower())

    def encode_bytes(self, text: str) -> tuple[bytes, str]:
        """Token ids as little-endian 32-bit integers, and the tokens' text."""
        parts = [text]
        if any(s in text for s in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        found = []
        for part in parts:
            if part in self.special:
                found.append((struct.pack("<I", self.special[part]), part))
            elif part:
                words = self.words
                found += [words[w] for w in self.pieces(part)]
        return b"".join([ids for ids, _ in found]), " ".join([labels for _, labels in found])

    def encode(self, text: str) -> list[int]:
        ids = self.encode_bytes(text)[0]
        return list(struct.unpack(f"<{len(ids) // 4}I", ids))

    def decode(self, ids: list[int]) -> str:
        return " ".join([self.labels[i] for i in ids])


def read_merges(path: str) -> tuple[dict, list, dict]:
    """Vocabulary, merges and special tokens of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in stored["model"]["merges"]]
    return stored["model"]["vocab"], merges, {t["content"]: t["id"] for t in stored["added_tokens"]}


@lru_cache(maxsize=2)
def _compiled(path_key: str, shipped) -> MergeAutomaton:
    return MergeAutomaton(*shipped.value)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text", keep_tokens: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns the id column, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``
    (digests of the ids as little-endian 32-bit integers and of the decoded text),
    and with ``keep_tokens`` the ids themselves as ``token_ids`` (array of int).
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(read_merges(tokenizer_file))
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_tokens

    def encode_batches(batches):
        automaton = _compiled(tokenizer_file, shipped)
        for batch in batches:
            for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                counts, ids_digest, text_digest, tokens = [], [], [], []
                for text in part.column(1).to_pylist():
                    ids, decoded = automaton.encode_bytes(text or "")
                    counts.append(len(ids) // 4)
                    ids_digest.append(hashlib.sha256(ids).hexdigest())
                    text_digest.append(hashlib.sha256(decoded.encode()).hexdigest())
                    if keep_tokens:
                        tokens.append(ids)
                out = [part.column(0), pa.array(counts, pa.int64()), pa.array(ids_digest, pa.string()),
                       pa.array(text_digest, pa.string())]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_tokens:
                    bounds = np.concatenate([[0], np.cumsum(counts)])
                    out.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(tokens), "<i4"))))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(out, names)

    return rows.mapInArrow(encode_batches, f"id {id_type}, {columns}").withColumnRenamed("id", id_column)


def query_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the word-end vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_texts(load_table(spark, folder, "documents"), path, keep_tokens=False)
