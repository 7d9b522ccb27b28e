"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Reads a tokenizer file of the kind that ends words with a suffix: text is
normalised (NFC, white space, lower case), split into letters, single digits
and symbols, and each piece is merged on its own.  A piece is held as an array
of parts beside an array of the ranks of adjacent pairs; the smallest rank is
looked for, its boundary deleted and the ranks on both sides refreshed, until
no pair can be merged.  Pieces past ``LONG_PIECE`` bytes use a heap over the
same ranks, as scanning would take quadratic time.

Token ids are packed as little-endian unsigned 32-bit integers.  A null text
encodes as the empty text; no other column is read or changed.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from struct import pack, unpack

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.staging import arrow_parts, table

LONG_PIECE = 200
CACHED_CHUNKS = 300_000
NO_RANK = 1 << 60
PYTHON_ONLY_SPACE = regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character standing for each byte: itself where printable, else the next from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Codec:
    """Vocabulary, merge ranks and a bounded cache of encoded chunks for one worker process."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        self.merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(map(tuple, model["merges"]))
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.chunks: dict[str, bytes] = {}

    def merge(self, parts: list[int]) -> list[int]:
        """Merge adjacent parts, lowest rank and then leftmost first."""
        if len(parts) > LONG_PIECE:
            return self.merge_long(parts)
        found = [self.merges.get(pair, (NO_RANK, 0)) for pair in zip(parts, parts[1:])]
        while found:
            rank, whole = best = min(found)
            if rank == NO_RANK:
                break
            i = found.index(best)
            parts[i : i + 2] = [whole]
            del found[i]
            if i:
                found[i - 1] = self.merges.get((parts[i - 1], whole), (NO_RANK, 0))
            if i < len(found):
                found[i] = self.merges.get((whole, parts[i + 1]), (NO_RANK, 0))
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        left, right = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        waiting = [(*m, i) for i, pair in enumerate(zip(parts, parts[1:])) if (m := self.merges.get(pair))]
        heapq.heapify(waiting)
        while waiting:
            rank, whole, i = heapq.heappop(waiting)
            j = right[i]
            if j < 0 or parts[i] < 0 or self.merges.get((parts[i], parts[j])) != (rank, whole):
                continue
            parts[i], parts[j], right[i] = whole, -1, right[j]
            if right[i] >= 0:
                left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b >= 0 and (m := self.merges.get((parts[a], parts[b]))):
                    heapq.heappush(waiting, (*m, a))
        return [p for p in parts if p >= 0]

    def chunk(self, chunk: str) -> bytes:
        """Ids of one run without white space."""
        ids: list[int] = []
        for piece in self.pieces.findall(chunk):
            raw = piece.encode()
            ids += self.merge([*map(self.inner.__getitem__, raw[:-1]), self.final[raw[-1]]])
        packed = pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= 64:
            if len(self.chunks) >= CACHED_CHUNKS:
                self.chunks.clear()
            self.chunks[chunk] = packed
        return packed

    def plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # Lower case is taken letter by letter: a final capital sigma has no form of its own here.
        text = text.replace("Σ", "σ").lower()
        chunks = regex.split(r"\s+", text) if PYTHON_ONLY_SPACE.search(text) else text.split()
        known = self.chunks.get
        return b"".join([known(c) or self.chunk(c) for c in chunks])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "<|" not in text or not self.split_special:
            return self.plain(text)
        return b"".join(
            pack("<I", self.special[part]) if part in self.special else self.plain(part)
            for part in self.split_special.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The tokens joined by spaces, as this kind of vocabulary is read back without a decoder."""
        return " ".join(map(self.tokens.__getitem__, unpack(f"<{len(ids) // 4}I", ids)))


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def vocabulary(path: str | None = None) -> str:
    """Text of the tokenizer file; by default the word vocabulary in ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (packed token ids of the whole text) and ``decoded`` (their text)."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary(path))

    @F.arrow_udf("ids binary, decoded string")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shipped.value)
        for texts in arrow_parts(batches):
            ids = [codec.encode(text) for text in texts.to_pylist()]
            columns = [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())]
            yield pa.StructArray.from_arrays(columns, names=["ids", "decoded"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("ids", "decoded")]
    row, coded = F.struct(*kept).alias("row"), convert("text").alias("coded")
    return docs.select(row, coded).select("row.*", "coded.*")


def digests(encoded: DataFrame, *carried: str) -> DataFrame:
    """Per document the ``carried`` columns, the number of tokens and the SHA-256 of ids and decoded text."""
    return encoded.select(
        "doc_id",
        *carried,
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text of ``documents`` and decode it again."""
    return digests(encode_and_decode(table(spark, folder, "documents").select("doc_id", "text")))
