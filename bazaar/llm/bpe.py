"""Byte-level BPE encoding and decoding by tree reduction.

A text is cut by the split pattern, whose boundaries no merge crosses. Each piece is
an element of a monoid: halves are encoded on their own and joined. Joining re-encodes
a window around the seam and widens it until the tokens left outside are proven final.
The proof is pairwise: a token sequence is the encoding of its bytes exactly if every
two neighbours are the encoding of theirs. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import ship_by_value

ship_by_value(__name__)

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (by default that in $TOKENIZER_DIR)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Encoder:
    """Encodes texts to ids and back. `leaf` is the longest run of bytes merged in one go."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = 48, remember: int = 400_000):
        self.ranks, self.leaf, self.remember = ranks, leaf, remember
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, list[int]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Apply the merges in rank order, the leftmost place of the lowest-ranked pair first."""
        if len(data) > 4 * self.leaf:
            return self.merge_long(data)
        rank, none = self.ranks.get, len(self.ranks)
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs:
            lowest = min(pairs)
            if lowest == none:
                break
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[part] for part in parts]

    def merge_long(self, data: bytes) -> list[int]:
        """The same in time that hardly grows faster than the data: all places of a pair at a time."""
        ranks, parts = self.ranks, [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            lowest = min((r for r in joined if r is not None), default=None)
            if lowest is None:
                break
            kept, i = [], 0
            while i < len(parts):
                pair = i < len(joined) and joined[i] == lowest
                kept.append(parts[i] + parts[i + 1] if pair else parts[i])
                i += 1 + pair
            parts = kept
        return [ranks[part] for part in parts]

    def settled(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded neighbours' bytes."""
        width = 1
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            seam = self.merge(self.decode(left[a:] + right[:b]))
            if (not a or self.settled(left[a - 1], seam[0])) and (b == len(right) or self.settled(seam[-1], right[b])):
                return left[:a] + seam + right[b:]
            width *= 2

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) <= self.leaf:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.encode_piece(data[:half]), self.encode_piece(data[half:]))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; none for an empty or null one."""
        known, ids = self.known, []
        for piece in self.split(text or ""):
            found = known.get(piece)
            if found is None:
                found = self.encode_piece(piece.encode())
                if len(piece) <= self.leaf:
                    if len(known) >= self.remember:
                        known.clear()
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def tokenize(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row (key, ids) per document, repeated rows included; other columns are not carried."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            ids = pa.array([encoder.encode(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["key"], ids], ["key", "ids"])

    picked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = picked.schema["key"].dataType.simpleString()
    return picked.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text and decode its ids again: token count and digests of both, per document."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digests(batches):
        encoder = Encoder(shared.value)
        decimal = {i: str(i) for i in encoder.tokens}
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch["text"]:
                ids = encoder.encode(text.as_py())
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), read_ranks())
