"""Token ids packed into sequences of one length, in binary form.

Documents longer than a sequence are cut without loss. The parts of many documents are then
packed by best-fit decreasing: the longest first, each into the sequence with the least room
that still takes it, which a segment tree over the free capacities finds.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.bpe import SPLIT_PATTERN, Encoder, read_ranks
from bazaar.session import ship_by_value, work_dir

ship_by_value(__name__)

LENGTH = 2048
ID_BYTES, POSITION_BYTES = "<u4", "<u4"
LONG_GAP = 10_000
"""White space beyond which tiktoken's split pattern may run out of stack; such texts are encoded by `bpe`, with the same ids."""


class Capacities:
    """Open sequences by their free capacity, in a segment tree that counts them."""

    def __init__(self, limit: int):
        self.leaves = 1 << limit.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(limit + 1)]

    def change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        self.change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) of the tightest open sequence that has room."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node % 2 or not self.count[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self.change(capacity, -1)
        return capacity, self.open[capacity].pop()


def pack(lengths: list[int], limit: int = LENGTH) -> list[list[int]]:
    """Indices of the parts in each sequence. Every part is longer than 0 and at most limit."""
    sequences: list[list[int]] = []
    room = Capacities(limit)
    for part in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = room.take(lengths[part])
        capacity, sequence = found or (limit, len(sequences))
        if not found:
            sequences.append([])
        sequences[sequence].append(part)
        if capacity > lengths[part]:
            room.add(capacity - lengths[part], sequence)
    return sequences


def packed(docs: DataFrame, target: str, length: int = LENGTH, tokenizer: str | None = None) -> DataFrame:
    """Store all documents' tokens as packed sequences, each a row of the id matrix.

    ids and positions hold `length` little-endian 32-bit numbers each; positions start again
    at 0 with every segment, and padding repeats the end token with position 0.
    cumulative_lengths are the segments' borders. `segments` names each one's document row and
    the token of it that the segment begins with, so documents can be put together again.
    Every document ends with the end token, empty and null ones hold only that. Each batch that
    Spark hands over is packed on its own, so memory does not grow with a partition.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer))

    def sequences(batches):
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s"),
                                    mergeable_ranks=ranks.value, special_tokens={})
        end, patient = len(ranks.value), None
        for batch in batches:
            rows, keys, parts = batch["row"].to_pylist(), batch["doc_id"].to_pylist(), []
            for doc, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                if len(text) >= LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
                    patient = patient or Encoder(ranks.value)
                    ids = patient.encode(text)
                else:
                    ids = encoder.encode_ordinary(text)
                ids = np.array([*ids, end], ID_BYTES)
                parts += [(doc, first, ids[first:first + length]) for first in range(0, len(ids), length)]
            found = pack([len(ids) for _, _, ids in parts], length)
            for begin in range(0, len(found), 512):
                yield pa.RecordBatch.from_pylist([sequence(parts, chosen, rows, keys, end) for chosen in found[begin:begin + 512]], schema=layout)

    def sequence(parts, chosen, rows, keys, end) -> dict:
        ids, positions = np.full(length, end, ID_BYTES), np.zeros(length, POSITION_BYTES)
        borders = np.concatenate(([0], np.cumsum([len(parts[i][2]) for i in chosen])))
        for i, a, b in zip(chosen, borders, borders[1:]):
            ids[a:b], positions[a:b] = parts[i][2], np.arange(b - a)
        return {"ids": ids.tobytes(), "positions": positions.tobytes(), "cumulative_lengths": borders.tolist(),
                "segments": [{"row": rows[parts[i][0]], "doc_id": keys[parts[i][0]], "first_token": parts[i][1]} for i in chosen]}

    segment = pa.struct([("row", pa.int64()), ("doc_id", pa.int64()), ("first_token", pa.int64())])
    layout = pa.schema([("ids", pa.binary()), ("positions", pa.binary()), ("cumulative_lengths", pa.list_(pa.int32())), ("segments", pa.list_(segment))])
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
     .mapInArrow(sequences, "ids binary, positions binary, cumulative_lengths array<int>, "
                            "segments array<struct<row: long, doc_id: long, first_token: long>>")
     .write.option("compression", "zstd").parquet(target))
    return docs.sparkSession.read.parquet(target)


def export_matrices(stored: DataFrame, folder: str) -> list[str]:
    """Write the stored sequences as raw .bin matrices, one row of ids and one of positions per
    sequence, to a folder that all executors share. Returns the files' common names."""

    def write(batches):
        import uuid

        from pyarrow import fs
        system, path = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{os.path.abspath(folder)}")
        name, written = uuid.uuid4().hex, 0
        with system.open_output_stream(f"{path}/{name}.ids.bin") as ids, system.open_output_stream(f"{path}/{name}.positions.bin") as positions:
            for batch in batches:
                written += batch.num_rows
                for a, b in zip(batch["ids"], batch["positions"]):
                    ids.write(a.as_py())
                    positions.write(b.as_py())
        yield pa.RecordBatch.from_pylist([{"name": name}] if written else [], schema=pa.schema([("name", pa.string())]))

    return [row.name for row in stored.select("ids", "positions").mapInArrow(write, "name string").collect()]


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed token sequences."""
    return packed(spark.read.parquet(f"{root}/documents.parquet"), f"{work_dir(spark, 'packing')}/sequences")
