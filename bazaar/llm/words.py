"""Words of whole Arrow text columns, found with a few numpy passes over their bytes.

UTF-8 keeps every byte of a non-ASCII character at 0x80 or above, so a word class
that treats all of those characters alike can be decided byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bazaar.session import ship_by_value

ship_by_value(__name__)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _byte_class(outside: str) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(outside.encode("latin-1"))] = False
    return table


SPACED = _byte_class("\t\n\x0b\x0c\r ")
"""Words are runs of anything but ASCII white space."""

ALPHANUMERIC = np.ones(256, dtype=bool)
"""Words are runs of digits, letters a-z and non-ASCII characters (of lower-cased text)."""
ALPHANUMERIC[:0x30] = ALPHANUMERIC[0x3A:0x61] = ALPHANUMERIC[0x7B:0x80] = False


@dataclass
class Words:
    """All words of a column in reading order; `first[d]` is the index of text d's first word."""

    values: pa.Array
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's index into the distinct words, and those."""
        coded = self.values.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text begins (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    begin = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[begin[0]:begin[-1]], begin - begin[0]


def split_words(texts: pa.Array, word_class: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Words of every text; a word never runs on into the next text. Null texts have none."""
    data, begin = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = word_class[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[begin] = True
    opens = inside & edge[:-1]
    opens[1:] |= inside[1:] & ~inside[:-1]
    closes = inside & edge[1:]
    closes[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(opens)
    lengths = np.flatnonzero(closes) + 1 - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    values = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return Words(values, np.searchsorted(starts, begin))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20):
    """Consecutive parts of a batch holding about max_bytes of text each, one row at least."""
    _, begin = text_bytes(batch[column])
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(begin, begin[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end
