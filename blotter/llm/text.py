"""Arrow text batches as NumPy arrays: bounded slices, words, and sums per document.

Operators that score whole texts run inside ``mapInArrow`` tasks.  They never
loop over words in Python: a slice of documents is split and dictionary-encoded
once, work is done per distinct word, and results are summed per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text bytes handled at once inside a task; a single longer document forms its own slice.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``max_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def with_text_columns(documents: DataFrame, added: str, compute: Callable[[pa.Array], Sequence],
                      carry: Sequence[str] | None = None, column: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from the whole ``column`` of every row, in tasks over Arrow slices.

    ``compute`` takes the texts of a slice and returns one array for each field
    of the schema string ``added``.  The other columns are carried along, or
    only those in ``carry``; a column with the name of an added one is replaced.
    Results must not depend on ``slice_bytes``, which bounds a task's memory.
    """
    new = StructType.fromDDL(added)
    names = [c for c in (documents.columns if carry is None else carry) if c not in new.fieldNames()]
    source = documents.select(*dict.fromkeys([*names, column]))
    schema = StructType([source.schema[c] for c in names] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column, slice_bytes):
            made = compute(part.column(column))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in names), *(pa.array(a) if isinstance(a, np.ndarray) else a for a in made)],
                schema.fieldNames())

    return source.mapInArrow(run, schema)


@dataclass
class Words:
    """The words of a slice: document ``d`` owns ``codes[starts[d]:starts[d + 1]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def documents(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def encode_parts(parts: pa.ListArray, keep: pa.Array | None = None) -> Words:
    """Dictionary-encode the strings of a list array, without those that ``keep`` marks false."""
    flat = parts.flatten()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    if keep is not None:
        kept = np.concatenate([[0], np.cumsum(keep.to_numpy(zero_copy_only=False))])
        flat, offsets = flat.filter(keep), kept[offsets]
    encoded = flat.dictionary_encode()
    return Words(encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets)


def split_words(texts: pa.Array) -> Words:
    """Words are runs of characters other than space, tab and ASCII line breaks; null has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    return encode_parts(parts, pc.greater(pc.binary_length(parts.flatten()), 0))


def sum_per_document(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values[starts[d]:starts[d + 1]]`` for every document, 0 where it is empty."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the offsets of its documents (null: empty)."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string: a polynomial over its bytes, mixed at the end."""
    raw, offsets = text_bytes(vocabulary)
    out = np.full(len(vocabulary), 0x9E3779B97F4A7C15, np.uint64)
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    # Strings by falling length: at byte k only the first ``alive`` of them have one.
    alive = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    starts, state = offsets[:-1][order], out[order]
    for k in range(longest):
        n = alive[k]
        if n < 8:  # a few very long strings: finish them one by one
            for j in range(n):
                state[j] = _tail_hash(int(state[j]), raw[starts[j] + k:starts[j] + lengths[order[j]]])
            break
        state[:n] = (state[:n] ^ raw[starts[:n] + k]) * np.uint64(0x100000001B3)
    out[order] = state
    return mix(out)


def _tail_hash(state: int, data: np.ndarray) -> int:
    for byte in data.tobytes():
        state = ((state ^ byte) * 0x100000001B3) & 0xFFFFFFFFFFFFFFFF
    return state


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
