"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

Test items are cut into passages of at most 64 words.  All word n-grams of a
passage are seeds, common ones too: a partial copy may hold no others.
Wherever a document holds a seed, the text around it is aligned with the
passage word by word, so that copies with changed, added or missing words are
found as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import hash_vocabulary, mix, split_words, with_text_columns
from blotter.session import materialize

SEED_WORDS = 3
PASSAGE_WORDS = 64
#: Seeds whose passage would begin within the same stretch of this many words share an alignment.
STRETCH = 32
MARGIN = 12
MATCH_TYPE = "array<struct<item_id:long,score:double,first_word:int,last_word:int>>"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words in lower case without outer punctuation, their places, and document offsets.

    Words of punctuation alone are left out; a place counts all words.
    """
    words = split_words(texts)
    spelled = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    kept = (pc.binary_length(spelled).to_numpy(zero_copy_only=False) > 0)[words.codes]
    place = np.arange(len(words.codes)) - np.repeat(words.starts[:-1], words.counts)
    starts = np.concatenate([[0], np.cumsum(kept)])[words.starts]
    return hash_vocabulary(spelled)[words.codes[kept]], place[kept], starts


def seeds_of(hashes: np.ndarray) -> np.ndarray:
    """The hash of the n-gram that begins at each word (of the whole array, across documents)."""
    n = max(len(hashes) - SEED_WORDS + 1, 0)
    key = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        key = mix(key) + hashes[k:k + n]
    return mix(key)


@dataclass
class SeedIndex:
    """Passages of test items and the seeds that lead to them."""

    item: np.ndarray
    words: np.ndarray
    length: np.ndarray
    seed: np.ndarray
    passage: np.ndarray
    offset: np.ndarray

    def __post_init__(self) -> None:
        order = np.argsort(self.seed, kind="stable")
        self.seed, self.passage, self.offset = self.seed[order], self.passage[order], self.offset[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seed >> np.uint64(44)] = True

    def find(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``seeds`` that are in the index, each with the index rows it meets."""
        at = np.flatnonzero(self.maybe[seeds >> np.uint64(44)])
        low = np.searchsorted(self.seed, seeds[at], side="left")
        count = np.searchsorted(self.seed, seeds[at], side="right") - low
        row = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        return np.repeat(at, count), row


def build_index(item_ids: Sequence[int], texts: pa.Array, least_words: int) -> SeedIndex:
    """Cut items into half-overlapping passages and list all their n-grams."""
    hashes, _, starts = plain_words(texts)
    item, rows = [], []
    for i, start, end in zip(item_ids, starts.tolist(), starts[1:].tolist()):
        if end - start < max(least_words, SEED_WORDS):
            continue
        last = max(start, end - PASSAGE_WORDS)
        for at in sorted({*range(start, last, PASSAGE_WORDS // 2), last}):
            item.append(i)
            rows.append(hashes[at:min(at + PASSAGE_WORDS, end)])
    length = np.array([len(r) for r in rows], np.int64)
    words = np.zeros((len(rows), PASSAGE_WORDS), np.uint64)
    for matrix_row, r in zip(words, rows):
        matrix_row[:len(r)] = r
    grams = [seeds_of(r) for r in rows]
    passage = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    offset = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64)
    return SeedIndex(np.array(item, np.int64), words, length,
                     np.concatenate(grams) if grams else np.zeros(0, np.uint64), passage, offset)


def align(passages: np.ndarray, windows: np.ndarray, miss: float = 0.5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment score of each row pair, and the places in both where it ends.

    Equal words score 1; a changed, added or missing word costs ``miss``.
    Zero stands for no word and equals nothing.
    """
    n, width = windows.shape
    slope = miss * np.arange(width, dtype=np.float32)
    row = np.zeros((n, width), np.float32)
    best, at_passage, at_window = np.zeros(n, np.float32), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(passages.shape[1]):
        equal = (windows == passages[:, i:i + 1]) & (windows != 0)
        before = np.concatenate([np.zeros((n, 1), np.float32), row[:, :-1]], axis=1)
        row = np.maximum(np.maximum(before + np.where(equal, np.float32(1), np.float32(-miss)), row - np.float32(miss)), 0)
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        top = row.argmax(axis=1)
        value = row[np.arange(n), top]
        better = value > best + 1e-4
        best[better], at_passage[better], at_window[better] = value[better], i, top[better]
    return best, at_passage, at_window


def find_matches(index: SeedIndex, texts: pa.Array, least_score: float) -> list[list[dict]]:
    """For every text, the test items of which it holds an alignable passage."""
    hashes, place, starts = plain_words(texts)
    grams = seeds_of(hashes)
    at, row = index.find(grams)
    owner = np.searchsorted(starts, at, side="right") - 1
    inside = at + SEED_WORDS <= starts[owner + 1]
    at, row, owner = at[inside], row[inside], owner[inside]
    stretch = (at - starts[owner] - index.offset[row] + PASSAGE_WORDS) // STRETCH
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    spots = np.unique(np.stack([owner, index.passage[row], stretch], axis=1), axis=0)
    width = STRETCH + PASSAGE_WORDS + 2 * MARGIN
    best: dict[tuple[int, int], dict] = {}
    for part in np.array_split(spots, -(-len(spots) // 2048)) if len(spots) else []:
        doc, passage, stretch = part.T
        first = starts[doc] + stretch * STRETCH - PASSAGE_WORDS - MARGIN
        cells = first[:, None] + np.arange(width)
        valid = (cells >= starts[doc][:, None]) & (cells < starts[doc + 1][:, None])
        windows = np.where(valid, hashes[np.clip(cells, 0, len(hashes) - 1)], np.uint64(0))
        score, at_passage, at_window = align(index.words[passage], windows)
        score = score / index.length[passage]
        for k in np.flatnonzero(score >= least_score):
            end = int(cells[k, at_window[k]])
            begin = max(end - int(at_passage[k]), int(starts[doc[k]]))
            key = (int(doc[k]), int(index.item[passage[k]]))
            if key not in best or best[key]["score"] < score[k]:
                best[key] = {"item_id": key[1], "score": float(score[k]),
                             "first_word": int(place[begin]), "last_word": int(place[end])}
    for (doc, _), match in sorted(best.items()):
        found[doc].append(match)
    return found


def with_benchmark_matches(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.4,
                           least_words: int = 8, block_bytes: int = 16 << 20,
                           carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``matches``: the benchmark items (``item_id``, ``text``) that a document's whole text contains.

    ``score`` is the alignment score per word of the item's passage, 1 for an
    exact copy; case, outer punctuation and line breaks don't count.
    ``first_word`` and ``last_word`` say where in the text the copy lies.  The
    benchmark is the set of questions asked of all documents: it is taken in
    blocks of about ``block_bytes``, each held by the tasks as an index.  After
    each block but the last the documents are written with their matches so
    far, so that tasks never hold more than one index.  Items
    of fewer than ``least_words`` words, null items and rows without an id
    match nothing; null and empty documents have no matches.
    """
    spark = documents.sparkSession
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    result, added = documents if carry is None else documents.select(*dict.fromkeys([*carry, "text"])), []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = rows["text"].chunk(0) if len(rows) else pa.array([], pa.string())
        shared = spark.sparkContext.broadcast(build_index(rows["item_id"].to_pylist(), texts, least_words))
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                   ("first_word", pa.int32()), ("last_word", pa.int32())]))
        added.append(f"_matches_{block}")
        result = with_text_columns(
            result, f"{added[-1]} {MATCH_TYPE}",
            lambda texts, shared=shared: [pa.array(find_matches(shared.value, texts, least_score), kind)])
        if block < blocks - 1:
            result = materialize(result, "benchmark-matches")
            shared.unpersist()
    result = result.withColumn("matches", F.flatten(F.array(*added))).drop(*added)
    return result if carry is None or "text" in carry else result.drop("text")
