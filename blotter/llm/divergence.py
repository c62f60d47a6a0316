"""Quality rules by distribution divergence.

Natural text of a language uses character classes and very common words in
stable proportions.  Reference histograms of both are gathered per language
over the whole collection; a document is judged by its Jensen-Shannon distance
to the nearest reference.  Short texts have noisy histograms, so each distance
counts only from a minimum length on.  Documents in a language without a
reference are not judged by distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import (Words, encode_parts, mix, slices, split_words, sum_per_document, text_bytes,
                              with_text_columns)
from blotter.session import materialize

#: Character classes by UTF-8 byte; what is in none of the strings counts as its range says.
LOWER, UPPER, DIGIT, STOP, SYMBOL, SPACE, BREAK, FOREIGN, IGNORED = range(9)
SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: A word is common in a language from this share of its words on.
COMMON_SHARE = 0.002


def _byte_classes() -> np.ndarray:
    table = np.full(256, SYMBOL)
    for low, high, kind in ((0x61, 0x7A, LOWER), (0x41, 0x5A, UPPER), (0x30, 0x39, DIGIT),
                            (0x80, 0xBF, IGNORED), (0xC0, 0xFF, FOREIGN)):
        table[low:high + 1] = kind
    table[list(b".,;:?'\"()-")] = STOP
    table[list(b" \t")] = SPACE
    table[list(b"\n\r\v\f")] = BREAK
    return table


CLASSES = _byte_classes()


def class_counts(texts: pa.Array) -> np.ndarray:
    """Characters per class of each text: shape (documents, classes)."""
    raw, offsets = text_bytes(texts)
    owner = np.repeat(np.arange(len(texts)) * (IGNORED + 1), np.diff(offsets))
    counts = np.bincount(owner + CLASSES[raw], minlength=len(texts) * (IGNORED + 1))
    return counts.reshape(len(texts), -1)[:, :IGNORED]


def repeated_window_words(words: Words, size: int = 5) -> np.ndarray:
    """Per document, how many words lie in windows of ``size`` words that it holds more than once."""
    codes, owner = words.codes, words.documents
    first = np.flatnonzero(owner[:-size + 1] == owner[size - 1:]) if len(codes) >= size else np.zeros(0, int)
    key = owner[first].astype(np.uint64)
    for k in range(size):
        key = mix(key) + codes[first + k].astype(np.uint64)
    order = first[np.argsort(mix(key), kind="stable")]
    here, after = order[:-1], order[1:]
    same = owner[here] == owner[after]
    for k in range(size):  # equal keys are confirmed on the words themselves
        same &= codes[here + k] == codes[after + k]
    begins = np.unique(np.concatenate([here[same], after[same]]))
    edge = np.zeros(len(codes) + 1, np.int64)
    edge[begins] += 1
    edge[begins + size] -= 1
    return sum_per_document((np.cumsum(edge[:-1]) > 0).astype(np.int64), words.starts)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per document, how many lines with a word equal an earlier line."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = encode_parts(parts, pc.match_substring_regex(parts.flatten(), r"[^\x20\x09-\x0D]"))
    distinct = np.unique(lines.documents * max(len(lines.vocabulary), 1) + lines.codes)
    return lines.counts - np.bincount(distinct // max(len(lines.vocabulary), 1), minlength=len(texts))


def measures(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    raw, offsets = text_bytes(words.vocabulary)
    symbols = sum_per_document(np.isin(raw, list(SYMBOLS)).astype(np.int64), offsets)
    length = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    return [words.counts, sum_per_document(length[words.codes], words.starts),
            sum_per_document(symbols[words.codes], words.starts), duplicate_lines(texts), repeated_window_words(words)]


def distance(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts to a reference distribution."""
    share = rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    middle = (share + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(share > 0, share * np.log2(share / middle), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


@dataclass
class Reference:
    """A language's distribution of character classes, common words, and their shares (the last: all other words)."""

    lang: str
    classes: np.ndarray
    words: pa.Array
    shares: np.ndarray


def gather_references(documents: DataFrame, least_words: int = 1_000) -> list[Reference]:
    """Histograms of every language in ``lang``, over all documents that name one.

    Words count in lower case, all of them, so a reference does not depend on
    how the table is split; common ones are told apart once counts are summed.
    Languages with fewer than ``least_words`` words get no reference.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, langs = part.column("text"), part.column("lang").dictionary_encode()
            words, lang = split_words(texts), langs.indices.to_numpy()
            lowered = pc.utf8_lower(words.vocabulary).dictionary_encode()
            size = max(len(lowered.dictionary), 1)
            pairs, n = np.unique(np.repeat(lang, words.counts) * size + lowered.indices.to_numpy()[words.codes], return_counts=True)
            total = np.bincount(pairs // size, weights=n, minlength=len(langs.dictionary))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pairs // size)), lowered.dictionary.take(pa.array(pairs % size)),
                 pa.array(np.full(len(n), -1)), pa.array(n)], ["lang", "word", "class", "n"])
            classes = np.zeros((len(langs.dictionary), IGNORED), np.int64)
            np.add.at(classes, lang, class_counts(texts))
            for kind, counts in [(-1, total.astype(np.int64)), *enumerate(classes.T)]:
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary, pa.nulls(len(counts), pa.string()), pa.array(np.full(len(counts), kind)),
                     pa.array(counts)], ["lang", "word", "class", "n"])

    counts = materialize(documents.select("text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
                         .mapInArrow(run, "lang string, word string, class long, n long")
                         .groupBy("lang", "word", "class").agg(F.sum("n").alias("n")), "reference-counts")
    total = F.max(F.when(F.col("word").isNull() & (F.col("class") == -1), F.col("n")))
    known = (counts.groupBy("lang").agg(
        total.alias("total"),
        F.collect_list(F.when(F.col("class") >= 0, F.struct("class", "n"))).alias("classes"))
        .filter(F.col("total") >= least_words).orderBy(F.desc("total"), "lang"))
    common = (counts.filter("word IS NOT NULL").join(F.broadcast(known.select("lang", "total")), "lang")
              .filter(F.col("n") >= F.col("total") * COMMON_SHARE).select("lang", "word", "n").collect())
    by_lang = defaultdict(list)
    for row in common:
        by_lang[row["lang"]].append((row["word"], row["n"]))
    found = []
    for row in known.collect():
        classes = np.zeros(IGNORED)
        for c in row["classes"]:
            classes[c["class"]] = c["n"]
        words = sorted((word, n / row["total"]) for word, n in by_lang[row["lang"]])
        shares = np.array([s for _, s in words])
        found.append(Reference(row["lang"], classes / max(classes.sum(), 1), pa.array([w for w, _ in words], pa.string()),
                               np.append(shares, max(0.0, 1 - shares.sum()))))
    return found


def distances(texts: pa.Array, words: Words, references: list[Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Distances of character classes and common words to the reference nearest in both together."""
    if not references:
        return np.zeros(len(texts)), np.zeros(len(texts))
    classes, spelled = class_counts(texts), pc.utf8_lower(words.vocabulary)
    by_class, by_word = [], []
    for ref in references:
        place = pc.fill_null(pc.index_in(spelled, ref.words), len(ref.words)).to_numpy(zero_copy_only=False)
        width = len(ref.words) + 1
        counts = np.bincount(words.documents * width + place[words.codes], minlength=len(texts) * width)
        by_class.append(distance(classes, ref.classes))
        by_word.append(distance(counts.reshape(-1, width), ref.shares))
    both = np.array(by_class), np.array(by_word)
    nearest = (both[0] + both[1]).argmin(axis=0), np.arange(len(texts))
    return both[0][nearest], both[1][nearest]


def judge(documents: DataFrame, references: list[Reference], class_limit: float = 0.26, word_limit: float = 0.45,
          least_chars: int = 200, least_words: int = 50, carry: Sequence[str] | None = None) -> DataFrame:
    """Add the measures, both distances, ``base_failed`` and ``kept`` for every whole text.

    ``base_failed``: fewer than 10 words, or more than a fifth of them in
    repeated 5-word windows.  Otherwise a document is kept unless a distance
    exceeds its limit in a text long enough for it.  Distances have no say where
    ``lang`` is null or names a language without a reference.  Null and empty
    texts have no words and fail.
    """
    shared = documents.sparkSession.sparkContext.broadcast(references)

    def compute(texts: pa.Array) -> list:
        words = split_words(texts)
        found = measures(texts, words)
        n_words, word_chars, repeated = found[0], found[1], found[4]
        by_class, by_word = distances(texts, words, shared.value)
        failed = (n_words < 10) | (100 * repeated > 20 * n_words)
        odd = ((by_class > class_limit) & (word_chars >= least_chars)) | (
            (by_word > word_limit) & (n_words >= least_words))
        return [*found, by_class, by_word, failed, ~failed & ~odd]

    judged = with_text_columns(
        documents, MEASURES + ", class_distance double, word_distance double, base_failed boolean, kept boolean",
        compute, None if carry is None else list(dict.fromkeys([*carry, "lang"])))
    judged = judged.withColumn("kept", F.when(F.col("lang").isin([r.lang for r in references]), F.col("kept"))
                               .otherwise(~F.col("base_failed")))
    return judged if carry is None or "lang" in carry else judged.drop("lang")
