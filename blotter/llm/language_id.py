"""Language identification by cross-parsing entropy.

For every language a suffix automaton of sample text is built.  A document is
cut into the longest phrases that occur somewhere in that sample; text in the
sample's own language needs few long phrases, other text many short ones.  A
phrase costs the bits that point into the sample, and the language with the
fewest bits per document wins.

The automata are small tables, so a task moves thousands of text blocks
through them in step, one byte of each at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.sampling import unit_hash
from blotter.llm.text import text_bytes, with_text_columns

UNDETERMINED = "und"
#: Texts are parsed in blocks of this many bytes, so that a long one needs no more steps than others.
BLOCK = 1024
_RESTART = 1 << 30


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``data``; state 0 is its start."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in data:
        new = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = edges[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and edges[state].get(symbol) == target:
                    edges[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return edges


@dataclass
class LanguageModel:
    """Per language: a table (state, symbol) -> next state, marked where a new phrase starts."""

    languages: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    phrase_bits: list[float]

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text: shape (documents, languages)."""
        raw, offsets = text_bytes(pc.utf8_lower(texts))
        symbols = self.symbols[raw]
        sizes = np.diff(offsets)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = offsets[owner] + place * BLOCK
        length = np.minimum(offsets[owner + 1] - start, BLOCK)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        alive = np.searchsorted(-length, -np.arange(BLOCK), side="left")
        width = int(self.symbols.max(initial=0)) + 1
        state = [np.zeros(len(start), np.int32) for _ in self.tables]
        phrases = [np.ones(len(start), np.int32) for _ in self.tables]
        for step in range(int(length.max(initial=0))):
            n = alive[step]
            symbol = symbols[start[:n] + step]
            for table, at, count in zip(self.tables, state, phrases):
                move = table[at[:n] * width + symbol]
                count[:n] += move >> 30
                at[:n] = move & (_RESTART - 1)
        return np.stack([bits * np.bincount(owner, weights=count, minlength=len(sizes))
                         for count, bits in zip(phrases, self.phrase_bits)], axis=1)


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Build one automaton per language from its sample text."""
    encoded = {lang: text.lower().encode() for lang, text in sorted(samples.items())}
    seen = sorted({b for data in encoded.values() for b in data if b > 127 or chr(b).isalpha()})
    symbols = np.zeros(256, np.int32)  # 0: everything that is no letter of the samples
    symbols[seen] = np.arange(1, len(seen) + 1)
    tables, phrase_bits = [], []
    for data in encoded.values():
        edges = suffix_automaton(symbols[np.frombuffer(data, np.uint8)].astype(np.uint8).tobytes())
        fresh = np.full(len(seen) + 1, _RESTART, np.int32)  # no phrase holds it: back to the start
        for symbol, target in edges[0].items():
            fresh[symbol] = _RESTART | target
        table = np.tile(fresh, (len(edges), 1))
        for state, row in enumerate(edges):
            table[state, list(row)] = list(row.values())
        tables.append(table.ravel())
        phrase_bits.append(float(np.log2(len(data) + 2)))
    return LanguageModel(list(encoded), symbols, tables, phrase_bits)


def fit(documents: DataFrame, trainable: Column, sample_bytes: int = 400_000,
        bytes_per_language: int = 60_000, passage: int = 1_000, least_bytes: int = 1_000) -> LanguageModel:
    """Build the model from a bounded sample of ``text`` and ``lang`` where ``trainable`` holds.

    Each language gets an equal share of ``sample_bytes``, at most
    ``bytes_per_language`` and at least ``least_bytes``, gathered as passages
    of ``passage`` characters from random places of documents picked by hash.
    Every language that a document names is learned.
    """
    rows = documents.select("doc_id", "text", "lang").filter(
        trainable & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in
              rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    if not counts:
        return LanguageModel([], np.zeros(256, np.int32), [], [])
    share = max(least_bytes, min(bytes_per_language, sample_bytes // len(counts)))
    wanted = 3 * share // passage + 8  # a passage of a short text is shorter
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, wanted / n)])
    start = 1 + F.floor(unit_hash("doc_id", seed=2) * F.greatest(F.length("text") - passage, F.lit(1))).cast("int")
    picked = (rows.filter(unit_hash("doc_id", seed=1) < rate[F.col("lang")])
              .select("lang", F.substring("text", start, F.lit(passage)).alias("passage"),
                      unit_hash("doc_id", seed=3).alias("rank")))
    samples: dict[str, str] = {}
    for row in sorted(picked.collect(), key=lambda r: (r["rank"], r["passage"])):
        text = samples.get(row["lang"], "")
        if len(text) < share:
            samples[row["lang"]] = f"{text} {row['passage']}"
    return build_model(samples)


def identify(documents: DataFrame, model: LanguageModel, carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, judged by their whole ``text``.

    ``score`` is the share of the winner in the likelihoods that the bits
    imply; equal languages share it, and the first in alphabetical order wins.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        known = shared.value
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not known.languages:
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), np.zeros(len(texts))]
        bits = known.bits(texts)
        gap = np.minimum(bits - bits.min(axis=1, keepdims=True), 1_000)
        score = np.where(letters, 1 / np.exp2(-gap).sum(axis=1), 0.0)
        found = np.where(letters, np.array(known.languages, object)[bits.argmin(axis=1)], UNDETERMINED)
        return [pa.array(found, pa.string()), score]

    return with_text_columns(documents, "lang_pred string, score double", compute, carry)
