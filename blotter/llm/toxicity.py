"""Toxicity scoring by maximum-scoring segment search.

Words get the log-odds of occurring in toxic rather than clean labelled texts.
Less a toll per word, ordinary text sums downwards, and a toxic passage is a
run of words whose total stands out.  One linear pass finds every such run.
How strong a run must be in a text of a given length follows from the extreme
values that clean texts reach by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.sampling import labelled_documents, unit_hash
from blotter.llm.text import Words, hash_vocabulary, slices, split_words, with_text_columns

#: A word rarer than needed for its own log-odds borrows those of its longest known beginning.
PREFIXES = range(10, 2, -1)
PASSAGE_TYPE = "array<struct<first_word:int,last_word:int,score:double>>"


def word_forms(vocabulary: pa.Array) -> np.ndarray:
    """Hashes of every word (lower case, without outer punctuation) and its beginnings, longest first."""
    words = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    forms = [hash_vocabulary(pc.binary_join_element_wise("=", words, ""))]
    for size in PREFIXES:
        form = hash_vocabulary(pc.utf8_slice_codeunits(words, 0, size))
        forms.append(np.where(length >= size, form, np.uint64(0)))
    forms[0] = np.where(length > 0, forms[0], np.uint64(0))
    return np.stack(forms, axis=1).view(np.int64)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of ``scores`` as (first, last, total), found in linear time.

    A run is maximal if no part of it and no longer run around it scores more.
    Only positive scores are visited; what lies between them is taken from
    running totals.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    runs: list[list] = []  # first, last, total before first, total up to last
    for at in np.flatnonzero(scores > 0):
        run = [int(at), int(at), total[at], total[at + 1]]
        while True:
            back = len(runs) - 1
            while back >= 0 and runs[back][2] >= run[2]:
                back -= 1
            if back < 0 or runs[back][3] >= run[3]:
                runs.append(run)
                break
            run = [runs[back][0], run[1], runs[back][2], run[3]]
            del runs[back:]
    return [(a, b, float(high - low)) for a, b, low, high in runs]


@dataclass
class ToxicityModel:
    """Log-odds per word form and the calibration of segment totals."""

    forms: np.ndarray
    log_odds: np.ndarray
    toll: float
    decay: float = 1.0
    log_rate: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Log-odds of each word: those of its longest known form, 0 if none is known."""
        out = np.zeros(len(vocabulary))
        if not len(self.forms):
            return out
        open_ = np.arange(len(vocabulary))
        forms = word_forms(vocabulary)
        for column in range(forms.shape[1]):
            form = forms[open_, column]
            at = np.minimum(np.searchsorted(self.forms, form), len(self.forms) - 1)
            known = (self.forms[at] == form) & (form != 0)
            out[open_[known]] = self.log_odds[at[known]]
            open_ = open_[~known]
        return out

    def passages(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """The maximal segments of every document that has a word above the toll."""
        scores = (self.word_scores(words.vocabulary) - self.toll)[words.codes]
        found: list[list] = [[] for _ in words.counts]
        for d in np.unique(np.searchsorted(words.starts, np.flatnonzero(scores > 0), side="right") - 1):
            found[d] = segments(scores[words.starts[d]:words.starts[d + 1]])
        return found

    def evidence(self, total: float, n_words: int) -> float:
        """How far a segment exceeds what clean text of this length reaches by chance; 0 if it doesn't."""
        return max(0.0, self.decay * total - self.log_rate - float(np.log(max(n_words, 1))))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def count_forms(labelled: DataFrame) -> DataFrame:
    """``form``, ``toxic``, ``clean``: in how many texts of each label a word form occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            label = part.column("label").to_numpy()
            forms, code = np.unique(word_forms(words.vocabulary), return_inverse=True)
            code = code.reshape(len(words.vocabulary), -1)
            pairs = np.unique(words.documents * len(words.vocabulary) + words.codes)
            owner, word = np.divmod(pairs, max(len(words.vocabulary), 1))
            seen = np.unique((owner[:, None] * len(forms) + code[word]).ravel())
            owner, form = np.divmod(seen, max(len(forms), 1))
            toxic = np.bincount(form[label[owner] == 1], minlength=len(forms))
            clean = np.bincount(form[label[owner] != 1], minlength=len(forms))
            yield pa.RecordBatch.from_arrays([pa.array(forms), pa.array(toxic), pa.array(clean)],
                                             ["form", "toxic", "clean"])

    return (labelled.select("text", "label").mapInArrow(run, "form long, toxic long, clean long")
            .filter("form != 0").groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit(documents: DataFrame, labels: DataFrame, trainable: Column, label: str = "toxic",
        sample: int = 20_000, least_texts: int = 5, prior: float = 2.0, toll: float = 2.0) -> ToxicityModel:
    """Learn word log-odds and their calibration from labelled documents where ``trainable`` holds.

    At most about ``sample`` labelled documents are used, equal texts once.
    Three quarters of them count words: a form found in ``least_texts`` texts
    gets log-odds with a Dirichlet prior of weight ``prior`` at the average.
    The rest calibrates: the rate at which segments of clean texts exceed a
    total falls exponentially, and a logistic curve turns what goes beyond it
    into a probability.  Without both labels every score is the share of toxic
    texts.
    """
    known = labelled_documents(documents, labels.filter(trainable), label, sample)
    known = known.groupBy(F.xxhash64("text").alias("key")).agg(
        F.first("text").alias("text"), F.max("label").alias("label")).cache()
    part = unit_hash("key", seed=5)
    toxic, clean = known.filter(part < 0.75).agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)).first()
    base = (toxic + 0.5) / (toxic + clean + 1)
    average = float(np.log(base / (1 - base)))
    model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), toll, offset=average)
    if toxic and clean:
        odds = F.log((F.col("toxic") + prior * base) / (F.col("clean") + prior * (1 - base))) - average
        rows = (count_forms(known.filter(part < 0.75)).filter(F.col("toxic") + F.col("clean") >= least_texts)
                .select("form", odds.cast("float").alias("log_odds")).orderBy("form").toArrow())
        model.forms = rows["form"].to_numpy()
        model.log_odds = rows["log_odds"].to_numpy().astype(float)
        calibrate(model, known.filter(part >= 0.75))
    known.unpersist()
    return model


def calibrate(model: ToxicityModel, held: DataFrame) -> None:
    """Fit the chance rate of clean segments, then the curve from evidence to probability."""
    shared = held.sparkSession.sparkContext.broadcast(model)

    def totals(texts: pa.Array) -> list:
        words = split_words(texts)
        found = [[s for *_, s in runs] for runs in shared.value.passages(words)]
        return [words.counts, pa.array(found, pa.list_(pa.float64()))]

    rows = with_text_columns(held.select("text", "label"), "n_words long, totals array<double>",
                             totals, carry=["label"]).toArrow().to_pylist()
    clean = np.sort([s for r in rows if not r["label"] for s in r["totals"]])[::-1]
    words = sum(r["n_words"] for r in rows if not r["label"])
    if len(clean) >= 10 and clean[0] > clean[-1]:
        # Exceedances of level x number about exp(log_rate - decay * x) per word.
        at = np.unique(np.linspace(2, len(clean) - 1, 20).astype(int))
        slope, level = np.polyfit(clean[at], np.log((at + 1) / words), 1)
        model.decay, model.log_rate = float(np.clip(-slope, 0.2, 5)), float(level)
    else:
        model.log_rate = float(np.log(1 / max(words, 1)))
    evidence = np.array([sum(model.evidence(s, r["n_words"]) for s in r["totals"]) for r in rows] + [0.0, 8.0])
    label = np.array([float(r["label"]) for r in rows] + [0.0, 1.0])  # one plain case of each label besides
    design, weight = np.stack([np.minimum(evidence, 20), np.ones(len(label))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weight))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        weight += np.linalg.solve(hessian, design.T @ (label - p) - 0.05 * weight)
    model.slope, model.offset = max(float(weight[0]), 0.01), float(weight[1])


def score(documents: DataFrame, model: ToxicityModel, carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``passages`` (word ranges, strongest evidence kept) of every whole text.

    A text without words, or null, has no passage and the score of a text
    without evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        known, words = shared.value, split_words(texts)
        total, kept = np.zeros(len(texts)), []
        for d, (runs, n) in enumerate(zip(known.passages(words), words.counts)):
            strong = [(a, b, e) for a, b, s in runs if (e := known.evidence(s, n)) > 0]
            total[d] = min(sum(e for *_, e in strong), 20)
            kept.append([{"first_word": a, "last_word": b, "score": e} for a, b, e in strong])
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
        return [known.probability(total), pa.array(kept, kind)]

    return with_text_columns(documents, f"score double, passages {PASSAGE_TYPE}", compute, carry)
