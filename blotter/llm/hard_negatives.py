"""Hard negatives: rows of another label that score close below an anchor's positives.

Scores are integer inner products of scaled vectors.  Every row stores its norm
and its angles to a few reference directions.  By the triangle inequality the
angle between an anchor and a row lies between the difference and the sum of
their angles to any one reference; the cosines of these limits times both norms
bound the score.  Rows are stored by their nearest reference, so whole runs of
them are ruled out at once, and only runs whose bounds overlap the scores that an
anchor looks for are multiplied out.

Anchors are searched for in blocks of bounded size, each against all rows.
A first pass over a fixed share of the rows tells how good the best rows must at
least be; the pass over all rows then returns few others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.sampling import bounded_sample, unit_hash
from blotter.session import materialize

REFERENCES = 16
#: Rows whose angles are bounded together, and rows of one Arrow batch's product held at once.
RUN = 256
#: One row in this many sets the least score of the full pass.
SHARE = 64
#: Longer vectors could have scores beyond 64 bits.
LONGEST = float(2 ** 31)
LEAST_SCORE, GREATEST_SCORE = -(2 ** 63), 2 ** 63 - 1
STORED = "vec_id long, label long, vector array<double>, norm double, angles array<float>"
FOUND = "request long, vec_id long, score long"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list array as rows of a matrix, short vectors filled up with zeros."""
    values, lengths = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.astype(float).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between every vector and every unit reference; a vector of length 0 is at right angles to all."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def spread_directions(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors picked one by one, each as far as possible from those before it."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(max(vectors.shape[1], 1))[:1, :vectors.shape[1]]
    picked, nearest = [0], units @ units[0]
    while len(picked) < min(count, len(units)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[picked[-1]])
    return units[picked]


def usable(vector: str, label: str) -> Column:
    """Whether a row has an id, a label and a vector of finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col("vec_id").isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~bad


def store_vectors(rows: DataFrame, vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """Write scaled integer vectors with norms and reference angles, neighbours side by side."""
    kept = rows.filter(usable(vector, label)).select(
        "vec_id", F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    width = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = bounded_sample(kept, "vec_id", 2_000).select("vector").toArrow()["vector"].combine_chunks()
    references = spread_directions(np.floor(scale * matrix(sample, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.floor(scale * matrix(batch.column("vector"), width))
            norm = np.linalg.norm(scaled, axis=1)
            to = angles(scaled, norm, references).astype(np.float32)
            made = [pa.array(list(scaled), pa.list_(pa.float64())), pa.array(norm), pa.array(list(to), pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *made],
                                             ["vec_id", "label", "vector", "norm", "angles"]).filter(pa.array(norm < LONGEST))

    nearest = F.array_min("angles")
    measured = kept.mapInArrow(run, STORED)
    return materialize(measured.repartitionByRange(F.array_position("angles", nearest), nearest, "vec_id")
                       .sortWithinPartitions(F.array_position("angles", nearest), nearest, "vec_id"), "stored-vectors")


@dataclass
class Requests:
    """What a block of anchors looks for: per anchor some windows of scores, each with a number of its own."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    low: np.ndarray  # anchors x windows; an unused window is empty: low above high
    high: np.ndarray
    same_label: bool

    def may_match(self, norms: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Anchors whose windows overlap the score bounds of a run of rows with these norms and angles."""
        near, far = to.min(axis=0), to.max(axis=0)
        least = np.maximum(self.angles - far, near - self.angles).max(axis=1).clip(0, np.pi)
        most = np.minimum(self.angles + far, 2 * np.pi - self.angles - near).min(axis=1).clip(0, np.pi)
        high, low = np.cos(least), np.cos(most)
        high *= np.where(high > 0, norms.max(), norms.min())
        low *= np.where(low > 0, norms.min(), norms.max())
        slack = 1 + 1e-5 * self.norms * norms.max()  # angles are stored as 32-bit numbers
        return np.flatnonzero((high * self.norms + slack >= self.low.min(axis=1))
                              & (low * self.norms - slack <= self.high.max(axis=1)))

    def match(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray,
              to: np.ndarray) -> tuple[np.ndarray, ...]:
        """Window number, row id and score of every row of a run in a window."""
        at = self.may_match(norms, to)
        if not len(at):
            return (np.zeros(0, np.int64),) * 3
        exact = self.norms[at].max() * norms.max() < 2 ** 52
        kind = float if exact else np.int64
        scores = (self.vectors[at].astype(kind, copy=False) @ vectors.T.astype(kind, copy=False)).astype(np.int64, copy=False)
        alike = (self.labels[at, None] == labels) == self.same_label
        wanted = (alike & (self.ids[at, None] != ids) & (scores >= self.low[at].min(axis=1)[:, None])
                  & (scores <= self.high[at].max(axis=1)[:, None]))
        anchor, row = np.nonzero(wanted)
        score = scores[anchor, row]
        hit, window = np.nonzero((score[:, None] >= self.low[at[anchor]]) & (score[:, None] <= self.high[at[anchor]]))
        return at[anchor[hit]] * self.low.shape[1] + window, ids[row[hit]], score[hit]


def best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` matches of each window: highest score first, then lowest id."""
    request, ids, score = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((ids, -score, request))
    request = request[order]
    first = np.searchsorted(request, request)
    order = order[np.arange(len(order)) - first < k]
    return tuple(np.concatenate(part)[order] for part in zip(*found))


def search(stored: DataFrame, requests: Requests, k: int) -> DataFrame:
    """``request``, ``vec_id``, ``score``, ``rank``: the first ``k`` rows in each window."""
    shared = stored.sparkSession.sparkContext.broadcast(requests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, found, held = shared.value, [], 0
        width = wanted.vectors.shape[1]
        for batch in batches:
            ids, labels, norms = (batch.column(c).to_numpy() for c in ("vec_id", "label", "norm"))
            vectors = matrix(batch.column("vector"), width)
            to = matrix(batch.column("angles"), wanted.angles.shape[1])
            for at in range(0, len(ids), RUN):
                part = slice(at, at + RUN)
                found.append(wanted.match(ids[part], labels[part], vectors[part], norms[part], to[part]))
                held += len(found[-1][0])
                if held > 1 << 20:
                    found = [best(found, k)]
                    held = 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best(found, k)], ["request", "vec_id", "score"])

    order = Window.partitionBy("request").orderBy(F.desc("score"), "vec_id")
    return (stored.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def percent(scores: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of every score, rounded down, without leaving 64 bits."""
    hundreds, rest = np.divmod(scores, 100)
    return share * hundreds + share * rest // 100


def raise_low(stored: DataFrame, requests: Requests, k: int) -> None:
    """Lift each window's lower end to the score of the ``k``-th best row in a fixed share of all rows."""
    share = stored.filter(unit_hash("vec_id", seed=13) < 1 / SHARE)
    rows = search(share, requests, k).filter(F.col("rank") == k).select("request", "score").toArrow()
    requests.low.reshape(-1)[rows["request"].to_numpy()] = rows["score"].to_numpy()


def mine_block(stored: DataFrame, anchors: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Positives and hard negatives of one block of anchors."""
    vectors = anchors["vector"].combine_chunks()
    width = len(vectors[0])
    ids = anchors["vec_id"].to_numpy()
    wanted = Requests(ids, anchors["label"].to_numpy(), matrix(vectors, width), anchors["norm"].to_numpy(),
                      matrix(anchors["angles"].combine_chunks(), len(anchors["angles"][0])),
                      np.full((len(ids), 1), LEAST_SCORE), np.full((len(ids), 1), GREATEST_SCORE), same_label=True)
    raise_low(stored, wanted, positives)
    found = search(stored, wanted, positives).toArrow()  # at most ``positives`` rows for each anchor of the block
    anchor, place = found["request"].to_numpy(), found["rank"].to_numpy() - 1
    score = found["score"].to_numpy()
    wanted.same_label = False
    wanted.low = np.full((len(ids), positives), GREATEST_SCORE)
    wanted.high = np.full((len(ids), positives), LEAST_SCORE)
    wanted.low[anchor, place] = -percent(-score, low)
    wanted.high[anchor, place] = percent(score, high)
    raise_low(stored, wanted, negatives)
    pairs = stored.sparkSession.createDataFrame(pa.table({
        "request": anchor * positives + place, "anchor_id": ids[anchor], "positive_id": found["vec_id"], "positive_score": score}))
    return (search(stored, wanted, negatives).join(pairs, "request")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
                        block: int = 8_192) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Components are multiplied by ``scale`` and rounded down.  An anchor's
    positives are the ``positives`` best other rows of its label; for each of
    them the first ``negatives`` rows of other labels are returned that score
    between ``low`` and ``high`` percent of it.  Higher scores come first, then
    lower ids.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part; nor do vectors so long that a score might not fit 64
    bits.  A vector shorter than others counts as ending in zeros.  Anchors that
    share an id count once.
    """
    stored = store_vectors(rows, vector, label, scale)
    chosen = rows.filter(is_anchor).select("vec_id").distinct()
    anchors = materialize(stored.join(chosen, "vec_id", "left_semi").dropDuplicates(["vec_id"]), "anchors")
    blocks = -(-anchors.count() // block)
    mined = []
    for n in range(blocks):
        part = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).toArrow()  # about ``block`` rows
        if part.num_rows:
            mined.append(materialize(mine_block(stored, part, positives, negatives, low, high), "hard-negatives"))
    if not mined:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    return reduce(DataFrame.union, mined)
