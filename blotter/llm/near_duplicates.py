"""Near-duplicate detection with b-bit MinHash.

A document is the set of its word shingles.  Minima under 96 hash functions
form 24 bands of four that find candidates.  Minima of 1,024 ranges of one more
hash are cut to a few low bits and packed into a signature, which estimates the
similarity of a candidate pair by counting bits.  What passes, and every pair of
small sets, is confirmed on the full sets, so a link is exact; a pair at similarity 0.8 shares no band in
about three of a million cases.

Large groups of copies are not compared pair by pair: equal sets are folded
into one first, and members of a band are compared with its hub, the document
that shares bands with most others.  In a family of edited copies that is the
text closest to all of them.  Bands that still hold separate components after
that are searched by the differences from the hub that their members share.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.operators.components import connected_components
from blotter.llm.text import hash_vocabulary, mix, slices, split_words, with_text_columns
from blotter.session import materialize

BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
#: Ranges of the signature, and the bits kept of each range's minimum; the value 0 marks an empty range.
RANGES, LOW_BITS = 1024, 4
CHANCE = 1 / (2 ** LOW_BITS - 1)
#: Pairs that fill fewer ranges than this are not estimated: one shared range would count too much.
LEAST_FILLED = 64
#: Odd multipliers and offsets of the hash functions.
_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
MULTIPLIERS, OFFSETS = _SEEDS[:HASHES, None] | np.uint64(1), _SEEDS[HASHES:, None]
SKETCH = "n_shingles long, set_low long, set_high long, signature array<long>, bands array<long>"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles, A to Z in lower case.

    A text of fewer words than ``size`` has its whole sequence as one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    codes = hash_vocabulary(words.vocabulary)[words.codes]
    sets = []
    for start, end in zip(words.starts.tolist(), words.starts[1:].tolist()):
        width = min(size, end - start)
        n = end - start - width + 1 if width else 0
        key = np.full(n, width, np.uint64)
        for k in range(width):
            key = mix(key) + codes[start + k:start + k + n]
        sets.append(np.unique(mix(key)))
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, in pieces so that a huge set needs no more memory."""
    least = np.full(HASHES, np.uint64(0xFFFFFFFF))
    for at in range(0, len(shingles), 4096):
        hashed = (shingles[None, at:at + 4096] * MULTIPLIERS + OFFSETS) >> np.uint64(32)
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def signature(shingles: np.ndarray) -> np.ndarray:
    """Low bits of the least hash in each range, as one bit plane after another."""
    if not len(shingles):
        return np.zeros(LOW_BITS * RANGES // 64, np.int64)
    place = (shingles >> np.uint64(64 - RANGES.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))  # the set is sorted
    low = np.zeros(RANGES, np.uint8)
    low[place[first]] = 1 + shingles[first] % np.uint64(2 ** LOW_BITS - 1)
    return np.packbits(low >> np.arange(LOW_BITS, dtype=np.uint8)[:, None] & 1, axis=1).ravel().view(np.int64)


def sketch(documents: DataFrame, size: int, carry: Sequence[str]) -> DataFrame:
    """Add set size, a 128-bit fingerprint of the set, the packed signature and the band keys."""

    def compute(texts: pa.Array) -> list:
        sets = shingle_sets(texts, size)
        n = len(sets)
        low = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
        high = np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) for s in sets], np.uint64)
        least = np.array([minima(s) for s in sets], np.uint64).reshape(n, HASHES)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
        for row in range(ROWS):
            keys = mix(keys) + least[:, row::ROWS]
        lists = [pa.array([v if len(s) else [] for v, s in zip(values.tolist(), sets)], pa.list_(pa.int64()))
                 for values in (np.array([signature(s) for s in sets]), mix(keys).view(np.int64))]
        return [np.array([len(s) for s in sets], np.int64), low.view(np.int64), high.view(np.int64), *lists]

    return with_text_columns(documents, SKETCH, compute, carry)


def may_be_alike(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Whether set pairs can be as similar as ``least``, from their signatures.

    The estimate is the share of equal minima, less what chance makes equal.
    Pairs of small sets always pass.
    """
    a, b = (side.view(np.uint64).reshape(-1, LOW_BITS, RANGES // 64) for side in (left, right))
    differing = np.bitwise_count(np.bitwise_or.reduce(a ^ b, axis=1)).sum(axis=1)
    filled = np.bitwise_count(np.bitwise_or.reduce(a | b, axis=1)).sum(axis=1)
    return (filled < LEAST_FILLED) | ((1 - differing / filled - CHANCE) / (1 - CHANCE) >= least)


def keep_alike(pairs: DataFrame, least: float) -> DataFrame:
    """``left_id`` and ``right_id`` of those pairs of sets whose signatures suggest a similarity of ``least``."""

    def run(batches):
        for batch in batches:
            left, right = (batch.column(f"{side}_signature").flatten().to_numpy() for side in ("left", "right"))
            yield batch.select(["left_id", "right_id"]).filter(pa.array(may_be_alike(left, right, least)))

    return (pairs.select("left_id", "right_id", "left_signature", "right_signature")
            .mapInArrow(run, "left_id long, right_id long"))


def compare_sets(pairs: DataFrame, texts: DataFrame, size: int, added: str, compare) -> DataFrame:
    """``left_id``, ``right_id`` and what ``compare`` returns for the full shingle sets of each pair; None drops the pair.

    Pairs grow with the collection, so they are never broadcast; rows of a
    popular partner are split by adaptive execution.
    """
    both = (texts.select(F.col("doc_id").alias("left_id"), F.col("text").alias("left_text"))
            .join(pairs.hint("merge"), "left_id")
            .join(texts.select(F.col("doc_id").alias("right_id"), F.col("text").alias("right_text")).hint("merge"), "right_id"))
    schema = StructType.fromDDL(f"left_id long, right_id long{added}")
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for part in slices(iter([batch]), "left_text"):
                left = shingle_sets(part.column("left_text"), size)
                right_texts = part.column("right_text").dictionary_encode()
                distinct = shingle_sets(right_texts.dictionary, size)
                found = [compare(a, distinct[code]) for a, code in zip(left, right_texts.indices.to_pylist())]
                kept = part.select(["left_id", "right_id"]).filter(pa.array([f is not None for f in found], pa.bool_()))
                values = zip(*(f for f in found if f is not None)) if kept.num_rows and len(arrow) > 2 else [[]] * (len(arrow) - 2)
                yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(v, f.type) for v, f in zip(values, list(arrow)[2:]))], schema=arrow)

    return both.select("left_id", "right_id", "left_text", "right_text").mapInArrow(run, schema)


def confirm(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Those ``left_id``, ``right_id`` pairs whose full shingle sets reach ``similarity``."""
    percent = round(100 * similarity)

    def alike(a: np.ndarray, b: np.ndarray) -> tuple | None:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return () if 100 * shared >= percent * (len(a) + len(b) - shared) else None

    return compare_sets(pairs, texts, size, "", alike)


def beside_hub(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``hub``, both set sizes and ``differing``, the shingles that only one of the two has."""

    def differing(a: np.ndarray, hub: np.ndarray) -> tuple:
        return len(a), len(hub), np.setxor1d(a, hub, assume_unique=True).view(np.int64).tolist()

    return (compare_sets(pairs, texts, size, ", n_shingles long, n_hub long, differing array<long>", differing)
            .withColumnsRenamed({"left_id": "doc_id", "right_id": "hub"}))


def pairs_beside_hubs(rows: DataFrame, similarity: float) -> DataFrame:
    """``left_id``, ``right_id`` that may be linked though one of them is not linked to their hub.

    ``rows`` has ``component`` and the columns of :func:`beside_hub`.  Two sets
    differ by what differs from the hub in one of them only, so a link needs
    a number of differences in common.  The rarest of these comes early in
    both sets' differences, sorted from rare to frequent: the last ones, less
    in number than must be shared, need no search.  An edit that a large
    family has in common is thus left out where it cannot make a link alone.
    """
    allowed = (1 - similarity) / (1 + similarity)  # differences per shingle of two linked sets
    n, n_hub, size = F.col("n_shingles"), F.col("n_hub"), F.col("n_differing")
    # What must be shared with a set that is not linked to the hub, and by such a set with any other.
    with_stray = F.greatest((size + allowed * (n_hub - n)) / 2 - 1e-6, F.lit(1.0))
    by_stray = F.greatest((size - allowed * (n_hub + n)) / 2 - 1e-6, F.lit(1.0))
    columns = ["doc_id", "component", "n_shingles", "n_differing", "stray", "early", "after"]

    spread = rows.select("hub", "doc_id", "component", "n_shingles", "n_hub", F.size("differing").alias("n_differing"),
                         F.explode("differing").alias("key"))
    common = spread.groupBy("hub", "key").agg(F.count("*").alias("frequency")).filter("frequency > 1")
    from_last = Window.partitionBy("hub", "doc_id").orderBy(F.desc("frequency"), F.desc("key"))
    # ``after`` counts the differences that follow; those of one document alone come before all others.
    placed = (spread.join(common, ["hub", "key"]).withColumn("after", F.row_number().over(from_last) - 1)
              .withColumns({"stray": size > allowed * (n + n_hub) - 1e-6, "early": F.col("after") + 1 >= with_stray})
              .filter(F.col("early") | (F.col("stray") & (F.col("after") + 1 >= by_stray))))
    placed = materialize(placed.select("hub", "key", *columns), "shared-differences")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("hub", "key", *[F.col(c).alias(f"{name}_{c}") for c in columns])

    def both(f, column: str) -> Column:
        return f(f"left_{column}", f"right_{column}")

    needed = (F.col("left_n_differing") + F.col("right_n_differing")
              - allowed * (F.col("left_n_shingles") + F.col("right_n_shingles"))) / 2 - 1e-6
    once = ~F.col("right_stray") | (F.col("left_early") & (F.col("left_doc_id") < F.col("right_doc_id")))
    found = (side(placed.filter("stray"), "left").join(side(placed.filter("early"), "right"), ["hub", "key"])
             .filter(once & (F.col("left_component") != F.col("right_component")) & (both(F.least, "after") + 1 >= needed)))
    return found.select(both(F.least, "doc_id").alias("left_id"), both(F.greatest, "doc_id").alias("right_id"))


def link_representatives(sets: DataFrame, documents: DataFrame, size: int, similarity: float) -> DataFrame:
    """Components among distinct sets (``doc_id``, ``n_shingles``, ``signature``, ``bands``)."""
    least = similarity - 4 * (similarity * (1 - similarity) / RANGES) ** 0.5 / (1 - CHANCE)  # four standard errors
    near_size = F.least("left_n", "right_n") >= similarity * F.greatest("left_n", "right_n")

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select(F.col("doc_id").alias(f"{name}_id"), F.col("n_shingles").alias(f"{name}_n"),
                           F.col("signature").alias(f"{name}_signature"), *[F.col(c).alias(f"{name}_{c}") for c in more])

    members = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialize(members.join(shared, "band"), "band-members")
    reach = members.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    hubs = materialize(members.join(reach, "doc_id").groupBy("band")
                       .agg(F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("hub")), "band-hubs")
    stars = (members.join(hubs, "band").filter("doc_id != hub")
             .select(F.col("doc_id").alias("left_id"), F.col("hub").alias("right_id")).distinct())
    stars = materialize(keep_alike(stars.join(side(sets, "left"), "left_id").join(side(sets, "right"), "right_id")
                                   .filter(near_size), least), "candidate-pairs")
    # One shuffle brings together the texts that any pair can need.
    texts = materialize(documents.select("doc_id", "text").join(members.select("doc_id").distinct().hint("merge"), "doc_id")
                        .dropDuplicates(["doc_id"]), "paired-texts")
    links = materialize(confirm(stars, texts, size, similarity), "confirmed-pairs")
    components = connected_components(links)

    # Bands whose members are still apart: compare those that differ from the hub in the same way.
    placed = (members.select("band", "doc_id").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    apart = parts.groupBy("band").agg(F.count("*").alias("parts")).filter("parts > 1").select("band")
    open_rows = placed.join(apart, "band").join(hubs, "band")
    around = materialize(open_rows.filter("doc_id != hub").select(F.col("doc_id").alias("left_id"), F.col("hub").alias("right_id")).distinct(),
                         "open-members")
    beside = materialize(beside_hub(around, texts, size).join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                         .withColumn("component", F.coalesce("component", "doc_id")), "beside-hubs")
    more = materialize(pairs_beside_hubs(beside, similarity).distinct(), "candidate-pairs")
    if more.isEmpty():
        return components
    return connected_components(links.union(confirm(more, texts, size, similarity)))


def group_near_duplicates(documents: DataFrame, shingle_size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents whose sets reach ``similarity`` (intersection over union) are
    linked; ``component_id`` is the least id that links lead to, and the
    document with that id is kept.  Documents without words, and rows without
    an id, are linked with nothing and kept.  Rows that share an id count as
    one document.
    """
    sketches = materialize(sketch(documents, shingle_size, ["doc_id"]), "sketches")
    key = ["n_shingles", "set_low", "set_high"]
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(filled.groupBy(*key).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    sets = materialize(filled.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                       .select("doc_id", "n_shingles", "signature", "bands").dropDuplicates(["doc_id"]), "distinct-sets")
    components = link_representatives(sets, documents, shingle_size, similarity)
    found = classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *key, F.coalesce("component", "first_id").alias("component_id"))
    return (sketches.select("doc_id", *key).join(found, key, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, shingle_size: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without those that repeat another; one of each group stays.

    Only the ids of dropped documents are joined with the texts.  Of rows that
    share an id, all stay or none.
    """
    groups = group_near_duplicates(documents, shingle_size, similarity)
    dropped = materialize(groups.filter("NOT kept").select("doc_id").distinct(), "dropped-documents")
    return documents.join(dropped.hint("merge"), "doc_id", "left_anti")
