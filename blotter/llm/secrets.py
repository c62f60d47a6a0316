"""Secret scanning with false positives removed by a random forest.

Anything long enough that mixes digits into other characters is a candidate, and
so is any value assigned to a name such as password, token, secret or key.
A forest trained on labelled findings then judges its length, how often it
changes between kinds of characters, how much of it dictionary words cover,
the words around it and the path it was found under.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.sampling import bounded_sample
from blotter.session import materialize

#: 16 characters or more of keys, hashes and encoded data, with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9_+/=.-])(?=[A-Za-z_+/=.-]*[0-9])[A-Za-z0-9_+/=.-]{16,}"
#: Noncharacters, which no text holds: they enclose an assigned value and stand for its spaces and tabs.
OPEN, CLOSE, BLANK, TAB = "\uFDD0\uFDD1\uFDD2\uFDD3"
#: A telling name, a colon or equals sign, and the value: in quotes, or up to white space or the next assignment.
ASSIGNED = (r"(?i)((?:passw|passphrase|pwd|token|secret|key|credential)[\w.-]{0,64}[\\\"'\]]*[\x20\t]*[:=]+>?[\x20\t]*)"
            r"(?:(\\*[\"'`])(?!\2)([^\x0A-\x0D]+?)(?<!\\)\2"
            r"|[\"'`]*([^\s\"'`,;&)}\]>]\S*?)(?=[\"'`\\)}\]>,;]*(?:\s|\z|[&,;][\"']*[\w.-]+[\"'\]]*[:=])))")
FOUND = f"{OPEN}[^{CLOSE}]*{CLOSE}|{CANDIDATE}"
#: What counts as a word of the context, and how many characters on either side are looked at.
CONTEXT_WORD, AROUND = r"\p{L}[\p{L}\p{N}_-]*|[:=]+", 80
#: Places where a letter meets a digit, a lower-case letter an upper-case one, a vowel a consonant.
TRANSITIONS = {
    "letter_digit": r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])",
    "lower_upper": r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])",
    "vowel_consonant": r"(?<=[AEIOUaeiou])(?=[B-DF-HJ-NP-TV-Zb-df-hj-np-tv-z])",
}
NUMBERS = ["length", *TRANSITIONS, "dictionary_coverage"]
CONTEXT = ["before_2", "before_1", "after_1", "folder"]


def enclose_assigned(line: Column) -> Column:
    """The line with assigned values enclosed, each without white space and so part of one word."""
    marked = F.regexp_replace(line, ASSIGNED, f"$1$2{OPEN}$3$4{CLOSE}$2")
    for blank, sign in ((r"\x20", BLANK), (r"\t", TAB)):
        inside = rf"((?:{OPEN}|\G(?!^))[^{OPEN}{CLOSE}{blank}]*){blank}"
        marked = F.regexp_replace(marked, inside, f"$1{sign}")
    return F.when(line.rlike(ASSIGNED), marked).otherwise(line)


def find_candidates(texts: DataFrame, text: str = "text") -> DataFrame:
    """One row for each candidate: the other columns, its line, word and place in the word, and what stands around it.

    An assigned value counts as one word even if it holds spaces.  Keys inside
    a longer assigned value are candidates too and share its place.
    """
    made = (text, "line", "word", "place", "candidate", "before_2", "before_1", "after_1")
    others = [c for c in texts.columns if c not in made]
    lines = (texts.select(*others, F.posexplode(F.split(F.col(text), "\n", -1)).alias("line", "_line"))
             .withColumn("_line", enclose_assigned(F.col("_line")))
             .filter(F.col("_line").rlike(FOUND)).withColumn("_words", F.split("_line", r"[\x20\x09-\x0D]+")))

    def near(step: int) -> Column:
        place = F.col("word") + step
        return F.coalesce(F.when(place >= 0, F.get("_words", place)), F.lit(""))

    found = F.filter(F.transform("_words", lambda w, i: F.struct(i.alias("word"), w.alias("_word"))),
                     lambda s: s["_word"].rlike(FOUND))
    before = F.concat_ws(" ", F.right(near(-2), F.lit(AROUND)), F.right(near(-1), F.lit(AROUND)), F.lit(""))
    gaps = F.split("_word", FOUND, -1)
    pieces = (lines.select(*others, "line", "_words", F.inline(found))
              .select(*others, "line", "word", before.alias("_before"), F.left(near(1), F.lit(AROUND)).alias("_after"),
                      F.regexp_extract_all("_word", F.lit(FOUND), F.lit(0)).alias("_found"),
                      gaps.alias("_left"), F.slice(gaps, 2, F.size(gaps)).alias("_right"))
              .select(*others, "line", "word", "_before", "_after",
                      F.posexplode(F.arrays_zip("_found", "_left", "_right")).alias("place", "_piece"))
              .filter("_piece._found IS NOT NULL"))
    left = F.regexp_extract_all(F.lower(F.right(F.concat("_before", "_piece._left"), F.lit(AROUND))), F.lit(CONTEXT_WORD), F.lit(0))
    right = F.lower(F.left(F.concat_ws(" ", "_piece._right", "_after"), F.lit(AROUND)))
    whole = F.translate("_piece._found", BLANK + TAB + OPEN + CLOSE, " \t")
    each = F.array_distinct(F.concat(F.array(whole), F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0))))
    return pieces.select(*others, "line", "word", "place", F.explode(each).alias("candidate"),
                         F.coalesce(F.try_element_at(left, F.lit(-2)), F.lit("")).alias("before_2"),
                         F.coalesce(F.try_element_at(left, F.lit(-1)), F.lit("")).alias("before_1"),
                         F.regexp_extract(right, CONTEXT_WORD, 0).alias("after_1"))


def with_features(candidates: DataFrame, dictionary: list[str], path: str) -> DataFrame:
    """Add the numbers and words that the forest judges."""
    size = F.length("candidate")
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or r"(?!)"
    uncovered = F.length(F.regexp_replace(F.lower("candidate"), words, ""))
    return candidates.withColumns({
        "length": size.cast("double"),
        **{name: F.regexp_count("candidate", F.lit(rule)) / size for name, rule in TRANSITIONS.items()},
        "dictionary_coverage": 1 - uncovered / size,
        "folder": F.coalesce(F.regexp_extract(F.lower(path), r"(?:^|/)(tests?|docs?|examples?|fixtures?|samples?|vendor)(?:/|$)", 1),
                             F.lit("")),
    })


@dataclass
class SecretModel:
    """The fitted forest and the dictionary its coverage feature uses.

    Without findings of both kinds there is no forest, and every candidate has
    the probability ``share``.
    """

    forest: PipelineModel | None
    dictionary: list[str]
    share: float = 0.0


def fit(findings: DataFrame, sample: int = 20_000, dictionary_size: int = 300, trees: int = 20,
        depth: int = 8) -> SecretModel:
    """Train on labelled findings: ``text`` around a candidate, ``path``, ``candidate``, ``is_secret``.

    At most about ``sample`` findings are used.  The dictionary is made of the
    ``dictionary_size`` most frequent words of three letters or more in them.
    Findings of one kind alone make every candidate of that kind; without any
    findings none is a secret.
    """
    findings = bounded_sample(findings.filter("text IS NOT NULL AND is_secret IS NOT NULL")
                              .select("text", "path", F.col("candidate").alias("labelled"), "is_secret"), "text", sample)
    words = (findings.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0))).alias("w"))
             .groupBy("w").count().orderBy(F.desc("count"), "w").limit(dictionary_size).collect())
    dictionary = [row["w"] for row in words]
    rows = materialize(with_features(find_candidates(findings).filter("candidate = labelled"), dictionary, "path")
                       .withColumn("label", F.col("is_secret").cast("double")), "finding-features")
    least, most = rows.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return SecretModel(None, dictionary, most or 0.0)
    stages = [FeatureHasher(inputCols=CONTEXT, outputCol="_context", numFeatures=256),
              VectorAssembler(inputCols=[*NUMBERS, "_context"], outputCol="_features"),
              RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth,
                                     featureSubsetStrategy="onethird", seed=7, probabilityCol="_probability",
                                     rawPredictionCol="_raw", predictionCol="_prediction")]
    return SecretModel(Pipeline(stages=stages).fit(rows), dictionary)


def scan(documents: DataFrame, model: SecretModel, path: str = "source", key: str = "doc_id") -> DataFrame:
    """Every candidate in every whole text: ``key``, ``line``, ``word``, ``place``, ``candidate``, ``probability``, ``is_secret``.

    Lines, words and the candidates of a word are numbered from 0.  Null and
    empty texts have none; a null path says nothing.
    """
    found = find_candidates(documents.select(key, F.col(path).alias("path"), "text"))
    judged, probability = found, F.lit(model.share)
    if model.forest:
        judged = model.forest.transform(with_features(found, model.dictionary, "path"))
        probability = vector_to_array("_probability")[1]
    return judged.select(key, "line", "word", "place", "candidate", probability.alias("probability"),
                         (probability >= 0.5).alias("is_secret"))
