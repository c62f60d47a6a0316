"""Text operators on small made-up rows, against plain Python versions and round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.llm import (bpe, decontamination, divergence, importance, language_id, line_dedup, near_duplicates, secrets,
                         toxicity, warc)
from blotter.llm.jobs import tokenizer_file

WORD = r"[^\x20\x09-\x0D]+"
ENGLISH = "the river and the old town were quiet in the morning when people walked to the market and bought bread".split()
GERMAN = "der fluss und die alte stadt waren ruhig am morgen als leute zum markt gingen und frisches brot kauften".split()
SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string"


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Ordinary texts besides null, empty, blank, tiny, very long and repeated ones; two columns clash with results."""
    rng = random.Random(5)
    texts = [(sentence(rng, words, 60), lang) for words, lang in ((ENGLISH, "en"), (GERMAN, "de")) for _ in range(30)]
    texts += [(None, "en"), ("", None), (" \n\t ", "en"), ("a", None), ("12 34 !!", "en"), (sentence(rng, ENGLISH, 30_000), "en")]
    texts += [texts[0]] * 3 + [(texts[1][0] + " bread", "en")]
    rows = [(i, text, lang, f"site{i % 2}", "x", None) for i, (text, lang) in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(df) -> dict:
    return {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}


def test_language_of_held_out_texts(spark, documents, nothing):
    model = language_id.fit(documents, F.col("doc_id") % 4 != 2)
    found = language_id.identify(documents, model)
    assert found.count() == documents.count() and set(documents.columns) <= set(found.columns)
    for r in found.filter("doc_id < 60").collect():
        assert r.lang_pred == r.lang and 0.5 < r.score <= 1
    assert {r.lang_pred for r in found.filter("doc_id IN (60, 61, 62, 64)").collect()} == {"und"}
    empty = language_id.fit(nothing, F.lit(True))
    assert {r.lang_pred for r in language_id.identify(documents, empty).collect()} == {"und"}


def test_every_language_is_learned(spark):
    rng = random.Random(2)
    words = {f"l{n:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(25)] for n in range(120)}
    rows = [(120 * k + n, sentence(rng, words[lang], 40), lang) for k in range(6) for n, lang in enumerate(words)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    found = language_id.identify(texts, language_id.fit(texts, F.col("doc_id") < 600)).filter("doc_id >= 600").collect()
    assert len(found) == 120 and all(r.lang_pred == r.lang for r in found)


def test_references_do_not_depend_on_how_a_table_is_split(spark, documents):
    rows = documents.union(spark.createDataFrame([(900 + i, "Rare rare RARE " + "x " * 400, "en", None, None, None) for i in range(5)], SCHEMA))
    once, split = (divergence.gather_references(rows.repartition(n), least_words=100) for n in (1, 40))
    assert [(r.lang, r.words.to_pylist(), r.shares.tolist(), r.classes.tolist()) for r in once] == [
        (r.lang, r.words.to_pylist(), r.shares.tolist(), r.classes.tolist()) for r in split]


def test_text_measures_match_a_plain_count(documents, nothing):
    odd = documents.limit(0).sparkSession.createDataFrame(
        [(900, "a b c d e x a b c d e\nq\nq\n \n", "en", None, None, None), (901, "a a a a a a a #*$|", "en", None, None, None)], SCHEMA)
    rows = documents.union(odd)
    references = divergence.gather_references(rows, least_words=100)
    judged = {r.doc_id: r for r in divergence.judge(rows, references).collect()}
    for doc_id, text in texts_of(rows).items():
        words = re.findall(WORD, text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        r = judged[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert judged[0].kept and judged[35].kept
    assert divergence.judge(nothing, divergence.gather_references(nothing)).count() == 0


def test_languages_without_a_reference_keep_to_the_base_rules(spark, documents):
    greek = "το ποτάμι και η παλιά πόλη ήταν ήσυχα το πρωί όταν οι άνθρωποι πήγαν στην αγορά για φρέσκο ψωμί".split()
    text = sentence(random.Random(6), greek, 60)
    rows = documents.union(spark.createDataFrame([(900, text, "el", None, None, None), (901, text, "en", None, None, None)], SCHEMA))
    judged = divergence.judge(rows, divergence.gather_references(rows), carry=["doc_id"])
    assert {r.doc_id: r.kept for r in judged.filter("doc_id >= 900").collect()} == {900: True, 901: False}


def test_archives_return_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a/ b", "same"), (1, "http://b", "same"), (2, None, None), (5, "http://c", ""),
                                   (4, "http://d", "größe\r\n\r\n" * 50_000), (None, None, "alone")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path / "w"))).collect()}
    assert len(found) == 6
    for page in pages.collect():
        payload, r = (page.html or "").encode(), found[page.page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {3: 1, 5: 2}


def test_a_task_reads_several_archives(spark, tmp_path):
    pages = spark.range(60).selectExpr("id AS page_id", "'http://a' AS url", "repeat(cast(id AS string), 99) AS html").coalesce(1)
    manifest = warc.write_archives(pages, str(tmp_path / "w"), archive_bytes=100)
    records = warc.read_archives(manifest, per_task=15)
    assert manifest.count() == 60 and records.rdd.getNumPartitions() == 4
    assert sorted(r.page_id for r in records.select("page_id").collect()) == list(range(60))


def test_tokens_equal_the_public_library(spark, documents, nothing):
    from tokenizers import Tokenizer
    path = tokenizer_file()
    library = Tokenizer.from_file(path)
    strange = ["<|endoftext|>Don't STOP<|endoftext|>", "ΣΑΣ İstanbul naïve é \x1c\x85 🙂🙂 中文 1234", "a" * 5_000]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(strange, 900)), "doc_id long, text string"))
    for r in bpe.with_tokens(rows, path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.with_tokens(nothing, path).count() == 0


def test_secrets_are_told_from_look_alikes(spark, documents):
    def finding(i: int) -> tuple:  # made up: keys in assignments are secrets, digests of commits are not
        key = hashlib.sha1(str(i).encode()).hexdigest()
        return (f"set token = {key} now", "src/a", key, 1) if i % 2 else (f"see commit {key} there", "src/a", key, 0)

    model = secrets.fit(spark.createDataFrame([finding(i) for i in range(400)], "text string, path string, candidate string, is_secret int"))
    new = [(i, finding(i)[0], None) for i in range(1000, 1040)]
    found = secrets.scan(spark.createDataFrame(new, "doc_id long, text string, source string"), model)
    assert {r.doc_id: r.is_secret for r in found.collect()} == {i: i % 2 == 1 for i in range(1000, 1040)}
    assert secrets.scan(documents, model).count() == 0


def test_secrets_without_findings_or_with_one_label(spark, documents, nothing):
    schema = "text string, path string, candidate string, is_secret int"
    key = hashlib.sha1(b"a").hexdigest()  # made up
    texts = spark.createDataFrame([(1, f"token = {key}", None)], "doc_id long, text string, source string")
    for findings, verdict in (([], False), ([(f"token = {key}", "src", key, 0)] * 9, False), ([(f"token = {key}", "src", key, 1)] * 9, True)):
        model = secrets.fit(spark.createDataFrame(findings, schema))
        assert [r.is_secret for r in secrets.scan(texts, model).collect()] == [verdict]
        assert secrets.scan(nothing, model).count() == 0


def test_equal_candidates_are_judged_apart_by_their_path(spark):
    def finding(i: int) -> tuple:  # made up: what lies among tests is no secret
        key = hashlib.sha1(str(i).encode()).hexdigest()
        return f"token = {key}", "app/tests/data" if i % 2 else "app/server", key, 1 - i % 2

    model = secrets.fit(spark.createDataFrame([finding(i) for i in range(400)], "text string, path string, candidate string, is_secret int"))
    text = finding(1_001)[0]
    found = secrets.scan(spark.createDataFrame([(1, text, "lib/tests/x"), (2, text, "lib/client")], "doc_id long, text string, source string"), model)
    assert {r.doc_id: r.is_secret for r in found.collect()} == {1: False, 2: True}


def test_every_key_of_a_word_is_a_candidate(spark):
    a, b, c = (hashlib.sha1(x).hexdigest() for x in (b"a", b"b", b"c"))  # made-up keys
    texts = spark.createDataFrame([(f'see {{"api":"{a}","token":"{b}"}} now\n{a},{b},{c}',)], "text string")
    found = {(r.line, r.word, r.place): (r.candidate, r.before_2, r.before_1) for r in secrets.find_candidates(texts).collect()}
    assert found[0, 1, 0] == (a, "api", ":") and found[0, 1, 1] == (b, "token", ":")
    assert [found[1, 0, k][0] for k in range(3)] == [a, b, c] and len(found) == 5


def test_assigned_values_are_candidates_whatever_their_form(spark):
    # Made-up passwords and keys.
    lines = {"password: hunter2! ok": ["hunter2!"], 'the db_password = "correct horse\tbattery" x': ["correct horse\tbattery"],
             "?token=ab@c&secret=x!y&page=2": ["ab@c", "x!y"], '{"apiKey":"QWERTYUIOPASDFGH","password":"","n":1}': ["QWERTYUIOPASDFGH"],
             "key='see 0123456789abcdef0 there'": ["see 0123456789abcdef0 there", "0123456789abcdef0"],
             r'"{\"token\":\"a b\"}"': ["a b"], "no password here, the key is lost": []}
    texts = spark.createDataFrame([(line, line) for line in lines], "name string, text string")
    found = {line: [] for line in lines}
    for r in secrets.find_candidates(texts).orderBy("word", "place").collect():
        found[r.name].append(r.candidate)
    assert found == lines


def test_only_lines_common_to_a_site_go(spark, documents, nothing):
    rows = [(i, f"own {i}\n menu \n\nend", "a") for i in range(20)] + [(99, "menu\nx", "b"), (98, None, "a"), (97, "menu", None)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lean = line_dedup.drop_boilerplate_lines(pages, dropped="gone")
    assert {(r.doc_id, r.text, r.gone) for r in lean.collect()} == (
        {(i, f"own {i}\n", 2) for i in range(20)} | {(99, "menu\nx", 0), (98, None, 0), (97, "menu", 0)})
    assert line_dedup.drop_boilerplate_lines(documents).count() == documents.count()
    assert line_dedup.drop_boilerplate_lines(nothing).count() == 0


def test_long_lines_go_at_a_lower_share_of_pages(spark):
    notice = "all rights to this text and its pictures are reserved by the town " * 6
    rows = [(i, f"own {i}\nmenu\n{notice}" if i < 8 else f"own {i}", "a") for i in range(200)]
    lean = texts_of(line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert sum(notice in text for text in lean.values()) == 1
    assert {i: text.replace(f"\n{notice}", "") for i, text in lean.items()} == {
        i: f"own {i}\nmenu" if i < 8 else f"own {i}" for i in range(200)}


def test_edited_benchmark_copies_are_found(spark, documents, nothing):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, sentence(rng, vocabulary, 30)) for i in range(20)] + [(90, None), (91, "too short"), (None, "no id")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = []
    for i, text in items[:20]:
        words = [rng.choice(vocabulary) if k % 7 == 3 else w.upper() + "," for k, w in enumerate(text.split()) if k != 10]
        rows.append((i, f"{sentence(rng, vocabulary, 40)}\n{' '.join(words)} {sentence(rng, vocabulary, 40)}"))
    rows.append((50, sentence(rng, vocabulary, 2_000)))
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.with_benchmark_matches(copies, benchmark).select("doc_id", F.inline("matches")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert all(38 <= r.first_word <= 45 and 60 <= r.last_word <= 72 for r in found)
    assert decontamination.with_benchmark_matches(documents, benchmark).filter(F.size("matches") > 0).count() == 0
    assert decontamination.with_benchmark_matches(nothing, benchmark.limit(0)).count() == 0


def test_a_partial_copy_is_found_beside_a_whole_one(spark):
    words = [f"w{i}" for i in range(40)]
    copies = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:20]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.with_benchmark_matches(copies, benchmark).select("doc_id", F.inline("matches")).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in found} == {(1, 7, 1.0), (2, 7, 0.5)}


def test_large_benchmarks_are_taken_one_block_at_a_time(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(900)]
    items = [(i, sentence(rng, vocabulary, 25)) for i in range(12)]
    copies = spark.createDataFrame([(i, f"{items[i][1]} {items[-1 - i][1]}", "x") for i in range(12)], "doc_id long, text string, ` lang` string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, blocks = (decontamination.with_benchmark_matches(copies, benchmark, block_bytes=size) for size in (1 << 20, 500))
    assert blocks.columns == whole.columns == ["doc_id", "text", " lang", "matches"]
    found = [{(r.doc_id, r.item_id, r.score) for r in df.select("doc_id", F.inline("matches")).collect()} for df in (whole, blocks)]
    assert len(found[0]) == 24 and found[0] == found[1]
    assert blocks._jdf.queryExecution().toString().split("== Physical Plan ==")[1].count("MapInArrow") == 1


def test_near_duplicate_groups_match_all_pairs(spark, documents, nothing):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(500)]
    base = [rng.choice(vocabulary) for _ in range(80)]
    rows = [(1000 + i, " ".join(rng.choice(vocabulary) if rng.random() < rng.choice([0.01, 0.04, 0.08]) else w for w in base))
            for i in range(60)]
    for i in range(60):  # shortened copies, some edited as well
        start, length = rng.randrange(12), rng.randint(50, 68)
        rows.append((1100 + i, " ".join(rng.choice(vocabulary) if rng.random() < 0.02 * (i % 2) else w for w in base[start:start + length])))
    mixed = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {k: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for k, t in texts_of(mixed).items() if k is not None}
    words = {k: re.findall(WORD, t) for k, t in texts.items()}
    sets = {k: set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()} for k, w in words.items()}
    parent = {k: k for k in sets}

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.group_near_duplicates(mixed, shingle_size=2)
    for r in found.filter("doc_id IS NOT NULL").collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)
    assert found.count() == mixed.count()
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_a_widespread_edit_alone_makes_no_candidate_pairs(spark):
    rng = random.Random(5)
    hub, edit = set(range(100)), set(range(100, 105))
    sets = {i: hub - set(range(5)) | edit for i in range(300)}
    for i in sets:  # edits of their own, and for every tenth member most of its predecessor's
        for k in range(rng.randint(2, 4)):
            at = rng.randrange(1, 20) * 5
            sets[i] = sets[i] - set(range(at, at + 5)) | {1000 * (i + 1) + 5 * k + j for j in range(5)}
        if i % 10 == 9:
            sets[i] = set(sorted(sets[i - 1])[1:])
    rows = [(i, -1, i, len(s), len(hub), sorted(s ^ hub)) for i, s in sets.items()]
    found = near_duplicates.pairs_beside_hubs(spark.createDataFrame(
        rows, "doc_id long, hub long, component long, n_shingles long, n_hub long, differing array<long>"), 0.8)
    pairs = {tuple(r) for r in found.collect()}

    def linked(a: set, b: set) -> bool:
        return 100 * len(a & b) >= 80 * len(a | b)

    expected = {(a, b) for a in sets for b in sets if a < b and linked(sets[a], sets[b])
                and not (linked(sets[a], hub) and linked(sets[b], hub))}
    assert len(expected) >= 30 and expected <= pairs
    assert len(pairs) < 2000  # of 44,850 that share the edit


def test_short_texts_with_a_word_added_are_linked(spark):
    texts = [[f"w{i}x{k}" for k in range(6)] for i in range(1500)]
    rows = [(2 * i + more, " ".join(words[:5 + more])) for i, words in enumerate(texts) for more in (0, 1)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_size=2)
    assert found.filter("kept").count() == 1500


def test_importance_sample_prefers_the_target(spark, documents, nothing):
    rng = random.Random(4)
    rows = [(i, sentence(rng, ENGLISH, 80) if i % 3 else " ".join("".join(rng.choices("#$%QXZ", k=6)) for _ in range(80)))
            for i in range(300)]
    texts = spark.createDataFrame([*rows, (None, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = importance.fit(texts, labels, prior=1e3)
    found = importance.resample(texts, model).filter("doc_id >= 200 AND doc_id < 300").collect()
    assert all(r.sampled == (r.doc_id % 3 > 0) for r in found)
    weights = importance.score(texts, model).withColumn("gumbel_key", importance.gumbel_key())
    cutoff = importance.top_k_cutoff(weights, 37)
    assert weights.filter(F.col("gumbel_key") >= cutoff).count() == 37
    unlabelled = importance.fit(documents, labels.limit(0))
    assert importance.resample(documents, unlabelled).filter("sampled").count() == documents.count()
    assert importance.resample(nothing, unlabelled).count() == 0


def test_segments_are_those_of_an_exhaustive_search():
    import numpy as np
    rng = random.Random(3)
    for _ in range(300):
        scores = np.array([float(rng.randint(-4, 4)) for _ in range(rng.randint(0, 12))])

        def best(a: int, b: int) -> list:  # take the best run, then look left and right of it
            runs = [(scores[i:j + 1].sum(), i - j, -i, i, j) for i in range(a, b) for j in range(i, b)]
            total, *_, i, j = max(runs, default=(0, 0, 0, 0, 0))
            return [*best(a, i), total, *best(j + 1, b)] if total > 0 else []

        assert sum(best(0, len(scores))) == sum(s for *_, s in toxicity.segments(scores))


def test_toxic_passages_of_held_out_texts(spark, documents, nothing):
    rng = random.Random(8)
    # Made up: three invented insults mark the toxic texts.
    rows = [(i, sentence(rng, ENGLISH, 40) + (f" {rng.choice(['zorkhead', 'blimpface', 'gnarlwit'])} " if i % 4 == 0 else " ")
             + sentence(rng, ENGLISH, 40)) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit(texts, labels, F.col("doc_id") < 450)
    for r in toxicity.score(texts.filter("doc_id >= 450"), model).collect():
        assert (r.score >= 0.7) == (r.doc_id % 4 == 0)
        assert all(p.first_word <= 40 <= p.last_word for p in r.passages)
    assert toxicity.score(documents, model).filter("score >= 0.7 OR score IS NULL").count() == 0
    assert toxicity.score(nothing, toxicity.fit(nothing, labels.limit(0), F.lit(True))).count() == 0
