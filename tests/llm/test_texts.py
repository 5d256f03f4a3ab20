"""Text operators against plain single-process versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardflow.llm import personal_data, pieces, repeats
from wardflow.llm.fingerprints import combined, compared_fingerprints, fingerprints
from wardflow.llm.near_duplicates import joined_in_bands, near_duplicates
from wardflow.llm.packing import pack
from wardflow.llm.pieces import SPACE, Vocabulary, committed, decode, encode
from wardflow.llm.repeats import without_repeats
from wardflow.llm.resampling import select_by_quality, top_draws

SCHEMA = "doc_id long, text string, source string, id int, run string"  # the last two clash with working names


def documents(spark, texts):
    rows = [(k, t, "a", None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


def edited(text, every):
    words = text.split()
    words[::every] = ["changed"] * len(words[::every])
    return " ".join(words)


ODD = [None, "", "  \n\t", "one", "One", "one two", "x" * 30_000, "é漢字 ünï"]


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    base = prose(1)
    texts = [*ODD, base, base.upper(), base, *(edited(base, k) for k in (7, 15, 25, 40, 60)), edited(edited(base, 40), 41), prose(2)]
    found = {r["id"]: r for r in near_duplicates(documents(spark, texts), shingle_words=size).collect()}
    sets = [shingle_set(t, size) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    assert {k: (r["n_shingles"], r["component"], r["kept"]) for k, r in found.items()} == {
        k: (len(s), component[k], component[k] == k) for k, s in enumerate(sets)
    }


def test_near_duplicates_of_empty_and_repeated_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    twice = documents(spark, ["a b c", None]).union(documents(spark, ["a b c", None])).union(
        spark.createDataFrame([(None, "a b c", None, None, None)], SCHEMA)
    )
    rows = sorted((r["id"] is None, r["id"], r["component"], r["kept"]) for r in near_duplicates(twice).collect())
    assert rows == [(False, 0, 0, True)] * 2 + [(False, 1, 1, True)] * 2 + [(True, None, None, False)]


def test_chains_and_crowds_take_tests_in_proportion_to_their_rows():
    tests = []

    def counted(test):
        def run(i, j):
            tests.append(len(i))
            return test(i, j)

        return run

    n = 5_000
    run = np.zeros(n, np.int64)
    links = np.arange(n, dtype=np.uint64)
    chain = np.stack([links // 2, (links + 1) // 2, links // 2], axis=1)  # each row shares a key with the next one
    parent = joined_in_bands(run, chain, counted(lambda i, j: i // 100 == j // 100))
    assert parent.tolist() == [k // 100 * 100 for k in range(n)]
    assert sum(tests) == n - 1

    tests.clear()
    crowd = np.zeros((n, 3), np.uint64)
    assert not joined_in_bands(run, crowd, counted(lambda i, j: np.ones(len(i), bool))).any()
    assert sum(tests) == n - 1


@pytest.mark.parametrize("in_task", [1, 20_000])
def test_repeats_equal_a_count_of_all_windows(spark, monkeypatch, in_task):
    monkeypatch.setattr(repeats, "SEGMENTS_IN_TASK", in_task)
    shared, length = prose(3, 30), 40
    texts = [*ODD, shared, prose(4) + shared[:100], "é" + shared[20:90] + prose(5), shared[50:] + shared[:60], "ab" * 50, prose(6)]
    found = {r["id"]: r for r in without_repeats(documents(spark, texts), length=length).collect()}
    raw = [(t or "").encode() for t in texts]
    seen: dict = {}
    for t in raw:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    for k, t in enumerate(raw):
        gone = {p for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for p in range(i, i + length)}
        spans = sum(p - 1 not in gone for p in gone)
        assert (found[k]["n_bytes"], found[k]["n_removed"], found[k]["n_spans"]) == (len(t), len(gone), spans)
        assert bytes(found[k]["kept"]) == bytes(b for p, b in enumerate(t) if p not in gone)


def test_documents_of_repeated_passages_alone_go(spark):
    passage = prose(5)
    texts = [passage, passage + "\n", f"{passage} and more", None, "", " \n", "short"]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {2: " and more", 3: None, 4: "", 5: " \n", 6: "short"}


@pytest.mark.parametrize("length", [200, 400])
def test_parts_of_crowded_anchors_hold_every_window_once(spark, length):
    span = length - length // 2 + 1
    segments = spark.range(2, span + 1).selectExpr("cast(id as int) parts", f"explode(sequence(0, {span - 1})) lead")
    segments = segments.selectExpr("*", "explode(array_distinct(array(1, lead + 1))) windows", "1000 start")
    segments = segments.selectExpr("*", "0L anchor", "0L text_key", "true single")
    segments = segments.withColumn("id", F.struct("parts", "lead", "windows"))
    distance = F.explode(F.sequence(F.col("lead") - F.col("windows") + 1, F.col("lead"))).alias("distance")
    found = repeats._by_lead(segments, length).select("owner", "start", "lead", distance)
    held = found.groupBy("owner").agg(F.count("*").alias("n"), F.countDistinct("distance").alias("distances"))
    missed = segments.join(held, F.col("id") == F.col("owner"), "left")
    assert missed.where("n is null or n <> windows or distances <> windows").count() == 0
    assert found.where("start + lead <> 1000 + owner.lead").count() == 0


def test_personal_data_patterns_and_distant_mentions(spark):
    # All addresses and numbers are invented.
    text = "é call +1 (551) 555-0826 or a.b@c-d.example.org, 10.0.0.300, 10.2.3.4.5; 4111 1111 1111 1111. Later: 551 555 0826 or 4111111111111112"
    rows = {r["id"]: r for r in personal_data.personal_data(documents(spark, [*ODD, text, "@" * 9, "7" * 40_000])).collect()}
    row = rows[len(ODD)]
    assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    parts = {(s.split(":")[0], text[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in row["spans"].split(",")}
    assert parts == {
        ("phone", "+1 (551) 555-0826"), ("phone", "551 555 0826"), ("email", "a.b@c-d.example.org"),
        ("ip", "10.2.3.4"), ("card", "4111 1111 1111 1111"),
    }
    assert "555" not in row["masked"] and "4111111111111112" in row["masked"]
    assert all(r["spans"] == "" and r["masked"] == ([*ODD, text, "@" * 9, "7" * 40_000])[k] for k, r in rows.items() if k != len(ODD))


@pytest.mark.parametrize("others", [0, 3000])
def test_personal_data_finds_every_repeat_in_small_and_large_tables(spark, others):
    # All addresses and numbers are invented. The other texts make ten digits a sign of an IP address.
    number, short = "+1 (551) 555-0826", "551 555 0826"
    texts = [f"{short} before, {number}" + f", later {short}" * n for n in (0, 1, 2, 10, 100)]
    texts += [f"order 20250101, {number}" + f", order 20250102, later {short}" * 10]
    other = ["from 192.168.10.25 to 192.168.10.25, not 1234567 or 7654321"] * others
    rows = {r["id"]: r for r in personal_data.personal_data(documents(spark, texts + other)).collect()}
    for k, text in enumerate(texts):
        assert rows[k]["masked"] == text.replace(number, "[phone]").replace(short, "[phone]")
        assert rows[k]["spans"].count("phone") == text.count("0826")


def test_quality_selection_on_held_out_labels(spark):
    rng = random.Random(0)
    good, bad = [prose(k, 8).split() for k in (10, 11)]
    texts = [" ".join(rng.choices(good if k % 4 else bad, k=60)) for k in range(400)]
    rows = documents(spark, texts).select(F.col("doc_id").alias("id"), "text")
    labels = rows.where("id < 200").select("id")
    chosen = select_by_quality(rows, labels.where("id % 4 <> 0"), labels.where("id % 4 = 0"))
    right = [r["kept"] == (r["id"] % 4 > 0) for r in chosen.collect() if r["id"] >= 200]
    assert sum(right) >= 0.97 * len(right)


def test_top_draws_keep_exactly_k(spark):
    rows = [(k, float(k // 3)) for k in range(100)]
    weights = spark.createDataFrame(rows, "id long, draw double")
    for k in (0, 1, 50, 51, 100):
        kept = {r["id"] for r in top_draws(weights, k, bins=7).where("kept").collect()}
        assert kept == {i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:k]}


def test_packing_fills_sequences_without_conflicts(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice([None, 0, 5, 30, 70, 130]), rng.choice("ab"), k // 3 if k % 2 else None) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, copies long")
    parts = pack(docs, F.col("size"), F.col("copies"), capacity=100, per_source=2).collect()
    facts, sequences = {r[0]: r for r in rows}, {}
    for p in parts:
        sequences.setdefault(p["sequence"], []).append(p)
    for held in sequences.values():
        held.sort(key=lambda p: (p["position"], p["length"]))
        assert sum(p["length"] for p in held) <= 100
        assert all(a["position"] + a["length"] <= b["position"] for a, b in zip(held, held[1:]))
        clusters = [facts[p["id"]][3] for p in held if facts[p["id"]][3] is not None]
        assert len(clusters) == len(set(clusters))
        assert all([facts[p["id"]][2] for p in held].count(s) <= 2 for s in "ab")
    assert {k: sum(p["length"] for p in parts if p["id"] == k) for k in facts} == {k: r[1] or 0 for k, r in facts.items()}


def test_packing_keeps_long_and_missing_ids(spark):
    ids = [2**53 + 1, 2**53 + 2, None, 7]
    docs = spark.createDataFrame([(i, 10, "a") for i in ids], "doc_id long, size int, source string")
    found = [r["id"] for r in pack(docs, F.col("size"), F.lit(None).cast("long"), capacity=100).collect()]
    assert sorted(found, key=lambda i: i or 0) == [None, 7, 2**53 + 1, 2**53 + 2]


def test_fingerprints_add_up_and_ignore_order(spark):
    rows = [("ab", "a b\nc d"), ("ba", "c d\na b"), ("a", "a b"), ("b", "c d"), ("other", "a b\nc e")]
    found = fingerprints(spark.createDataFrame(rows, "name string, text string"), ["name"])
    prints = {r["name"]: r["fingerprint"] for r in found.collect()}
    assert prints["ab"] == prints["ba"] != prints["other"]
    pair = spark.createDataFrame([(prints["a"], prints["b"], prints["ab"])], "a array<long>, b array<long>, ab array<long>")
    assert pair.select(combined(F.col("a"), F.col("b")) == F.col("ab"), combined(F.col("ab"), F.col("b"), True) == F.col("a")).first() == (True, True)


def test_fingerprints_tell_how_near_versions_are(spark):
    texts = [*ODD, prose(1), prose(1)]
    rows = [(k, "kept", t, edited(t or "", 10)) for k, t in enumerate(texts)]
    versions = spark.createDataFrame(rows, "id long, note string, text string, edited string")
    order = spark.createDataFrame([(k, (k - 1) % len(texts)) for k in range(len(texts))], "id long, next_id long")
    found = {r["id"]: r for r in compared_fingerprints(versions, order).collect()}
    assert len(found) == len(texts) and {r["note"] for r in found.values()} == {"kept"}
    last = found[len(texts) - 1]
    assert last["near_next"] == 1.0 and last["fingerprint"] == found[len(texts) - 2]["fingerprint"]
    assert 0.5 < last["near_edited"] < 1.0 and last["fingerprint"] != last["edited_fingerprint"]
    assert found[1]["fingerprint"] == found[0]["fingerprint"]  # null counts as empty


def test_pieces_have_the_best_score_and_decode_to_the_text(spark):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [t or "" for t in ODD if len(t or "") < 100] + ["the  cat sat on the mat, and on\nthe hat ", "日本語 ▁ x\x00", prose(9, 20)]
    found = encode(documents(spark, texts).drop("id").withColumnRenamed("doc_id", "id"), vocabulary)
    rows = {r["id"]: r for r in found.collect()}
    back = {r["id"]: r["text"] for r in decode(found, vocabulary).collect()}
    for k, text in enumerate(texts):
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        assert rows[k]["ids"] == list(committed(marked, vocabulary))
        if SPACE not in text:
            assert rows[k]["exact"] and back[k] == text
        best = [0.0] + [float("-inf")] * len(marked)
        for end in range(1, len(marked) + 1):
            for start in range(max(0, end - vocabulary.longest), end):
                score = vocabulary.scores.get(marked[start:end], vocabulary.missing_score if end - start == 1 else float("-inf"))
                best[end] = max(best[end], best[start] + score)
        of_byte = set(vocabulary.byte_ids.values())
        missing = sum(c not in vocabulary.ids for c in marked)
        if not missing:
            assert not of_byte & set(rows[k]["ids"])
            assert sum(vocabulary.scores[vocabulary.pieces[i]] for i in rows[k]["ids"]) == pytest.approx(best[-1])


def test_pieces_of_frequent_words_stay_whole():
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for word in ("the", "and", "with", "people"):
        assert [vocabulary.pieces[i] for i in committed(SPACE + word, vocabulary)] == [SPACE + word]


def test_search_in_windows_gives_the_same_pieces_in_bounded_memory(monkeypatch):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    trie = pieces.Trie(vocabulary)
    texts = [prose(1, 300), "", "x" * 500 + " y", "a" + " " * 300 + "b " * 90, prose(2, 5), "é漢" * 200]
    marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
    whole = pieces.encode_texts(marked, vocabulary, trie)
    monkeypatch.setattr(pieces, "WINDOW", 64)
    monkeypatch.setattr(pieces.windows, "__defaults__", (64,))
    assert all("".join(pieces.windows(t)) == t for t in marked)
    for a, b in zip(whole, pieces.encode_texts(marked, vocabulary, trie)):
        assert a.tolist() == b.tolist()
    monkeypatch.undo()

    def working_memory(text):
        tracemalloc.start()
        ids, _ = pieces.encode_texts([text], vocabulary, trie)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak - 3 * ids.nbytes

    line = SPACE + prose(3, 1000).replace(" ", SPACE)
    assert working_memory(line * 200) < 1.2 * working_memory(line * 50)
