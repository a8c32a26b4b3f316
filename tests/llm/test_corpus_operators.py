"""Operators on small tables of documents, with odd rows, against brute force."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitalstats.llm.fingerprints import changed_paragraphs, likeness, merkle_tree
from vitalstats.llm.license_scan import scan_licenses
from vitalstats.llm.mixing import mix, mixed_documents
from vitalstats.llm.near_duplicates import near_duplicates
from vitalstats.llm.packing import cuts, pack
from vitalstats.llm.quality_rules import assess

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, row string"


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(1)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(r.choice(words, n)) for n in r.integers(1, 90, 40)]
    texts += [t.replace("w1 ", "W1 ") for t in texts[:10]] + [f"{t} more" for t in texts[10:25]]
    texts += [None, "", " \t\n", "One", "one", "x " * 3000, "Line\nLine\n \nline"]
    return [(k, t, [None, "b", "a", "é"][k % 4], "extra", None) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} - {()}


def _groups(texts, words):
    """Smallest id of each text's group and the sizes of all sets, by comparing all pairs."""
    sets = {k: _shingles(t, words) for k, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = {k: k for k in sets}
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_near_duplicate_groups_equal_brute_force(docs, rows):
    found = near_duplicates(docs, words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == _groups(
        {k: t for k, t, *_ in rows}, 2)


def test_copies_are_found_among_texts_that_share_a_passage(spark):
    """Every text holds one passage; some are also edited copies, in chains that drift away from the first."""
    r = np.random.default_rng(4)
    fresh = lambda n: [f"v{k}" for k in r.integers(0, 10**6, n)]
    passage, texts = fresh(60), []
    for k in range(60):
        own = fresh(int(r.integers(20, 160)))
        for _ in range(k % 4 + 1):
            texts.append(" ".join(passage + own))
            at = int(r.integers(0, len(own) - 8))
            own = own[:at] + fresh(8) + own[at + 8:]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = near_duplicates(df, words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == _groups(
        dict(enumerate(texts)), 2)


def test_rows_that_share_an_id_are_told_apart(spark):
    one, other = (" ".join(f"{c}{k}" for k in range(60)) for c in "ab")
    rows = [(1, one), (2, one + " more"), (2, other), (3, "c d e"), (3, "c d e"), (None, "f g"), (None, "f g")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [rows[0], rows[2], rows[3], rows[5], rows[6]], key=str)


def test_quality_measures_equal_brute_force(docs, rows):
    for r in assess(docs).collect():
        words = WORD.findall(r["text"] or "")
        places = {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k:k + 5]), []).append(k)
        repeated = {k + i for at in places.values() if len(at) > 1 for k in at for i in range(5)}
        lines = [x for x in (r["text"] or "").split("\n") if WORD.search(x)]
        q = r["quality"]
        assert (q["n_words"], q["n_repeat_words"], q["n_dup_lines"]) == (
            len(words), len(repeated), len(lines) - len(set(lines)))
        assert q["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_common_words_tell_prose_from_keywords(spark):
    """The keywords are made up; the prose is in languages with and without letter case."""
    r = np.random.default_rng(5)
    keywords = " ".join("".join(r.choice(list("bcdgklmnaeiou"), 5)) for _ in range(90))
    italian = ("La casa di mio nonno era in una piccola valle che non si vedeva dalla strada. Per anni ci siamo andati "
               "con la famiglia, e il giardino era pieno di rose. Ogni sera il nonno ci raccontava una storia del mare, "
               "anche se non aveva mai visto una nave, ma questo lo abbiamo saputo solo più tardi.")
    hindi = " ".join(["मेरे दादा का घर एक छोटी घाटी में था और वहाँ से सड़क नहीं दिखती थी।",
                      "हम हर साल गर्मियों में परिवार के साथ वहाँ जाते थे, और बगीचा फूलों से भरा रहता था।",
                      "शाम को दादा हमें समुद्र की कहानी सुनाते थे, जबकि उन्होंने कभी कोई जहाज नहीं देखा था।"])
    df = spark.createDataFrame([(keywords,), (italian,), (hindi,)], "text string")
    spam, prose, other = (r["quality"] for r in assess(df).collect())
    assert not spam["base_failed"] and spam["class_distance"] < 0.17 and not spam["kept"]
    assert prose["kept"] and prose["language"] == "it"
    assert other["kept"] and other["n_words"] > 40 and other["common_distance"] is None


def test_mix_meets_targets_and_its_documents_hold_the_words(docs):
    found = mix(docs).collect()
    assert all(r["taken"] <= 3 * r["size"] for r in found)
    taken = {}
    for r in found:
        taken.setdefault(r["source"], [r["target"], 0])[1] += r["taken"]
    assert all(abs(target - words) <= 1 for target, words in taken.values())
    assert sum(t for t, _ in taken.values()) == pytest.approx(sum(r["size"] for r in found))
    written = mixed_documents(docs)
    assert written.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in written.collect()) == sum(w for _, w in taken.values())


def test_pieces_cover_each_document_and_fill_sequences(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    found = pack(docs, folder).collect()
    texts = {k: t for k, t, *_ in rows}
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == set(texts)
    for k, pieces in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(pieces, key=lambda p: p["start"]):
            assert p["start"] == at and p["ids_crc32"] == zlib.crc32(ids[at:at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids) == pieces[0]["doc_tokens"]
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048
    assert all(sum(cuts(n)) == n for n in range(1, 5000))


def test_trees_tell_equal_texts_and_locate_edits(spark):
    text = "\n".join(f"Paragraph {k}. It has two sentences." for k in range(30))
    edited = text.replace("Paragraph 7.", "Changed.")
    df = spark.createDataFrame([(text, text, edited), (None, "", "x")], "a string, b string, c string")
    a, b, c = (merkle_tree(n) for n in "abc")
    same, other = df.select((a["root"] == b["root"]).alias("same"), likeness(a, c).alias("near"),
                            changed_paragraphs(a, c).alias("changed")).collect()
    assert same["same"] and other["same"]
    assert 0.9 < same["near"] < 1 and same["changed"] == [7]
    assert other["near"] == 0


def test_likeness_of_texts_without_full_stops(spark):
    r = np.random.default_rng(2)
    words = " ".join("".join(r.choice(list("abcdefgh"), 5)) for _ in range(150))
    signs = "".join(map(chr, r.integers(0x4E00, 0x5E00, 600)))
    rows = [(t, t[:len(t) * 2 // 3] + t[:len(t) // 3][::-1]) for t in (words, signs)]
    df = spark.createDataFrame(rows, "a string, b string")
    for (near,) in df.select(likeness(merkle_tree("a"), merkle_tree("b"))).collect():
        assert 0.35 < near < 0.65


def test_license_phrases_and_notices(spark):
    texts = ["Under the MIT License, under the mit-license!", "licensed under CC BY-NC 4.0", None, "mit license",
             "Licensed under the GNU General Public License, version 3."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in scan_licenses(df).collect()}
    assert [tuple(p) for p in found[0]["places"]] == [(0, "mit"), (4, "mit")]
    assert [found[k]["labels"] for k in range(5)] == [["mit"], ["cc-by-nc"], [], [], ["gpl-3"]]
    assert found[2]["n_words"] == 0 and found[1]["places"][0]["start"] == 2


def test_edited_notices_and_versions(spark):
    gpl = ("under the terms of the GNU {}General Public License as published by the Free Software Foundation, "
           "either version {} of the License, or (at your option) any later version.")
    apache = ("Licensed under the Apache License, Version {} (the License); you may not {} this file except in "
              "compliance with the License.")
    cases = [(gpl.format("", 3), ["gpl-3"]), (gpl.format("", 2), ["gpl-2"]), (gpl.format("Lesser ", 3), []),
             (apache.format("2.0", "copy"), ["apache-2"]), (apache.format("1.1", "use"), []),
             ("Redistribution and use in source and binary forms, with or without changes, are permitted provided "
              "that the following conditions are met", ["bsd"]),
             ("Creative Commons Attribution-ShareAlike 4.0 International License", ["cc-by-sa"])]
    df = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(df).collect()}
    assert found == {k: labels for k, (_, labels) in enumerate(cases)}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == mix(none).count() == assess(none).count() == 0
    assert pack(none, os.environ["TOKENIZER_DIR"]).count() == scan_licenses(none).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:2]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
    assert 0 < after.count() <= docs.count()
    assert after.filter(F.col("text").isNull()).count() == 0
