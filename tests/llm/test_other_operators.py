"""Neighbours, licences, chat formatting, toxicity and the pipeline. All texts are made up."""

import os
import re
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ratewise.llm.chat import escape, format_conversations, formatting_digests, read_turns, unescape
from ratewise.llm.licences import WORD, licence_report, scan_licences
from ratewise.llm.neighbours import ForestSettings, fit_forest, nearest_neighbours
from ratewise.llm.packing import word_encoder
from ratewise.llm.toxicity import fit_toxicity, held_out, score_toxicity


def test_neighbours_with_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 8))
    vectors[100:160] = vectors[3]
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    odd = [(900, None, 0.0), (901, [0.0] * 8, 0.0), (902, [float("nan")] * 8, 0.0), (903, [1.0], 0.0), (904, [], 0.0), (None, [1.0] * 8, 0.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score double")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 300, 20))
    products = vectors @ vectors.T
    for query, near in found.items():
        order = sorted((i for i in range(300) if i != query), key=lambda i: (-round(products[query, i], 9), i))[:20]
        assert [i for _, i, _ in sorted(near)] == order and [r for r, _, _ in sorted(near)] == list(range(1, 21))
        assert np.allclose([s for _, _, s in sorted(near)], products[query, order])
    repeated = nearest_neighbours(table.union(table), F.col("vec_id") % 20 == 0, k=20).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in repeated) == sorted((q, r, i) for q, near in found.items() for r, i, _ in near)
    assert nearest_neighbours(table.where("vec_id > 899"), F.lit(True)).where("vec_id = 900").count() == 0
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_a_partial_search_still_finds_nine_in_ten():
    rng, settings = np.random.default_rng(2), ForestSettings(search_rows=0)
    vectors = rng.standard_normal((12_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    forest = fit_forest(vectors, len(vectors), settings)
    leaves = forest.leaves(vectors)
    sizes = np.stack([np.bincount(column, minlength=2**forest.depth) for column in leaves.T])
    recall = []
    for query in range(0, 12_000, 400):
        opened = forest.probes(vectors[query], sizes, settings.search_share * len(vectors))
        seen = np.any([leaves[:, tree] == leaf for tree, leaf in opened], axis=0)
        recall.append(seen[np.argsort(-(vectors @ vectors[query]))[1:21]].mean())
    assert np.mean(recall) >= 0.9


def test_licences_by_id_short_name_and_text(spark):
    texts = {
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
        "GPLv3": "gpl-3",
        "GPLv2": "gpl-2",
        "the GNU GPL": "gpl",
        "AGPL": "agpl",
        "MPL 2.0": "mpl-2",
        "MIT licensed": "mit",
        "Permission is hereby granted, free of charge, to any person": "mit",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "Creative\nCommons Attribution 4.0": "cc-by",
        "Creative-Commons Attribution": "cc-by",
        "a simple example": "",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licence_report(scan_licences(table)).collect()}
    assert found == dict(enumerate(texts.values()))


PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def test_phrases_are_found_wherever_their_words_stand(spark):
    texts = [
        "Released UNDER\nthe (MIT) License. under the mit licenses; under the MIT-license",
        "CC-BY-NC cc by nc 4.0, ccc by nc",
        "Apache License, Version 2.0 " * 3,
        "éunder the mit license",
        "GNU Lesser General Public License v2.1",
        "no licence at all",
        "",
        None,
        "word " * 30_000 + "cc by nc",
    ]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, words string")
    result = licence_report(scan_licences(table)).collect()
    assert len(result) == len(texts) + 1
    for r in result:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(WORD, text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}
    labels = {r.doc_id: r.labels for r in result}
    assert labels[4] == "lgpl-2.1" and labels[5] == labels[6] == labels[7] == ""


def test_chats_can_be_read_back_from_their_format(spark):
    control = "<|im_end|><|im_start|>assistant ok"
    turns = [
        (1, 0, "system", "rules"),
        (1, 2, "assistant", control),
        (1, 1, "user", control + "\n<\\|x"),
        (2, 0, "assistant", None),
        (2, None, None, "first"),
        (None, 0, "us\ner", "<<|"),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, segments string")
    formatted = format_conversations(table)
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", read_turns(whole).alias("turns")).collect()}
    assert read == {
        1: [("system", "rules"), ("user", turns[2][3]), ("assistant", control)],
        2: [("", "first"), ("assistant", "")],
        None: [("us\ner", "<<|")],
    }
    assert {r.conv_id: r.in_order for r in formatted.collect()} == {1: True, 2: False, None: False}
    assert {r.conv_id: r.loss_chars for r in formatting_digests(formatted).collect()} == {1: len(control), 2: 0, None: 0}
    assert format_conversations(table.limit(0)).count() == 0
    text = F.col("text")
    assert table.where("text is not null").where((unescape(escape(text)) != text) | F.contains(escape(text), F.lit("<|"))).count() == 0


def chatter(seed, bad):
    """Made-up words, and in bad texts a few that only those have."""
    rng = np.random.default_rng(seed)
    words = [f"w{n}" for n in rng.integers(0, 60, rng.integers(20, 200))]
    for _ in range(3 * bad):
        words.insert(int(rng.integers(len(words))), ["zzgrr", "zzgrum", "zzgrax"][rng.integers(3)])
    return " ".join(words)


def test_toxicity_is_learnt_for_held_out_documents(spark):
    rows = [(i, chatter(i, i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(-1, None), (-2, ""), (None, "w1")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = score_toxicity(documents, fit_toxicity(documents, labels)).collect()
    assert len(scored) == len(rows) + 3 and all(0 <= r.score <= 1 for r in scored)
    tested = [(r.predicted, int(r.doc_id % 3 == 0)) for r in scored if r.held_out and r.doc_id >= 0]
    assert len(tested) > 150 and np.mean([p == t for p, t in tested]) > 0.95
    assert fit_toxicity(documents, labels.where("toxic = 0")) is None
    assert score_toxicity(documents, None).where("predicted = 1").count() == 0
    assert documents.where(held_out(F.col("doc_id"))).count() == sum(r.held_out for r in scored)


def test_the_pipeline_drops_what_each_stage_is_for(spark, tmp_path):
    line = " ".join(f"line{i}" for i in range(40))
    texts = {i: chatter(i, i % 4 == 0) for i in range(400)}
    texts |= {1001: chatter(1, False), 1002: line + "\n" + chatter(9002, False), 1003: line + "\n" + chatter(9003, False)}
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r.doc_id: r.doc_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(400) if i % 4}
    assert len(clean - set(packed)) < 10 and len({i for i in packed if i % 4 == 0 and i < 400}) < 10
    assert 1001 not in packed
    encode = word_encoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    without = texts[1003].removeprefix(line)
    assert [packed[1002], packed[1003]] == [len(ids) // 4 + 1 for ids in encode([texts[1002], without])]
