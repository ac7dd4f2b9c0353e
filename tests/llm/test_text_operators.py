import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxarchive.llm.fingerprints import containment, likeness, with_next, with_sketch
from wxarchive.llm.language import KneserNey, fit_languages, identify_languages
from wxarchive.llm.licences import scan_licences
from wxarchive.llm.mixing import mix_sources, mixed_documents
from wxarchive.llm.quality import fit_quality, score_quality
from wxarchive.llm.sharding import interleave_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_sharding_is_even_overall_and_within_sources(docs, nothing):
    rows = interleave_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for source, n in Counter(r.source for r in rows).items():
        for shard in sizes:
            assert abs(sum(r.source == source and r.shard == shard for r in rows) - n / 4) <= 2
    assert interleave_shards(nothing, 4).count() == 0


def expected_targets(sizes, weights, share, most):
    """Shares the budget by weight, caps sources at their limit, and shares the excess again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * rate >= most * sizes[s]}
        target |= {s: most * sizes[s] if s in full else weight[s] * rate for s in (full or open_)}
        left -= sum(most * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_supplies_every_source_target_to_the_word(docs, nothing):
    own = docs.dropDuplicates(["doc_id"])
    mix = mix_sources(own)
    rows = {r.doc_id: r for r in mix.collect()}
    texts = {r.doc_id: r for r in own.select("doc_id", "text", "source").collect()}
    sizes = defaultdict(int)
    for i, r in texts.items():
        assert rows[i].size == len(WORD.findall(r.text or ""))
        sizes[r.source] += rows[i].size
    target = expected_targets(sizes, (3, 1, 2), 1.5, 2)
    taken = defaultdict(int)
    for i, r in rows.items():
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[texts[i].source]
        assert math.isclose(r.target, target[texts[i].source], rel_tol=1e-9)
        taken[texts[i].source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    mixed = mixed_documents(own, mix)
    assert mixed.columns == own.columns
    words = Counter()
    for r in mixed.select("doc_id", "text").collect():
        assert texts[r.doc_id].text.startswith(r.text)
        words[r.doc_id] += len(WORD.findall(r.text))
    assert words == Counter({i: r.taken for i, r in rows.items() if r.taken})
    assert {(r.doc_id, r.taken) for r in mix_sources(own.repartition(7)).collect()} == {(i, r.taken) for i, r in rows.items()}
    assert mix_sources(nothing).count() == 0


def test_next_document_across_buckets(docs):
    own = docs.dropDuplicates(["doc_id"]).select("doc_id", "text")
    ids = sorted((r.doc_id for r in own.collect()), reverse=True)
    found = with_next(own.withColumn("same", F.col("doc_id")), "doc_id", ["same"], rows_per_bucket=9)
    assert {r.doc_id: r["next"].same for r in found.collect()} == dict(zip(ids, ids[1:] + ids[:1], strict=True))


def test_sketches_estimate_likeness_and_containment(spark):
    words = [f"w{i}" for i in range(6000)]
    whole, half = " ".join(words), " ".join(words[:3000])
    rows = [(whole, half), (whole, whole), (None, ""), ("one", "one"), ("one", "two"), ("", "one")]
    df = spark.createDataFrame(rows, "x string, y string")
    df = with_sketch(with_sketch(df, "x", "a"), "y", "b")
    got = df.select("a", "b", likeness(F.col("a"), F.col("b")).alias("j"), containment(F.col("b"), F.col("a")).alias("c")).collect()
    assert abs(got[0].j - 0.5) < 0.08 and got[0].c == 1.0 and abs(len(got[0].a) - 5996 / 8) < 100
    assert [r.j for r in got[1:]] == [1.0, 1.0, 1.0, 0.0, 0.0]
    assert set(got[0].b) <= set(got[0].a) and got[0].a == sorted(set(got[0].a))


def test_licences_in_lines_and_wrapped_paragraphs(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this\n"
        "software and associated documentation files (the \"Software\"), to deal in the Software\n"
        "without restriction, including without limitation the rights to use, copy, modify, merge,\n"
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons\n"
        "to whom the Software is furnished to do so, subject to the following conditions:"
    )
    rows = [
        (1, "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore."),
        (2, f"Copyright (c) someone\n\n{grant}\n\nThe end"),
        (3, "The fox was released under the old bridge by the river."),
        (4, None),
        (5, ""),
        (6, "licensed under cc by-nc 4.0"),
        (7, "the " * 50_000),
    ]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.licence for i, r in found.items()} == {
        1: "Apache-2.0", 2: "MIT", 3: None, 4: None, 5: None, 6: "CC-BY-NC-4.0", 7: None,
    }
    assert found[1].dice == 1.0 and found[2].dice > 0.95 and found[3].matches == []


def test_licences_inside_longer_lines_and_between_relatives(spark):
    header = (
        "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    clause = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    )
    expected = {
        "This file is released under the MIT License.": "MIT",
        "Copyright 2021 Jane Doe. Licensed under the Apache License, Version 2.0. All rights reserved.": "Apache-2.0",
        header.format("library", "Lesser "): "LGPL-3.0",
        header.format("program", "Affero "): "AGPL-3.0",
        header.format("program", ""): "GPL-3.0",
        "# SPDX-License-Identifier: MIT": "MIT",
        "/* SPDX-License-Identifier: Unknown-1.0 */": None,
        f"{bsd} 1. One. 2. Two.": "BSD-2-Clause",
        f"{bsd} 1. One. 2. Two. {clause}": "BSD-3-Clause",
        "prose " * 3000 + "\n# " + header.format("program", "").replace(" General", "\n# General") + " prose" * 3000: "GPL-3.0",
        "The licence was released under the old bridge; a public license, free of charge.": None,
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: r.licence for r in scan_licences(rows).collect()}
    assert found == dict(enumerate(expected.values()))


def test_kneser_ney_sums_to_one():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(1, 6, (400, 5)) @ (1 << (12 * np.arange(5))))
    model = KneserNey(keys, rng.integers(1, 5, len(keys)))
    context = int(keys[10]) >> 12 << 12
    assert math.isclose(model.probability(context + np.arange(4096)).sum(), 1, rel_tol=1e-6)


def test_languages_on_held_out_rows(docs):
    fitted = fit_languages(docs, learn=F.col("doc_id") % 4 != 2)
    found = identify_languages(docs, fitted)
    assert found.columns == [c for c in docs.columns if c != "score"] + ["lang_pred", "score", "bits_per_char", "accepted"]
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].lang_pred for i in range(2, 240, 4)] == [rows[i].lang for i in range(2, 240, 4)]
    assert all(rows[i].accepted for i in range(2, 240, 4))
    assert [rows[300 + k].lang_pred for k in (0, 1, 2, 4)] == ["und"] * 4 and not rows[300].accepted
    assert rows[305].lang_pred == "en" and all(0 <= r.score <= 1 for r in rows.values())
    alone = identify_languages(docs.where("doc_id = 305"), fitted).first()
    assert alone.bits_per_char == pytest.approx(rows[305].bits_per_char, rel=1e-6)


def test_unknown_language_is_rejected_despite_junk_among_the_learned_texts(spark, docs):
    # The junk is made up for this test: random Greek letters labelled as English and German.
    rng = np.random.default_rng(5)
    junk = [(900 + k, "".join(rng.choice(list("αβγδεζηθικλμνξοπρστυφχψω"), 600)), lang) for k, lang in enumerate(("en", "de"))]
    clean = docs.where("doc_id < 240").select("doc_id", "text", "lang")
    fitted = fit_languages(clean.union(spark.createDataFrame(junk, clean.schema)), learn=F.lit(True), max_sequences=2_000)
    finnish = "hyvää huomenta kaikille jotka asuvat tässä kylässä ja kävelevät joka päivä järven ympäri " * 4
    assert not identify_languages(spark.createDataFrame([(1, finnish)], "doc_id long, text string"), fitted).first().accepted
    assert identify_languages(clean, fitted).where("not accepted").count() == 0


def test_quality_on_held_out_rows(docs, nothing):
    bad = docs.where("doc_id < 240").withColumn("text", F.regexp_replace("text", " ", " ### ")).withColumn("doc_id", F.col("doc_id") + 999)
    both = docs.where("doc_id < 240").unionByName(bad)
    labels = both.select("doc_id", (F.col("doc_id") < 900).cast("int").alias("quality")).union(docs.select(F.lit(5), F.lit(None).cast("int")).limit(1))
    model = fit_quality(both, labels, learn=F.col("doc_id") % 3 != 1)
    rows = {r.doc_id: r.score for r in score_quality(both.unionByName(docs.where("doc_id >= 300")), model).collect()}
    assert np.mean([(rows[i] >= 0.5) == (i < 900) for i in rows if i % 3 == 1 and (i < 240 or i >= 900)]) > 0.97
    assert all(0 <= s <= 1 for s in rows.values()) and rows[300] == rows[301]
    unlabelled = score_quality(docs, fit_quality(nothing, labels, learn=F.lit(True)))
    assert {r.score for r in unlabelled.select("score").distinct().collect()} == {0.5}


def test_small_language_beside_large_ones(docs, spark, nothing):
    """A language of five texts keeps its sequences, however few the others are cut to."""
    french = "le petit chat noir dort près de la fenêtre pendant que sept oiseaux chantent dans le jardin du voisin".split()
    rng = np.random.default_rng(8)
    own = [(2000 + k, " ".join(rng.choice(french, 40)), "fr") for k in range(40)]
    known = docs.where("doc_id < 240").select("doc_id", "text", "lang")
    fitted = fit_languages(known.union(spark.createDataFrame(own, known.schema)), F.col("doc_id") < 2005, max_sequences=300)
    found = identify_languages(spark.createDataFrame(own[5:], known.schema), fitted)
    assert found.where("lang_pred = 'fr'").count() == 35
    unknown = identify_languages(docs, fit_languages(nothing, F.lit(True)))
    assert {(r.lang_pred, r.score, r.accepted) for r in unknown.collect()} == {("und", 0.0, False)}
