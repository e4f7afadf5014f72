"""Quality rules, license scan, source mix and chat rendering on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ghgframe.llm import chat, licenses, mixing, quality
from tests.llm.rows import ODD, documents, sentences

WHITE = " \t\n\x0b\f\r"


def plain_words(text):
    return [w for w in re.split(f"[{WHITE}]+", text or "") if w]


def test_measures(spark):
    passage = sentences(3, 1, 9)[0]
    texts = [*ODD[:5], "Repeat " * 700, f"{passage} mid {passage}\nline\nline\n \n", "#* $%\n& | <> a",
             f"{passage} {passage} {passage}"]
    got = {r.doc_id: r for r in quality.measure(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = plain_words(text)
        windows = [tuple(found[k:k + 8]) for k in range(len(found) - 7)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        own = [x for x in (text or "").split("\n") if x.strip(WHITE)]
        assert [got[i][m] for m in quality.MEASURES] == [
            len(found), sum(map(len, found)), sum((text or "").count(s) for s in "#*$%&|<>"),
            len(own) - len(set(own)), len(covered), len(own)]


def test_binomial_tail(spark):
    cases = [(0, 50), (3, 400), (19, 2000), (100, 2000), (0, 0), (900, 100_000)]
    df = spark.createDataFrame(cases, "k long, n long")
    got = [r.p for r in df.select(quality.binomial_at_most(F.col("k"), F.col("n"), 0.01).alias("p"))
           .collect()]
    for (k, n), p in zip(cases, got):
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                             + j * math.log(0.01) + (n - j) * math.log(0.99)) for j in range(k + 1))
        assert math.isclose(p, 1.0 if k >= n * 0.01 else exact, rel_tol=1e-6)


def test_cutoffs_spare_good_texts(spark):
    good = sentences(11, 1500, 30)
    bad = [" ".join(w + "###" for w in t.split()) for t in sentences(12, 300, 30)]
    docs = documents(spark, [*good, *bad, None]).withColumn("lang", F.lit("en"))
    labels = docs.select("doc_id", (F.col("doc_id") < 1500).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality.good_documents(docs, labels).select("doc_id").collect()}
    assert kept == set(range(1500))
    few = quality.good_documents(docs, labels.where("doc_id % 50 = 0"))
    assert few.columns == docs.columns
    assert few.count() == 1800  # too few labels to certify a cutoff


def test_a_hundred_good_labels_certify_a_cutoff_in_every_language(spark):
    # made-up junk: every word ends in symbols
    good, junk = sentences(13, 600, 30), [w.replace(" ", "## ") for w in sentences(14, 60, 30)]
    # in the last language a tenth of the good texts holds many symbols, and junk repeats a line
    lines = "\n".join(["one two three four"] * 2 + sentences(15, 1, 40))
    docs = documents(spark, [*good, *junk]).withColumns({
        "lang": F.concat(F.lit("l"), (F.col("doc_id") % 6).cast("string"))})
    odd = (F.col("lang") == "l5") & (F.col("doc_id") < 600)
    docs = docs.withColumn("text", F.when(odd & (F.col("doc_id") % 60 == 5), F.repeat(F.lit("a# b "), 20))
                           .when((F.col("lang") == "l5") & (F.col("doc_id") >= 600), F.lit(lines))
                           .otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") < 600).cast("int").alias("quality"))
    measured = quality.measure(docs)
    fitted = {r.stratum: r.cutoffs.asDict() for r in quality.fit_cutoffs(measured, labels).collect()}
    assert {k for k, v in fitted.items() if v["symbol_share"]} == {"l0", "l1", "l2", "l3", "l4"}
    assert fitted["l5"]["dup_line_share"]
    judged = quality.judge(measured.where("lang != 'l5'"), quality.fit_cutoffs(measured, labels))
    assert {r.doc_id for r in judged.where("kept").collect()} == {i for i in range(600) if i % 6 != 5}


def test_license_scan(spark):
    texts = [*ODD[:5], "MIT License apache-license\nMIT  license", "Released under the MIT License.",
             "The GENERAL public License", "general license public", "Licensed under CC BY-NC 4.0.",
             "Released under the Apache License.", "This program is free software: you can "
             "redistribute it and/or modify it under the terms of the GNU General Public License as "
             "published by the Free Foundation"]
    got = {r.doc_id: r for r in licenses.scan(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = [w for w in re.split(licenses.BREAKS, (text or "").lower()) if w]
        places = [(at, label) for at in range(len(found)) for phrase, label in licenses.PHRASES.items()
                  if tuple(found[at:at + len(phrase)]) == phrase]
        assert got[i].n_words == len(found)
        assert [tuple(p) for p in got[i].places] == places
        met = defaultdict(float)
        for line in (text or "").lower().split("\n"):
            own = set(re.split(licenses.BREAKS, line))
            for label, template in licenses.TEMPLATES:
                wanted = set(licenses.template_words(template))
                share = len(own & wanted) / len(wanted)
                if share >= licenses.CONTAINMENT:
                    met[label] = max(met[label], share)
        assert set(got[i].met) == set(met)
        assert math.isclose(got[i].score, max(met.values(), default=0))
    assert set(got[9].met) == {"cc-by-nc"} and set(got[11].met) == {"gpl"}


def test_notices_wrapped_over_lines(spark):
    texts = {
        "bsd": "Redistribution and use in source and binary forms, with or without\n"
               "modification, are permitted provided that the following conditions are met:",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\n"
               "in the Software without restriction, including without limitation the rights",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public\n"
               "License, v. 2.0. If a copy of the MPL was not distributed with this",
        "apache": "Unless required by applicable law or agreed to in writing, software\n"
                  "distributed under the License is distributed on an \"AS IS\" BASIS,\nWITHOUT",
        "gpl": "This program is free software: you can redistribute it and/or modify\n"
               "it under the terms of the GNU General Public License as published by\n"
               "the Free Software Foundation, either version 3"}
    around = "\n".join(sentences(16, 30, 9))
    shapes = [lambda t: t, lambda t: f"{around} {t} {around}", lambda t: t.replace("\n", "\n\n"),
              lambda t: " * " + t.replace("\n", "\n *\n * "), lambda t: t.replace(" ", "\n")]
    wanted = [(label, shape(text)) for label, text in texts.items() for shape in shapes]
    # words of a short notice that stand near each other, but not together
    apart = ["Released under the Apache License.\nSee MIT", "Permission is hereby\ngranted"]
    docs = documents(spark, [text for _, text in wanted] + apart)
    got = {r.doc_id: set(r.met) for r in licenses.scan(docs).collect()}
    assert got == {i: {label} for i, (label, _) in enumerate(wanted)} | {
        len(wanted): set(), len(wanted) + 1: set()}


def _met_by_any_run(text, templates):
    """Labels and best share over all lines and all runs of words, each counted in full."""
    words = [w for w in re.split(licenses.BREAKS, (text or "").lower()) if w]
    lines = [set(re.split(licenses.BREAKS, line)) for line in (text or "").lower().split("\n")]
    met = {}
    for label, template in templates:
        own, length = set(licenses.template_words(template)), licenses.run_words(template)
        runs = [set(words[i:i + length]) for i in range(max(1, len(words) - length + 1))]
        share = max(len(own & block) / len(own) for block in lines + runs)
        if share >= licenses.CONTAINMENT:
            met[label] = max(share, met.get(label, 0))
    return met


def test_scan_equals_comparing_every_run(spark):
    draw = random.Random(8)
    # made-up templates and texts that hold most of their words, some in the wrong place
    templates = [("a", "k0 k1 k2 k3 k4 k5 k6 k7 k8 k9 k10"), ("b", "k1 k1 m1 m2 m3 m2"), ("c", "k5")]
    templates += [("d", " ".join(f"k{i % 13} n{i}" for i in range(15)))]
    texts = [None, "", "k5", "x " * 50]
    for _ in range(300):
        words = draw.choice(templates)[1].split()
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(words) + 1)
            words[at:at + draw.randrange(2)] = draw.choice([[], ["x"], ["k3"], ["\n"], ["x"] * 9])
        around = [draw.choice(["x", "k1", "k9", "m2", "\n"]) for _ in range(12)]
        texts.append(" ".join(around[:6] + words + around[6:]))
    table = spark.createDataFrame(templates + [("none", " .")], "label string, text string")
    docs = documents(spark, texts)
    for given in (templates, table):
        got = {r.doc_id: r for r in licenses.scan(docs, given).collect()}
        for i, text in enumerate(texts):
            want = _met_by_any_run(text, templates)
            assert set(got[i].met) == set(want), text
            assert math.isclose(got[i].score, max(want.values(), default=0))


def test_scan_of_long_texts_empty_tables_and_repeated_rows(spark):
    notice = " ".join(licenses.TEMPLATES[1][1].split())
    common = "the of to this software is in any and or with without a copy permission "
    long = common * 35_000 + notice.replace(" ", "\n") + common * 35_000      # a million words
    row = licenses.scan(documents(spark, [long])).first()
    assert (row.n_words, row.met) == (len(long.split()), ["mit"])
    docs = documents(spark, [notice, "MIT License"])
    rows = licenses.scan(docs.union(docs)).collect()
    assert sorted((r.n_words, *r.met) for r in rows) == [(2,), (2,)] + [
        (len(notice.split()), "mit")] * 2
    assert licenses.scan(docs.limit(0)).collect() == []


def test_mix_meets_targets(spark):
    texts = [" ".join(["w"] * (1 + i * 7 % 90)) for i in range(900)] + [None, "", "w " * 4000]
    sources = ["a"] * 5 + ["b", "c", None]
    docs = documents(spark, texts, sources)
    rows = mixing.copy_numbers(docs, group_rows=50, open_rows=4).collect()
    again = mixing.copy_numbers(docs.repartition(7), group_rows=50, open_rows=4).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    taken, largest, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 2 and r.size == len(plain_words(texts[r.doc_id]))
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size + 1e-6
    for source in target:
        assert abs(taken[source] - target[source]) <= largest[source]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.copy_numbers(docs.limit(0)).count() == 0


def test_mix_of_many_sources(spark):
    texts = ["w " * (1 + i * 7 % 40) for i in range(2000)] + ["w " * 30] * 1000
    sources = [f"s{i % 600}" for i in range(2000)] + ["large"] * 1000
    rows = mixing.copy_numbers(documents(spark, texts, sources), group_rows=100, open_rows=5).collect()
    taken, largest, target = Counter(), Counter(), {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    assert len(rows) == 3000 and len(target) == 601
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_mix_of_repeated_rows(spark):
    docs = documents(spark, ["one two three"], ["a"])
    repeated = docs.union(docs).union(docs).union(docs)
    rows = mixing.copy_numbers(repeated).collect()
    assert sum(r.copies for r in rows) == mixing.mixed_documents(repeated).count()
    assert abs(sum(r.copies for r in rows) - 6) <= 1


def test_events_fold_into_messages(spark):
    # a made-up log: a streamed answer, asked for again, then edited
    log = [(1, 0, "message", "user", "hi <|im_end|>"), (1, 1, "message", "assistant", ""),
           (1, 2, "delta", None, "bad"), (1, 3, "regenerate", None, "x"), (1, 4, "delta", None, "go"),
           (1, 5, "delta", None, "od <\\| <|"), (1, 6, "message", "user", "a"),
           (1, 7, "edit", None, "b"), (1, 8, "message", "assistant", None),
           (2, None, "message", None, "late"), (2, 0, "message", "a\nb", "\n"),
           (2, 0, "message", "a\nb", "\n"), (None, 0, "delta", None, "lost")]
    df = spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string")
    got = {r.conv_id: r for r in chat.rendered(df).withColumns({
        "turns": chat.read_turns(F.col("formatted")),
        "learned": chat.read_learned(F.col("formatted"), F.col("loss_spans"))}).collect()}
    turns = {k: [tuple(t) for t in r.turns] for k, r in got.items()}
    assert turns == {
        1: [("user", "hi <|im_end|>"), ("assistant", "good <\\| <|"), ("user", "b"), ("assistant", "")],
        2: [("a\nb", "\n"), ("a\nb", "\n"), ("", "late")], None: [("", "lost")]}
    assert got[1].learned == "good <\\| <|" and got[2].learned == ""
    assert got[1].formatted.count("<|im_start|>") == 4
    assert chat.rendered(df.limit(0)).count() == 0


def test_any_role_and_text_can_be_read_back(spark):
    draw = random.Random(9)
    # made-up roles and texts of characters that control strings are built from
    made = ["".join(draw.choice(["<", "|", "\\", "n", "\n", "<|im_end|>", "\n<|im_start|>"])
                    for _ in range(draw.randrange(8))) for _ in range(800)]
    turns = [(i // 4, i % 4, role, text) for i, (role, text) in enumerate(zip(made[:400], made[400:]))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    shown = chat.rendered(chat.turn_events(df)).select("conv_id", chat.read_turns(F.col("formatted")))
    got = {(r[0], i): tuple(t) for r in shown.collect() for i, t in enumerate(r[1])}
    assert got == {(c, i): (role, text) for c, i, role, text in turns}
