"""Decontamination, mixing, sharding, extraction, classifiers and license notices."""

from __future__ import annotations

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from comparison import rows
from rillet.llm import decontamination, extraction, language, licenses, mixing, sharding, toxicity
from rillet.llm.labels import held_out
from rillet.llm.text import ALPHANUMERIC, hash_words

DOCS = "doc_id long, text string, source string, shard string, found int"  # the last two clash with result names
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("pass_words", [10, 1_000_000])
def test_benchmark_windows_match_a_plain_search(spark, monkeypatch, pass_words):
    monkeypatch.setattr(decontamination, "PASS_WORDS", pass_words)  # one item a pass, or all in one
    rng = random.Random(4)
    words = ["the", "of", "é1", "X", "y2", "Zoo"]
    items = [(k, " ".join(rng.choice(words) for _ in range(n))) for k, n in enumerate([30, 13, 12, 5, 20, 13])]
    items += [(6, None), (7, "..."), (8, items[1][1])]
    docs = [(k, " ".join(rng.choice([*words, "other"]) for _ in range(80)) + f"--{items[k % 9][1]}!"
             + " ".join(rng.choice(words) for _ in range(30)), "s", "x", 1) for k in range(40)]
    docs += [(40, None, None, None, None), (41, "", "s", "x", 1), (41, "", "s", "x", 1)]
    expected = []
    for i, text, *_ in docs:
        own, hit, found = WORD.findall(lower(text)), set(), set()
        for item, phrase in items:
            w = WORD.findall(lower(phrase))
            for at in range(max(1, len(w) - 12) if w else 0):
                window = w[at:at + 13]
                for k in range(len(own) - len(window) + 1):
                    if own[k:k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item))
        expected.append((i, len(own), len(hit), sorted(found)))
    result = decontamination.find_benchmark_text(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string"))
    got = result.select("doc_id", "found.n_words", decontamination.words_hit(), "found.items").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    nothing = decontamination.find_benchmark_text(result, spark.createDataFrame([], "item_id int, text string"))
    assert {(r.found.n_words > 0, len(r.found.spans)) for r in nothing.collect()} == {(True, 0), (False, 0)}


def test_mix_meets_targets_and_keeps_texts(spark):
    rng = random.Random(5)
    data = [(k, " ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(900))) if k % 9 else None,
             ["a", "b", "b", "b", "c", None][k % 6], "x", 1) for k in range(300)]
    data += [(300, "b \n", "b", "x", 1)] * 2
    docs = spark.createDataFrame(data, DOCS)
    placed, mix = mixing.mix_sources(docs)
    targets = {r.source: (r.source_size, r.target) for r in placed.collect()}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(s for s, _ in targets.values()))
    taken = {r.source: r.n for r in mix.groupBy("source").agg(F.sum(F.expr("last - first")).alias("n")).collect()}
    assert all(abs(taken[s] - target) <= mixing.BLOCK_WORDS for s, (_, target) in targets.items())
    assert rows(mix) == rows(mixing.mix_sources(docs)[1])
    texts = mixing.mixed_texts(docs)
    assert texts.columns == docs.columns
    source = dict((i, t) for i, t, *_ in data)
    found = texts.collect()
    assert all(r.text in source[r.doc_id] for r in found)
    assert sum(len(r.text.split()) for r in found) == sum(taken.values())
    per_word = mix.groupBy("source", "at", "first").count().agg(F.max("count")).first()[0]
    assert per_word <= mixing.MOST_EPOCHS
    assert mixing.mixed_texts(docs.limit(0)).count() == 0


def test_targets_are_shared_until_no_source_is_over():
    assert mixing.share_targets([100, 1, 0], [1, 2, 3]) == [98.0, 3.0, 0.0]
    assert mixing.share_targets([0, 0], [1, 2]) == [0.0, 0.0]
    assert mixing.share_targets([60, 60, 60], [1, 2, 3]) == [30.0, 60.0, 90.0]


def test_shards_follow_weights_and_grow_into_the_new_one(spark, monkeypatch):
    monkeypatch.setattr("rillet.llm.numbering.PART_ROWS", 300)
    docs = spark.range(6000).selectExpr("id doc_id", "'t' text", "'s' source", "'old' shard", "1 found")
    docs = docs.union(docs.limit(5)).union(spark.createDataFrame([(None, None, None, None, None)] * 2, DOCS))
    dealt = sharding.shard_records(docs, [1.0, 2.0, 1.0]).withColumn(
        "grown", sharding.rendezvous_shard(F.col("doc_id"), [1.0, 2.0, 1.0, 1.0])).collect()
    assert len(dealt) == 6007
    for shard, share in ((0, 0.25), (1, 0.5), (2, 0.25)):
        slots = sorted(r.slot for r in dealt if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 6007 - share) < 0.03
    assert all(r.grown in (r["shard"], 3) for r in dealt) and 0.15 < sum(r.grown == 3 for r in dealt) / 6007 < 0.25
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("doc_id"), [1.0, 0.0])


PAGE = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li>Home<li>News</ul></nav>"
        "<div class='cookie-notice'>We use cookies</div>{}<footer>&copy; someone</footer></body></html>")


@pytest.mark.parametrize("body, text", [
    ("<article><h1>Title</h1><p>One &amp;\n two<br>three <b>bold</b></p><p> </p><div>Four"
     "<aside>Ad</aside></div><section class='comments'><p>First!</p></section></article>",
     "Title\nOne & two three bold\nFour"),
    (f"<div><p>{'long ' * 30}</p><p>short</p></div><p>end</p>", f"{('long ' * 30).strip()}\nshort\nend"),
    ("<p>tiny", "tiny"), ("", ""), ("<article>never <p>closed &lt;", "never\nclosed <"),
])
def test_page_text(body, text):
    assert extraction.main_text(PAGE.format(body)) == text


@pytest.mark.parametrize("body", [
    "<div class='content has-sidebar'><article>{}</article><div class='sidebar'>Side</div></div>",
    "<form id='page'><article>{}</article></form>",
    "<form id='page'><input name='q'><div><p>{}</p></div></form>",
    "<div class='content has-sidebar'><p>{}</p><aside>Side</aside></div>",
    "<main><div class='with-menu'><p>{}</p></div></main>",
    "<article>{}</article><div class='comments'><article>" + "A longer reply. " * 20 + "</article></div>",
])
def test_elements_around_the_article_keep_it(body):
    assert extraction.main_text(PAGE.format(body.format("An article of some words."))) == "An article of some words."


def test_adverts_in_mid_article_end_nothing():
    body = f"<p>{'long ' * 30}</p><aside><p>Buy</p><p>this</p><p>now</p></aside><p>The end.</p>"
    assert extraction.main_text(PAGE.format(body)) == f"{('long ' * 30).strip()}\nThe end."


def test_odd_pages(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<",), ("<!-- open",), ("plain text",), ("<p>" * 50_000,)], "html string")
    assert [r[0] for r in pages.select(extraction.page_text(F.col("html"))).collect()] == ["", "", "<", "", "plain text", ""]


def test_held_out_documents(spark):
    found = spark.range(200).select("id", held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in found)


def test_toxicity_on_held_out_documents(spark):
    """Invented texts; the toxic ones hold made-up insults, some misspelled."""
    rng = random.Random(6)
    data = []
    for k in range(800):
        words = ["".join(rng.choice("aeioustrnm") for _ in range(rng.randrange(2, 9))) for _ in range(60)]
        toxic = k % 4 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["glumpfish", "wrozzle", "glumpfish!", "Wrozzles"])
            words[rng.randrange(60)] = rng.choice(["glumpfish", "wrozzle"] if k % 5 else ["glumpfsh", "wrozle"])
        data.append((k, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    scored = labelled.where(held_out()).select("toxic", model.score(F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.98 * len(scored) > 50
    odd = spark.createDataFrame([(None,), ("",), ("x " * 500_000,)], "text string")
    assert all(0 <= r[0] < 0.5 for r in odd.select(model.score(F.col("text"))).collect())
    untrained = toxicity.train(labelled.limit(0).drop("toxic"), labelled.limit(0).drop("text"))
    assert all(r[0] < 0.5 for r in odd.select(untrained.score(F.col("text"))).collect())


def test_toxicity_in_other_scripts_and_of_short_words(spark):
    """Invented texts in three alphabets, one without spaces; the toxic ones hold a made-up insult."""
    rng = random.Random(8)
    scripts = [("бвгдежзиклмно", " ", "щурфыба"), ("aeioustrnm", " ", "zuk"), ("山川田中大小木水火土", "", "龘龖")]
    data = []
    for k in range(900):
        letters, space, insult = scripts[k % 3]
        words = ["".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(40)]
        toxic = k % 4 == 0
        if toxic:
            words[rng.randrange(40)] = insult
        data.append((k, space.join(words), int(toxic)))
    labelled = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    scored = labelled.where(held_out()).select("toxic", model.score(F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.98 * len(scored) > 100


def test_automaton_finds_stems_with_one_edit():
    automaton = toxicity.StemAutomaton(["scum", "wrozzle"])
    import numpy as np
    for word, kind in (("scum", 2), ("scummy", 2), ("scam", 0), ("wrozzles", 2), ("wrzzle", 1), ("wroozzle", 1),
                       ("wrazzle", 1), ("wrazle", 0), ("other", 0), ("s", 0)):
        data = np.frombuffer(word.encode(), np.uint8)
        assert automaton.match(data, np.array([0]), np.array([len(data)])).tolist() == [kind], word


def test_language_on_held_out_documents(spark):
    """Three made-up languages with their own syllables."""
    rng = random.Random(7)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["üß", "sch", "ei"], "cc": ["ción", "que", "ña"]}
    data = [(k, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(2, 80))), lang)
            for k in range(300) for lang in [sorted(syllables)[k % 3]]]
    docs = spark.createDataFrame([*data, (300, None, "aa"), (301, "12 !?", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    found = docs.where(held_out()).where("doc_id < 300").select("lang", model.identify(F.col("text")).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 0.98 * len(found) > 30
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string").select(model.identify(F.col("text")))
    assert {tuple(r[0]) for r in odd.collect()} == {(language.UNKNOWN, 0.0)}
    assert language.train(docs.limit(0)).languages == []


def test_license_notices(spark):
    texts = ["x y Licensed under the apache License, version 2.0. More", "Released under\nthe MIT License!", None, "",
             "licensed under nothing in particular, version 2.0", "MIT", "a " * 3000 + "Licensed under CC BY-NC 4.0",
             "Permission is hereby granted, free of cost, to any person obtaining a copy of this software and associated"
             " documentation files (the Software)"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [[(n.license, n.first_word) for n in r[0]] for r in docs.select(licenses.license_notices(F.col("text"))).collect()]
    assert found == [[("Apache-2.0", 2)], [("MIT", 0)], [], [], [], [], [("CC-BY-NC-4.0", 3000)], []]


@pytest.mark.parametrize("text, names", [
    ("This code is licensed under the MIT License.", ["MIT"]),
    ("either version 2 of the License, or (at your option) any later version", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 7.", []),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ["CC-BY-SA-4.0"]),
    ("modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation,"
     " either version 3 of the License, or (at your option) any later version. Parts are under the terms of the GNU"
     " Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License,"
     " or (at your option) any later version.", ["AGPL-3.0", "LGPL-2.1"]),
    ("Released under the ISC License, the BSD 2-Clause License and the Eclipse Public License, v. 2.0",
     ["BSD-2-Clause", "EPL-2.0", "ISC"]),
])
def test_common_licenses_and_versions(text, names):
    words, _ = hash_words([text.encode().translate(ALPHANUMERIC)])
    found = licenses.TemplateIndex(licenses.TEMPLATES).find(words)
    assert sorted(found) == names
