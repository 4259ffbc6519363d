"""Stem automata against edit distances, short license tags, and columns with clashing names."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import language, toxicity
from rillet.llm.licenses import license_notices


def starts_with(word: str, stem: str) -> int:
    """2 if the word starts with the stem, 1 if it does but for one edit, else 0."""
    row = list(range(len(stem) + 1))
    best = row[-1]
    for i, letter in enumerate(word, 1):
        row, last = [i], row
        for j, other in enumerate(stem, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (letter != other)))
        best = min(best, row[-1])
    return 2 if word.startswith(stem) else 1 if best <= 1 else 0


@pytest.mark.parametrize("letters,edits", [("abcd", True), ("".join(map(chr, range(0xAC00, 0xAC00 + 3000))), True),
                                           ("".join(map(chr, range(0x4E00, 0x4E00 + 3000))), False)],
                         ids=["latin", "korean", "chinese"])
def test_automaton_equals_edit_distance_and_stays_small(letters, edits):
    rng = random.Random(3)
    stems = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(20 if len(letters) < 9 else 500)]
    automaton = toxicity.StemAutomaton(stems)
    assert sum(v.nbytes for v in vars(automaton).values() if isinstance(v, np.ndarray)) < 50 << 20
    words = []
    for _ in range(300):
        word = list(rng.choice(stems) + "".join(rng.choices(letters, k=rng.randint(0, 2))))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(letters) * rng.randint(0, 1)
        words.append("".join(word))
    ends = np.cumsum([len(w) for w in words])
    got = automaton.match(toxicity._characters("".join(words)), np.append(0, ends[:-1]), ends).tolist()
    want = [max(starts_with(w, s) for s in stems) for w in words]
    assert got == (want if edits else [2 * (n == 2) for n in want])


def test_short_license_tags(spark):
    texts = {"SPDX-License-Identifier: MIT": ["MIT"], "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
             "Licensed under MIT": ["MIT"], "He went to MIT under a license": [], "": []}
    docs = spark.createDataFrame(list(texts.items()), "text string, want array<string>")
    for row in docs.select("text", "want", license_notices(F.col("text"))["license"].alias("got")).collect():
        assert row.got == row.want, row.text


def test_classifiers_ignore_clashing_columns_and_learn_rare_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCS", 40)
    rows = [(i, "the cat and the dog went home" if i % 50 else "der Hund und die Katze gehen heim", "de" if i % 50 == 0 else "en")
            for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'x' AS _id", "'x' AS label", "'x' AS place", "'x' AS sketch")
    assert language.train(docs).languages == ["de", "en"]
    labels = docs.selectExpr("doc_id", "int(lang = 'de') AS toxic", "'x' AS _id")
    model = toxicity.train(docs, labels, most_stems=None)
    assert model.left_out == 0
    assert docs.select("_id", model.score(F.col("text")).alias("score")).count() == 1000
