"""Token alignment against a plain search for shared ends."""

from __future__ import annotations

import hashlib
from collections import Counter

from rillet.llm import alignment

# Texts made up for the test, some of them hard on tokenizers.
TEXTS = [None, "", " ", "a", "The cat sat.", "The cat sat.", "  two  spaces\n\ttabs ", "naïve café 中文字 🎉👍🏽", "▁x is changed",
         "<|endoftext|> and <s> are text", "unbrokenword" * 300, "the the the the", "x" + " " * 120_000 + "y", "don't WE'LL 1234567"]


def plain_alignment(tokens, text):
    data = b" " + (text or "").encode()
    a, b = ([], []) if not text else (tokens.a.slow.encode(" " + text, add_special_tokens=False).ids, tokens.b.encode(text))
    if any(b"".join(t.tokens[i] for i in ids) != data for t, ids in ((tokens.a, a), (tokens.b, b))):
        return [], [], []

    def ends(tokenizer, ids):
        at, found = 0, {}
        for k, i in enumerate(ids, 1):
            at += len(tokenizer.tokens[i])
            found[at] = k
        return found
    ends_a, ends_b = ends(tokens.a, a), ends(tokens.b, b)
    groups, i, j = [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        groups.append((a[i:ends_a[end]], b[j:ends_b[end]]))
        i, j = ends_a[end], ends_b[end]
    return a, b, groups


def test_alignment_equals_a_plain_one(spark, monkeypatch):
    import os
    folder = os.environ["TOKENIZER_DIR"]
    tokens = alignment.aligner(folder)
    plain = [plain_alignment(tokens, t) for t in TEXTS]
    links = [Counter((x, y) for p, q in groups for x in p for y in q) for _, _, groups in plain]
    counts = Counter(pair for found in links for pair in found)
    highest = {x: max(n for (z, _), n in counts.items() if z == x) for x, _ in counts}
    expected = []
    for doc, ((a, b, groups), found) in enumerate(zip(plain, links)):
        text = ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups)
        expected.append((doc, len(a), len(b), len(groups), sum(found.values()),
                         sum(n for p, n in found.items() if counts[p] == highest[p[0]]),
                         sum(n * counts[p] for p, n in found.items()),
                         hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS piece", "2 AS id")
    assert sorted(map(tuple, alignment.align_tokens(docs, folder=folder).collect())) == expected
    assert alignment.align_tokens(docs.limit(0), folder=folder).count() == 0
