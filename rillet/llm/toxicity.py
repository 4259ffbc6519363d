"""Score documents for toxic language.

A lexicon of toxic word stems is learned from labelled documents. The stems form a trie;
the Levenshtein automata of all stems, intersected with it, become one deterministic
automaton that reads each word once and tells whether it starts with a stem, exactly or
with one edit. Short words count only as a whole. Scripts without spaces between words, such as
Chinese, are read from every letter on, and without edits, since one letter there is much of a word. Hits are then scored in a window of words around them: several hits close
together count more, and hits between quotation marks are counted apart, since quoting an
insult is not the same as using it.
"""

from __future__ import annotations

import math
import unicodedata
from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.labels import held_out
from rillet.llm.text import as_bytes, hash_windows, hash_words, read_table

#: Labelled documents used for training, chosen by a hash of their id.
TRAINING_DOCS = 8_000

#: Stems kept in the lexicon unless told otherwise, their lengths, and from which length one edit is allowed.
LEXICON_STEMS, STEM_LETTERS, FUZZY_LETTERS = 500, range(4, 10), 5

#: Letters of stems in scripts without spaces between words, whose words are shorter.
UNSPACED_LETTERS = range(2, 10)

#: Up to this length words are learned and found as a whole; in the lexicon a space follows them.
WHOLE_LETTERS = STEM_LETTERS.start - 1

#: Words before and after a hit that form its context.
CONTEXT_WORDS = 10

_OTHER, _LETTER, _UNSPACED, _QUOTE = range(4)


def _character_kinds() -> np.ndarray:
    """Kind of every character; marks belong to the letters they stand on."""
    kinds = np.zeros(0x110000, np.uint8)
    kinds[:0x32400] = [_LETTER if chr(c).isalnum() or unicodedata.category(chr(c))[0] == "M" else _OTHER
                       for c in range(0x32400)]  # no letters above
    for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x312F),
                        (0x31A0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x323FF)):
        part = kinds[first:last + 1]  # Thai, Lao, Burmese, Khmer, Chinese and Japanese
        part[part == _LETTER] = _UNSPACED
    kinds[[ord(c) for c in '"«»“”„「」『』']] = _QUOTE
    return kinds


_KINDS = _character_kinds()


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _word_edges(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; without spaces one starts at every letter, up to the last."""
    edges = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0), append=np.uint8(0)))
    if not len(edges):
        return edges, edges
    starts, ends = edges[:-1], edges[1:]
    kind = kinds[starts]
    word = (kind == _LETTER) | (kind == _UNSPACED)
    starts, ends, unspaced = starts[word], ends[word], kind[word] == _UNSPACED
    if unspaced.any():
        counts = np.where(unspaced, ends - starts, 1)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, ends = np.repeat(starts, counts) + within, np.repeat(ends, counts)
    return starts, ends


def _entries(text: str) -> set[str]:
    """Everything in a text that could enter the lexicon."""
    kinds = _KINDS[_characters(text)]
    starts, ends = _word_edges(kinds)
    longest = STEM_LETTERS.stop - 1
    spaced = kinds[starts] == _LETTER
    words = {text[a:min(b, a + longest)] for a, b in zip(starts[spaced].tolist(), ends[spaced].tolist())}
    unspaced = {text[a:min(b, a + longest)] for a, b in zip(starts[~spaced].tolist(), ends[~spaced].tolist())}
    return ({w[:n] for w in words for n in STEM_LETTERS if len(w) >= n}
            | {f"{w} " for w in words if len(w) <= WHOLE_LETTERS}
            | {w[:n] for w in unspaced for n in UNSPACED_LETTERS if len(w) >= n})


def _whole_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each word of up to WHOLE_LETTERS letters."""
    codes = np.zeros(len(starts), np.uint64)
    for k in range(WHOLE_LETTERS):
        has = starts + k < ends
        codes[has] |= (data[starts[has] + k].astype(np.uint64) + np.uint64(1)) << np.uint64(21 * k)
    return codes


class StemAutomaton:
    """Deterministic automaton for words that start with a stem, give or take one edit.

    Stems followed by a space are whole words of up to WHOLE_LETTERS letters.
    """

    def __init__(self, stems: list[str]):
        whole = [_characters(s[:-1]) for s in stems if s.endswith(" ")]
        self.whole = np.array([_whole_codes(w, np.array([0]), np.array([len(w)]))[0] for w in whole], np.uint64)
        edited = {s for s in stems if len(s) >= FUZZY_LETTERS and (_KINDS[_characters(s)] == _LETTER).all()}
        children: list[dict[int, int]] = [{}]
        end: dict[int, int] = {}
        fuzzy = set()  # nodes on the way to a stem that allows an edit
        for stem in stems:
            if stem.endswith(" "):
                continue
            node = 0
            for letter in map(ord, stem):
                if stem in edited:
                    fuzzy.add(node)
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            if stem in edited:
                fuzzy.add(node)
            end[node] = 1 if stem in edited else 0
        letters = sorted({c for node in children for c in node})
        self.classes = np.zeros(max(letters, default=0) + 2, np.int32)  # 0: a letter of no stem, or any above
        self.classes[letters] = np.arange(1, len(letters) + 1)

        def closed(states: set) -> frozenset:
            """With the letters that the word may have left out."""
            states = states | {(child, 1) for node, edits in states if edits == 0
                               for child in children[node].values()}
            return frozenset((node, edits) for node, edits in states if not edits or node in fuzzy)

        start = closed({(0, 0)})
        number, accepts, queue = {frozenset(): 0, start: 1}, [0], [start]
        # Where a state goes on the letters that its stems go on with, and on any other letter.
        steps, targets, others = array("q"), array("i"), array("i", [0])
        for at, states in enumerate(queue, 1):
            best = min([edits for node, edits in states if node in end and edits <= end[node]], default=2)
            accepts.append(2 - best)  # 2: exact, 1: one edit
            edit = {(to, 1) for node, edits in states if edits == 0 for to in [node, *children[node].values()] if to in fuzzy}
            after_letter: dict[int, set] = {-1: set()}
            for node, edits in states:
                for letter, child in children[node].items():
                    after_letter.setdefault(letter, set()).add((child, edits))
            for letter in sorted(after_letter):
                after = closed(after_letter[letter] | edit)
                if after not in number:
                    number[after] = len(number)
                    queue.append(after)
                if letter < 0:
                    others.append(number[after])
                else:
                    steps.append(at * len(self.classes) + int(self.classes[letter]))
                    targets.append(number[after])
        order = np.argsort(np.array(steps))
        self.steps = np.append(np.array(steps)[order], np.iinfo(np.int64).max)
        self.targets, self.others = np.append(np.array(targets)[order], 0), np.array(others)
        self.accepts = np.array(accepts, np.int8)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word: 2 if it starts with a stem or is a whole entry, 1 if it starts with a
        stem but for one edit, else 0."""
        best, live = np.zeros(len(starts), np.int8), np.arange(len(starts))
        state, at = np.ones(len(starts), np.int32), starts.copy()
        classes = self.classes[np.minimum(data, len(self.classes) - 1)]
        while len(live):
            step = state * np.int64(len(self.classes)) + classes[at]
            found = np.searchsorted(self.steps, step)
            state = np.where(self.steps[found] == step, self.targets[found], self.others[state])
            best[live] = np.maximum(best[live], self.accepts[state])
            at = at + 1
            going = (state > 0) & (at < ends[live]) & (best[live] < 2)
            live, state, at = live[going], state[going], at[going]
        if len(self.whole):
            short = np.flatnonzero(ends - starts <= WHOLE_LETTERS)
            best[short[np.isin(_whole_codes(data, starts[short], ends[short]), self.whole)]] = 2
        return best


def _features(texts: pa.Array, automaton: StemAutomaton) -> np.ndarray:
    """Per text: exact hits, hits with an edit, quoted hits (logarithms of counts), the most
    hits in one context window, and hits per hundred words."""
    out = np.zeros((len(texts), 5))
    for row, text in enumerate(texts):
        data = _characters((text.as_py() or "").lower())
        kinds = _KINDS[data]
        starts, ends = _word_edges(kinds)
        kind = automaton.match(data, starts, ends)
        hits = np.flatnonzero(kind)
        if not len(hits):
            continue
        marks = np.searchsorted(starts, np.flatnonzero(kinds == _QUOTE), "right")  # words before each quotation mark
        before = np.searchsorted(marks, hits, "right")
        last = np.append(marks, 0)[before - 1]
        following = np.append(marks, len(starts) + CONTEXT_WORDS + 1)[before]
        quoted = ((before % 2 == 1) & (hits - last < CONTEXT_WORDS) & (following - hits <= CONTEXT_WORDS))
        near = np.searchsorted(hits, hits + 2 * CONTEXT_WORDS, "right") - np.arange(len(hits))
        kind = kind[hits]
        out[row] = (math.log1p(np.sum((kind == 2) & ~quoted)), math.log1p(np.sum((kind == 1) & ~quoted)),
                    math.log1p(np.sum(quoted)), math.log1p(near.max()), math.log1p(100 * len(hits) / len(starts)))
    return out


@F.arrow_udf(T.LongType())
def _sketch(texts: pa.Array) -> pa.Array:
    """Smallest hash of five words in a row, which copies with small changes mostly share."""
    out = []
    for text in as_bytes(texts):
        words, _ = hash_words([text])
        out.append(int(hash_windows(words, min(5, len(words))).min() >> np.uint64(1)) if len(words) else 0)
    return pa.array(out, pa.int64())


def learn_stems(labelled: DataFrame, most: int | None = LEXICON_STEMS) -> tuple[list[str], int]:
    """Stems and short words in far more toxic than clean documents (``text``, ``label``).

    A stem counts once per document. Kept are stems whose log-likelihood ratio rules out
    chance among all stems; of nested stems with the same documents the longest stays. The
    ``most`` telling ones are returned, or all if it is None, and how many were left out.
    """
    def count(batches):
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            docs = [0, 0]
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                seen[label].update(_entries((text or "").lower()))
                docs[label] += 1
            stems = [s for s in {*seen[0], *seen[1]} if not s.strip().isdigit()]
            yield pa.RecordBatch.from_pydict({
                "stem": pa.array([*stems, ""]),
                "clean": pa.array([seen[0][s] for s in stems] + docs[:1], pa.int64()),
                "toxic": pa.array([seen[1][s] for s in stems] + docs[1:], pa.int64())})

    counts = (labelled.select("text", "label").mapInArrow(count, "stem string, clean long, toxic long")
              .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    total = counts.where("stem = ''").first()
    if not total or not total.toxic or not total.clean:
        return [], 0
    share = total.toxic / (total.clean + total.toxic)
    ratio = F.expr(f"toxic * ln(toxic / (clean + toxic) / {share!r}D)"
                   f" + CASE WHEN clean > 0 THEN clean * ln(clean / (clean + toxic) / {1 - share!r}D) ELSE 0 END")
    found = (counts.where(f"stem <> '' AND toxic > 3 * {share!r}D * (clean + toxic)").withColumn("ratio", ratio)
             .where("ratio > 18").orderBy(F.desc("ratio"), "stem").collect())  # from a bounded sample
    toxic = {r.stem: r.toxic for r in found}
    kept: list[str] = []
    for row in found:
        stem = row.stem
        longer = [s for s in toxic if len(s) == len(stem) + 1 and s.startswith(stem) and toxic[s] >= 0.95 * row.toxic]
        if not longer and not any(stem.startswith(k) for k in kept):
            kept = [k for k in kept if not k.startswith(stem)] + [stem]
    return kept[:most], len(kept) - len(kept[:most])


@dataclass
class ToxicityModel:
    stems: list[str]
    weights: np.ndarray
    left_out: int = 0  # stems beyond the most that were asked for

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null and blank texts get the lowest score."""
        automaton, weights = StemAutomaton(self.stems), self.weights

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(_logistic(_features(texts, automaton), weights))
        return scores.asNondeterministic()(text)  # evaluated once, also below a filter


def _logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most_stems: int | None = LEXICON_STEMS) -> ToxicityModel:
    """Learn the lexicon and the weights from at most TRAINING_DOCS labelled documents.

    Held-out documents and null labels are left out. Without any usable label every text
    scores one half less a little, so nothing is rejected. Copies count once.
    """
    chosen = (labels.where(~held_out(id_col) & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_DOCS))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    sample = (texts.join(F.broadcast(chosen), "_id")  # at most TRAINING_DOCS short rows
              .select("text", "label", _sketch("text").alias("sketch"))
              .dropDuplicates(["sketch", "label"])  # else the words of one much-copied text look toxic
              .checkpoint())
    stems, left_out = learn_stems(sample, most_stems)
    automaton = StemAutomaton(stems)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(_features(texts, automaton).tolist(), pa.list_(pa.float64()))

    rows = sample.select(features("text").alias("x"), "label").collect()
    if not rows:
        return ToxicityModel([], np.array([-0.01] + [0.0] * 5))
    x = np.column_stack([np.ones(len(rows)), np.array([r.x for r in rows])])
    y, weights, ridge = np.array([r.label for r in rows], float), np.zeros(6), np.diag([1e-3] + [0.1] * 5)
    for _ in range(30):  # Newton's method
        p = _logistic(x[:, 1:], weights)
        slope = x.T @ (p - y) + ridge @ weights
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return ToxicityModel(stems, weights, left_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
