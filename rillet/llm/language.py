"""Identify languages with a string kernel.

Texts are compared by the n-grams of one to four bytes that they share (a blended spectrum
kernel on presence, normalised by length). A bounded training sample gives landmark texts
for the Nyström approximation, and kernel ridge regression learns one score per language
against the rest. Since the kernel is linear in the n-grams, the landmarks fold into one
weight per n-gram and language, and whole batches are scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.labels import held_out
from rillet.llm.text import LOWER, as_bytes, pieces, read_table

#: Labelled texts for training, and how many of them are landmarks.
TRAINING_DOCS, LANDMARKS = 4_000, 300

#: N-grams are hashed into 2**GRAM_BITS places.
GRAM_BITS = 14
GRAM_BYTES = 4
RIDGE = 1e-3

UNKNOWN = "und"

#: Runs of digits, punctuation and white space all read as one space.
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in LOWER)


def grams(text: bytes | None) -> np.ndarray:
    """Which n-grams occur anywhere in the text."""
    present = np.zeros(1 << GRAM_BITS, bool)
    for piece in pieces(text or b""):
        data = np.frombuffer(b" " + b" ".join(piece.translate(_PLAIN).split()) + b" ", np.uint8).astype(np.uint32)
        code = np.zeros(len(data), np.uint32)
        for n in range(1, GRAM_BYTES + 1):
            if len(data) >= n:
                code = code[:len(data) - n + 1] << np.uint32(8) | data[n - 1:]
                present[(code * np.uint32(2654435761) ^ np.uint32(n * 40503)) >> np.uint32(32 - GRAM_BITS)] = True
    return present


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram by language

    def identify(self, text: Column) -> Column:
        """Struct of ``lang`` and ``score``; texts without a letter are UNKNOWN with score 0."""
        languages, weights = self.languages, self.weights

        @F.arrow_udf("struct<lang: string, score: double>")
        def identify(texts: pa.Array) -> pa.Array:
            scores, named = np.zeros((len(texts), max(1, len(languages)))), []
            for at in range(0, len(texts), 256):
                values = list(as_bytes(texts.slice(at, 256)))
                present = np.array([grams(t) for t in values], np.float32)
                norm = np.sqrt(present.sum(axis=1, keepdims=True))
                scores[at:at + 256, :len(languages)] = present @ weights / norm
                named += [bool(languages) and t is not None and _has_letter(t) for t in values]
            best = scores.argmax(axis=1)
            return pa.StructArray.from_arrays([
                pa.array([languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), named)]),
                pa.array(np.where(named, np.clip(scores.max(axis=1), 0, 1), 0.0))], ["lang", "score"])
        return identify(text)


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for piece in pieces(text, 1 << 12) for c in piece.decode("utf-8", "replace"))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from at most TRAINING_DOCS documents with text and a language, none held out.

    Every language gets the same number of them, as far as it has so many. Landmarks are spread
    over the languages in proportion.
    Ties between languages go to the first by name. Without training documents every text
    is UNKNOWN.
    """
    labelled = (docs.where(~held_out(id_col) & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
                .select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    # At most TRAINING_DOCS languages can be learned. Of each, some twice as many ids as needed leave their tasks.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "lang").limit(TRAINING_DOCS)
    order = F.shiftrightunsigned(F.xxhash64("_id"), 11)
    drawn = (labelled.select("_id", "lang", order.alias("order")).join(F.broadcast(sizes), "lang")
             .where(F.col("order").cast("double") * F.col("size") < F.lit(2.0 ** 54 * TRAINING_DOCS)))
    of_language = Window.partitionBy("lang").orderBy("order", "_id")
    sample = (drawn.withColumn("place", F.row_number().over(of_language)).orderBy("place", "lang").limit(TRAINING_DOCS)
              .select("_id", "lang").distinct())

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(grams(t)).tobytes() for t in as_bytes(texts)], pa.binary())

    rows = (labelled.join(F.broadcast(sample), ["_id", "lang"])  # at most TRAINING_DOCS ids
            .select("_id", "lang", packed("text").alias("grams")).orderBy("_id", "grams").limit(TRAINING_DOCS).collect())
    rows = sorted(rows, key=lambda r: (r["lang"], r["_id"], r["grams"]))
    if not rows:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32))
    present = np.unpackbits(np.frombuffer(b"".join(r.grams for r in rows), np.uint8)).reshape(len(rows), -1)
    unit = present.astype(np.float32)
    unit /= np.sqrt(unit.sum(axis=1, keepdims=True))
    languages = sorted({r.lang for r in rows})
    wanted = np.array([[r.lang == lang for lang in languages] for r in rows], np.float64)
    marks = unit[np.linspace(0, len(rows) - 1, min(LANDMARKS, len(rows))).astype(int)]
    kernel, own = (unit @ marks.T).astype(np.float64), (marks @ marks.T).astype(np.float64)
    ridge = RIDGE * len(rows) * own + 1e-6 * np.eye(len(marks))
    alpha = np.linalg.solve(kernel.T @ kernel + ridge, kernel.T @ wanted)
    return LanguageModel(languages, (marks.T @ alpha).astype(np.float32))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"), train(docs).identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
