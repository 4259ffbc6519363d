"""Find license notices in documents.

Texts are read in overlapping windows of about a template's length. Windows are compared
with the license templates by MinHash bands, and every template retrieved is verified by
the exact share of its five-word shingles that the window contains. Words with digits, such
as versions, must match. Templates of fewer than five words, such as short license tags, are
found as a whole. Where notices of several licenses overlap, the one that shares most
with the text counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.notices import TEMPLATES
from rillet.llm.text import ALPHANUMERIC, as_bytes, hash_windows, hash_words, read_table

SHINGLE_WORDS, LEAST_SHARE = 5, 0.8

#: A window as long as a template that it contains to 80 % shares at least two thirds of their
#: shingles. Bands of 2 rows then agree with probability 0.44, and one of 24 does in all but
#: one of a million cases.
BANDS, BAND_ROWS = 24, 2

_SEEDS = np.random.default_rng(5).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def _bands(shingles: np.ndarray) -> list[tuple[int, bytes]]:
    """MinHash values of a set of shingle hashes, in bands."""
    h = shingles[:, None] * _SEEDS
    least = (h ^ (h >> np.uint64(31))).min(axis=0).reshape(BANDS, BAND_ROWS)
    return [(k, band.tobytes()) for k, band in enumerate(least)]


class TemplateIndex:
    """Templates by the bands of their MinHash signatures."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names, self.shingles, self.versions = [], [], []
        self.sizes: dict[int, set[int]] = {}  # of the templates with a shingle
        self.bands: dict[tuple[int, bytes], list[int]] = {}
        self.short: dict[int, dict[int, str]] = {}  # by number of words: licenses by the hash of all words
        for name, notices in templates.items():
            for notice in notices:
                plain = notice.encode().translate(ALPHANUMERIC)
                words, _ = hash_words([plain])
                if not len(words):
                    raise ValueError(f"a template needs a word: {notice!r}")
                in_order = hash_windows(words, min(SHINGLE_WORDS, len(words)))
                if len(words) < SHINGLE_WORDS:
                    self.short.setdefault(len(words), {})[int(in_order[0])] = name
                    continue
                shingles = np.unique(in_order)
                for band in _bands(shingles):
                    self.bands.setdefault(band, []).append(len(self.names))
                self.names.append(name)
                self.shingles.append(shingles)
                self.versions.append([in_order[max(0, k - SHINGLE_WORDS + 1):k + 1]
                                      for k, word in enumerate(plain.split()) if any(48 <= c < 58 for c in word)])
                for shingle in shingles.tolist():
                    self.sizes.setdefault(shingle, set()).add(len(in_order))
        self.known = np.unique(np.concatenate(self.shingles)) if self.shingles else np.zeros(0, np.uint64)

    def find(self, words: np.ndarray) -> dict[str, tuple[float, int, int]]:
        """Best match by license in the hashed words of a text: share, first and last word.

        A window without any shingle of a template contains none, so windows are laid only
        around known shingles, one beginning at each.
        """
        found: dict[str, tuple[float, int, int]] = {}  # places are negative: the earliest is the largest
        matches = set()
        for size, names in self.short.items():
            runs = hash_windows(words, size)
            for start in np.flatnonzero(np.isin(runs, np.array(list(names), np.uint64))).tolist():
                matches.add((0, 1.0, -start, -start - size, names[int(runs[start])]))
        shingles = hash_windows(words, SHINGLE_WORDS)
        for start in np.flatnonzero(np.isin(shingles, self.known)).tolist():
            for size in self.sizes[int(shingles[start])]:
                for first in {start, max(0, start - size // 5)}:  # the notice's first words may differ
                    window = np.unique(shingles[first:first + size])
                    for template in {t for band in _bands(window) for t in self.bands.get(band, [])}:
                        own = self.shingles[template]
                        n = len(np.intersect1d(own, window, assume_unique=True))
                        if n < LEAST_SHARE * len(own) or not all(np.isin(v, window).any()
                                                                 for v in self.versions[template]):
                            continue
                        shared = first + np.flatnonzero(np.isin(shingles[first:first + size], own))
                        matches.add((n, n / len(own), -int(shared[0]), -int(shared[-1]) - SHINGLE_WORDS,
                                     self.names[template]))
        owners = np.full(len(words) if matches else 0, None, object)  # license by word
        for _, share, first, last, name in sorted(matches, reverse=True):
            if all(owner in (None, name) for owner in owners[-first:-last]):
                owners[-first:-last] = name
                found[name] = max(found.get(name, (0.0, 0, 0)), (share, first, last))
        return {name: (share, -first, -last) for name, (share, first, last) in found.items()}


def license_notices(text: Column, templates: dict[str, list[str]] | None = None) -> Column:
    """Array of the licenses found in each text: name, share of the notice, and word span.

    Words are runs of letters and digits without regard to ASCII case. Each license is
    reported once, at its best and then earliest place. Null and blank texts have none.
    """
    index = TemplateIndex(TEMPLATES if templates is None else templates)
    kind = pa.list_(pa.struct([("license", pa.string()), ("share", pa.float64()), ("first_word", pa.int64()),
                               ("last_word", pa.int64())]))

    @F.arrow_udf("array<struct<license: string, share: double, first_word: bigint, last_word: bigint>>")
    def notices(texts: pa.Array) -> pa.Array:
        words, first = hash_words(t.translate(ALPHANUMERIC) if t else t for t in as_bytes(texts))
        out = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            found = index.find(words[a:b])
            out.append([{"license": n, "share": s, "first_word": f, "last_word": e - 1}
                        for n, (s, f, e) in sorted(found.items())])
        return pa.array(out, kind)
    return notices(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents: one row per document and license."""
    docs = read_table(spark, data_dir, "documents")
    return (docs.select("doc_id", F.explode(license_notices(F.col("text"))).alias("notice"))
            .select("doc_id", "notice.license", "notice.share", "notice.first_word", "notice.last_word"))
