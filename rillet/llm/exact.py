"""Exact duplicates by a cuckoo-filter index over text digests.

The index holds live digests. A lookup compares short fingerprints in two buckets and
verifies each hit against the full digest stored in that bucket. Digests can be deleted,
and when an insertion finds no room the index is rebuilt at twice the size from its keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text import read_table

BUCKET_SLOTS, MOST_MOVES = 4, 200

#: Digests that a task holds in its index before it hands them on and starts anew.
HELD_DIGESTS = 200_000

ENTRIES = "digest binary, keep_id long, keep_chars long, copies long"


class CuckooIndex:
    """Digests with a value each, found through fingerprints in two candidate buckets."""

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets, self.size = buckets, 0
        self.marks = [0] * (buckets * BUCKET_SLOTS)  # 0: free
        self.entries: list[tuple[bytes, object] | None] = [None] * (buckets * BUCKET_SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2]) or 1
        first = int.from_bytes(digest[2:8]) % self.buckets
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % self.buckets)  # buckets is a power of two

    def _slot(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            at = bucket * BUCKET_SLOTS
            for slot in range(at, at + BUCKET_SLOTS):
                if self.marks[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[slot][1]

    def put(self, digest: bytes, value: object) -> None:
        """Insert the digest, or replace its value."""
        slot = self._slot(digest)
        if slot >= 0:
            self.entries[slot] = digest, value
            return
        mark, bucket, second = self._places(digest)
        entry = digest, value
        for turn in range(MOST_MOVES):
            for candidate in (bucket, second):
                at = candidate * BUCKET_SLOTS
                for slot in range(at, at + BUCKET_SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.entries[slot] = mark, entry
                        self.size += 1
                        return
            slot = second * BUCKET_SLOTS + turn % BUCKET_SLOTS  # move its entry to that one's other bucket
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = second = self._other(second, mark)
        held = [*self.items(), entry]
        self._clear(2 * self.buckets)
        for digest, value in held:
            self.put(digest, value)

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot >= 0:
            self.marks[slot], self.entries[slot] = 0, None
            self.size -= 1
        return slot >= 0

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (e for e in self.entries if e is not None)


def _entries(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
    held = list(index.items())
    for at in range(0, len(held), 10_000):
        part = held[at:at + 10_000]
        yield pa.RecordBatch.from_pydict({
            "digest": pa.array([d for d, _ in part], pa.binary()),
            "keep_id": pa.array([best[2] for _, (best, _) in part], pa.int64()),
            "keep_chars": pa.array([-best[0] for _, (best, _) in part], pa.int64()),
            "copies": pa.array([n for _, (_, n) in part], pa.int64())})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per digest: of its documents, the longest text, then the smallest id.

    An entry with no copies deletes its digest if it comes after it. The index is handed on
    between two digests once it is full, so sorted rows give each digest once, and others
    may give it again.
    """
    index, last = CuckooIndex(), None
    for batch in batches:
        for digest, doc, chars, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if index.size >= HELD_DIGESTS and digest != last:
                yield from _entries(index)
                index = CuckooIndex()
            last = digest
            if not copies:
                index.delete(digest)
                continue
            held = index.get(digest)
            best = (-chars, doc is None, doc)
            index.put(digest, (min(held[0], best), held[1] + copies) if held else (best, copies))
    yield from _entries(index)


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256))


def digest_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id``, ``keep_chars`` and ``copies``.

    Every task merges its own rows first, so a text with very many copies reaches the next
    step once per task.
    """
    entries = docs.select(text_digest(F.col(text_col)).alias("digest"), F.col(id_col).cast("long").alias("keep_id"),
                          F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("keep_chars"),
                          F.lit(1).cast("long").alias("copies"))
    return (entries.mapInArrow(_merge, ENTRIES).repartition("digest").sortWithinPartitions("digest")
            .mapInArrow(_merge, ENTRIES))


def update_index(index: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """``index`` without the ``deleted`` digests, then with the entries of ``added``.

    All have the columns of :func:`digest_index`; ``deleted`` needs only ``digest``. A text
    that is deleted and added again counts from its new copies only.
    """
    steps = index.select("digest", "keep_id", "keep_chars", "copies", F.lit(0).alias("step"))
    if deleted is not None:
        steps = steps.union(deleted.selectExpr("digest", "NULL", "0", "0", "1"))
    if added is not None:
        steps = steps.union(added.select("digest", "keep_id", "keep_chars", "copies", F.lit(2)))
    return (steps.repartition("digest").sortWithinPartitions("digest", "step")
            .select("digest", "keep_id", "keep_chars", "copies").mapInArrow(_merge, ENTRIES))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal if they are identical without white space. Of each group the longest
    original text stays, then the smallest id. Null and blank texts are equal to each other.
    Rows that share an id are kept or dropped together. A null id is kept last.
    """
    groups = digest_index(docs, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("digest"))
    return rows.join(groups, "digest").select(
        F.col("_id").alias(id_col), "digest", "keep_id", F.col("copies").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
