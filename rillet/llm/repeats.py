"""Remove passages that earlier documents already contain, down to the exact word.

Fixed-block anchors: every document is cut into blocks of half a window. A repeated window
always covers a whole block of the earlier document, so documents are probed with every
rolling window of a block's length. Where a probe hits, the full windows around it are
compared, and neighbouring repeated windows join to maximal repeats.

Hashes travel packed: documents are grouped in chunks, each chunk sends the sorted distinct
hashes of one range as one row, and gets back those that matter. A passage in any number of
documents costs at most one entry per chunk, and documents are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text import as_bytes, hash_windows, hash_words, pieces, read_table

WINDOW_WORDS = 50

#: Text in a chunk, and words whose hashes meet in one range.
CHUNK_BYTES, RANGE_WORDS = 4 << 20, 1 << 20

_PACKED = "range long, chunk long, hashes binary, ids binary"
_SEEN, _ANCHOR = np.uint64(2), np.uint64(1)


class _Chunk:
    """Word hashes of a chunk's documents, smallest id first."""

    def __init__(self, table: pa.Table, ranges: int):
        table = table.sort_by("id")
        self.ids = table.column("id").to_numpy()
        self.texts = [t for part in table.column("text").chunks for t in as_bytes(part)]
        self.words, self.first = hash_words(self.texts)
        self.ranges = ranges

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all windows inside one document, and their hashes."""
        inside = np.ones(max(0, len(self.words) - size + 1), bool)
        for end in np.unique(self.first[1:]).tolist():
            inside[max(0, end - size + 1):end] = False
        starts = np.flatnonzero(inside)
        return starts, hash_windows(self.words, size)[starts]

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """Number of the document that holds each word position."""
        return np.searchsorted(self.first, starts, "right") - 1

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Range in the upper half; 30 hash bits and two free bits in the lower half."""
        return ((hashes >> np.uint64(32)) % np.uint64(self.ranges) << np.uint64(32)
                | hashes & np.uint64(0xFFFFFFFC))


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``of``."""
    if not len(of):
        return np.zeros(len(values), bool)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values


def _planes(values: np.ndarray) -> bytes:
    """Bytes of the values by significance: sorted values then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _rows(rows: list[tuple]) -> pa.Table:
    cols = list(zip(*rows)) or [[], [], [], []]
    return pa.table({"range": pa.array(cols[0], pa.int64()), "chunk": pa.array(cols[1], pa.int64()),
                     "hashes": pa.array(cols[2], pa.binary()), "ids": pa.array(cols[3], pa.binary())})


def _cuts(keys: np.ndarray, chunk: int) -> Iterator[tuple[int, int, int]]:
    """(range, from, to) of the sorted keys that lie in each range."""
    found, at = np.unique(keys, return_index=True)
    yield from zip(found.tolist(), at.tolist(), [*at[1:].tolist(), len(keys)])


def _send_anchors(ranges: int, block: int):
    def send(key: tuple, table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, ranges)
        starts, hashes = chunk.windows(block)
        keys = chunk.keys(hashes)
        keys |= ((starts - chunk.first[chunk.owner(starts)]) % block == 0).astype(np.uint64)
        keys.sort()
        last = np.append(keys[1:] >> _SEEN != keys[:-1] >> _SEEN, True)[:len(keys)]  # its anchor bit is set if any is
        at = np.flatnonzero(last)
        keys = keys[at] | (np.diff(at, prepend=-1) > 1).astype(np.uint64) << _ANCHOR
        number = key[0].as_py()
        return _rows([(r, number, _planes(keys[a:b].astype(np.uint32)), None)
                      for r, a, b in _cuts(keys >> np.uint64(32), number)])
    return send


def _match_anchors(table: pa.Table) -> pa.Table:
    """Of one range: the hashes that are a block somewhere and occur more than once."""
    rows = [_values(h, np.uint32) for h in table.column("hashes").to_pylist()]
    every = np.sort(np.concatenate(rows))
    starts = np.flatnonzero(np.diff(every >> 2, prepend=every[0] >> 2) != 0)
    starts = np.concatenate([[0], starts])
    counts = np.diff(np.append(starts, len(every)))
    flags = np.bitwise_or.reduceat(every & 3, starts)
    live = (every[starts] >> 2)[(flags & 1 == 1) & ((counts > 1) | (flags & 2 == 2))]
    out = []
    for r, c, row in zip(table.column("range").to_pylist(), table.column("chunk").to_pylist(), rows):
        hit = row[_member(row >> 2, live)] & np.uint32(0xFFFFFFFC)
        if len(hit):
            out.append((r, c, _planes(hit), None))
    return _rows(out)


def _send_windows(ranges: int, block: int, size: int):
    def send(key: tuple, docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not docs.num_rows or not replies.num_rows:
            return _rows([])
        chunk, number = _Chunk(docs, ranges), key[0].as_py()
        live = np.sort(np.concatenate([
            _values(h, np.uint32).astype(np.uint64) | np.uint64(r << 32)
            for r, h in zip(replies.column("range").to_pylist(), replies.column("hashes").to_pylist())]))
        starts, hashes = chunk.windows(block)
        hits = np.zeros(len(chunk.words) + size + 1, np.int64)
        hits[starts[_member(chunk.keys(hashes), live)] + 1] = 1
        hits = np.cumsum(hits)
        starts, hashes = chunk.windows(size)
        near = hits[starts + size - block + 1] > hits[starts]
        hashes, first = np.unique(hashes[near], return_index=True)  # the first has the smallest id
        ids = chunk.ids[chunk.owner(starts[near][first])]
        group = (hashes >> np.uint64(32)) % np.uint64(ranges)
        order = np.argsort(group, kind="stable")
        hashes, ids = hashes[order], ids[order]
        return _rows([(r, number, _planes(hashes[a:b]), _planes(ids[a:b]))
                      for r, a, b in _cuts(group[order], number)])
    return send


def _match_windows(table: pa.Table) -> pa.Table:
    """Of one range: each chunk's windows that occur in a document with a smaller id than
    any that has it in the chunk."""
    hashes = [_values(h, np.uint64) for h in table.column("hashes").to_pylist()]
    ids = [_values(h, np.int64) for h in table.column("ids").to_pylist()]
    every, first = np.concatenate(hashes), np.concatenate(ids)
    order = np.lexsort((first, every))
    every, first = every[order], first[order]
    new = np.append(True, every[1:] != every[:-1])
    every, first = every[new], first[new]
    out = []
    for r, c, h, i in zip(table.column("range").to_pylist(), table.column("chunk").to_pylist(), hashes, ids):
        late = h[first[np.searchsorted(every, h)] < i]
        if len(late):
            out.append((r, c, _planes(late), None))
    return _rows(out)


def _cut(text: bytes | None, gone: np.ndarray) -> bytes:
    """The words that are not gone, joined by single spaces."""
    kept, at = [], 0
    for piece in pieces(text or b""):
        words = piece.split()
        part = gone[at:at + len(words)]
        kept += [w for w, out in zip(words, part.tolist()) if not out] if part.any() else words
        at += len(words)
    return b" ".join(kept)


def _remove(ranges: int, size: int):
    def remove(key: tuple, docs: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = _Chunk(docs, ranges)
        starts, hashes = chunk.windows(size)
        late = np.sort(np.concatenate([_values(h, np.uint64) for h in replies.column("hashes").to_pylist()]
                                      or [np.zeros(0, np.uint64)]))
        repeated = _member(hashes, late)
        ordered = np.sort(hashes)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        again = np.flatnonzero(_member(hashes, twice))
        _, first, which = np.unique(hashes[again], return_index=True, return_inverse=True)
        ids = chunk.ids[chunk.owner(starts[again])]
        repeated[again[ids > ids[first][which]]] = True
        cover = np.zeros(len(chunk.words) + 1, np.int64)
        cover[starts[repeated]] += 1
        cover[starts[repeated] + size] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        parts = [gone[a:b] for a, b in zip(chunk.first[:-1].tolist(), chunk.first[1:].tolist())]
        return pa.table({"id": pa.array(chunk.ids, pa.int64()),
                         "n_words": pa.array([len(p) for p in parts], pa.int64()),
                         "n_removed": pa.array([int(p.sum()) for p in parts], pa.int64()),
                         "kept": pa.array([_cut(t, p) for t, p in zip(chunk.texts, parts)]).cast(pa.string())})
    return remove


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and the ``kept`` text.

    A word goes if it lies in a window of ``window`` words whose word sequence also starts
    in a document with a smaller id. Windows are judged on the input. Kept words are joined
    by single spaces; null and blank texts keep an empty text. Rows that share an id are
    judged as documents of equal age, so neither removes words of the other; a null id
    counts as the smallest integer.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks, ranges = size // CHUNK_BYTES + 1, size // 6 // RANGE_WORDS + 1
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
    by_chunk, block = texts.groupBy("chunk"), window // 2
    anchors = (by_chunk.applyInArrow(_send_anchors(ranges, block), _PACKED)
               .groupBy("range").applyInArrow(_match_anchors, _PACKED))
    late = (by_chunk.cogroup(anchors.groupBy("chunk")).applyInArrow(_send_windows(ranges, block, window), _PACKED)
            .groupBy("range").applyInArrow(_match_windows, _PACKED))
    out = by_chunk.cogroup(late.groupBy("chunk")).applyInArrow(
        _remove(ranges, window), "id long, n_words long, n_removed long, kept string")
    return out.select(F.nullif("id", F.lit(-2**63)).alias(id_col), "n_words", "n_removed", "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
