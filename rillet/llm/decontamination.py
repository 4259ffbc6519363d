"""Find passages of benchmark items in training documents.

Each batch of documents (a shard) gets an FM-index over its words: a suffix array turned
into a Burrows-Wheeler transform, with ranks from a wavelet matrix and every 16th suffix
position kept. Windows of the benchmark items are searched backwards, all at once, and
located by walking to the next kept position.

Only words that occur in some benchmark item are indexed. Any other word ends a run, since
no window can reach over it, and runs shorter than the shortest window are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text import ALPHANUMERIC, as_bytes, pieces, read_table

WINDOW_WORDS = 13

#: Benchmark words searched in one pass over the documents. Larger benchmarks take several
#: passes, so that the search table sent to every task stays below about 100 MB.
PASS_WORDS = 1_000_000

FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
_SAMPLE = 16


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, ASCII digits and non-ASCII characters."""
    return [w for piece in pieces(text or b"") for w in piece.translate(ALPHANUMERIC).split()]


class Windows:
    """Distinct word windows of benchmark items, as rows of word numbers (from 1)."""

    def __init__(self, items: list[tuple[str, bytes | None]], size: int):
        self.ids: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        self.names = [name for name, _ in items]
        for item, (_, text) in enumerate(items):
            row = [self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)]
            for at in range(max(1, len(row) - size + 1) if row else 0):
                owners.setdefault(tuple(row[at:at + size]), set()).add(item)
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.words = np.zeros((len(owners), size), np.int64)
        for k, w in enumerate(owners):
            self.words[k, :len(w)] = w
        self.owners = [sorted(x) for x in owners.values()]


class FMIndex:
    """Full-text index over a sequence of numbers from 0 (exclusive end marker) to ``top``."""

    def __init__(self, sequence: np.ndarray, top: int):
        sequence = np.append(sequence + 1, 0)
        order = self._suffixes(sequence)
        self.kept = np.where(order % _SAMPLE == 0, order, -1)
        column = sequence[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(column, minlength=top + 2))])
        self.levels = []
        for bit in reversed(range(int(top + 1).bit_length())):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    @staticmethod
    def _suffixes(sequence: np.ndarray) -> np.ndarray:
        """Suffix positions in order, by doubling the length compared."""
        n, step, rank = len(sequence), 1, np.unique(sequence, return_inverse=True)[1].astype(np.int64)
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[:n - step] = rank[step:] + 1
            key = rank * (n + 1) + ahead
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                return order
            step *= 2

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """First row of each symbol plus its rank in the transform before the row."""
        at, start = rows, np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return self.before[symbols] + at - start

    def _symbols(self, rows: np.ndarray) -> np.ndarray:
        value = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            one = ones[rows + 1] - ones[rows]
            value |= one << bit
            rows = np.where(one == 1, zeros + ones[rows], rows - ones[rows])
        return value

    def search(self, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of all queries: (query number, position)."""
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.kept))
        for back in range(1, queries.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbols = queries[live, lengths[live] - back] + 1
            low[live], high[live] = self._step(symbols, low[live]), self._step(symbols, high[live])
        counts = np.maximum(high - low, 0)
        query = np.repeat(np.arange(len(queries)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        position, steps = np.full(len(rows), -1), 0
        open_ = np.arange(len(rows))
        while len(open_):
            kept = self.kept[rows]
            position[open_[kept >= 0]] = kept[kept >= 0] + steps
            open_, rows = open_[kept < 0], rows[kept < 0]
            rows = self._step(self._symbols(rows), rows)
            steps += 1
        return query, position


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find(texts: Iterable[bytes | None], windows: Windows) -> Iterator[tuple[int, list, list]]:
    """For each text: its number of words, the spans of words hit, and the items found."""
    number, rows = windows.ids.get, []
    for text in texts:
        rows.append(np.concatenate([np.array([number(w, 0) for w in piece.translate(ALPHANUMERIC).split()], np.int32)
                                    for piece in pieces(text or b"")]))
    spans: list[list] = [[] for _ in rows]
    items: list[set] = [set() for _ in rows]
    if len(windows.lengths) and rows:
        gap = np.zeros(1, np.int32)
        flat = np.concatenate([gap, *(x for row in rows for x in (row, gap))])
        edges = np.flatnonzero(np.diff(flat != 0))  # runs of known words lie between pairs of edges
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        long = ends - starts >= windows.lengths.min()
        starts, sizes = starts[long], (ends - starts)[long] + 1
        if len(starts):
            source = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            index = FMIndex(flat[source].astype(np.int64), len(windows.ids))
            query, position = index.search(windows.words, windows.lengths)
            begins = np.cumsum([1] + [len(r) + 1 for r in rows])
            at = source[position]
            owner = np.searchsorted(begins, at, "right") - 1
            for q, doc, start in zip(query.tolist(), owner.tolist(), (at - begins[owner]).tolist()):
                spans[doc].append((start, start + int(windows.lengths[q])))
                items[doc].update(windows.names[i] for i in windows.owners[q])
    for row, hit, names in zip(rows, spans, items):
        yield len(row), _merged(hit), sorted(names)


def _search(text: Column, found: Column, windows: Windows) -> Column:
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for (n, spans, items), old in zip(find(as_bytes(texts), windows), earlier.to_pylist()):
            if old:
                spans = _merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                items = sorted({*items, *old["items"]})
            out.append({"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": items})
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])).cast(pa.struct([
                ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ("items", pa.list_(pa.string()))]))
    return search(text, found)


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes | None]]]:
    held, size = [], 0
    for name, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        held.append((name, bytes(text) if text is not None else None))
        size += len(held[-1][1] or b"") // 5 + 1
        if size >= PASS_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = WINDOW_WORDS, column: str = "found") -> DataFrame:
    """``docs`` with a struct ``column``: n_words, the merged ``spans`` of words inside any
    occurrence of a benchmark window, and the ids of the ``items`` whose windows occur.

    A window is ``window`` consecutive words of an item; an item with fewer words is one
    window. Null and blank texts have no words and no spans. Repeated documents each get
    their own result, repeated items are reported once, and all other columns stay as they
    are; one named like ``column`` is replaced.
    """
    out = docs.withColumn(column, F.lit(None).cast(FOUND))
    for k, items in enumerate(_passes(benchmark, item_id, item_text)):
        out = (out.checkpoint() if k else out).withColumn(
            column, _search(F.col(text_col), F.col(column), Windows([(n or "", t) for n, t in items], window)))
    if not benchmark.take(1):
        out = out.withColumn(column, _search(F.col(text_col), F.col(column), Windows([], window)))
    return out


def is_contaminated(found: str = "found") -> Column:
    """Whether at least a twentieth of the words, and at least one, are benchmark text."""
    hit = words_hit(found)
    return (hit > 0) & (20 * hit >= F.col(f"{found}.n_words"))


def words_hit(found: str = "found") -> Column:
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark text, from which items, and how much of it."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", words_hit().alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
