"""Alignment of the tokens that two tokenizers give the same text.

Tokens are grouped between the byte offsets at which both tokenizations end a token. Most
such offsets lie before a token that starts with a space; there a text is cut into windows,
which hold a word or a few and return again and again. A window is aligned once and then
looked up by its token ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.text import as_bytes, hash_runs, read_table

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: How a text is cut before its parts are merged to byte-level tokens: contractions, then letters,
#: digits and other characters, each with a space before them, then white space.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast encoder fails on white space longer than this; the slower one takes such texts.
LONGEST_SPACE = re.compile(r"\s{100000}")

#: Windows that a task remembers, and the most byte-level tokens of one that returns.
HELD_WINDOWS, HELD_TOKENS = 400_000, 64

#: Byte-level tokens after which a piece of documents is complete.
PIECE_TOKENS = 1_000_000


class ByteTokenizer:
    """A byte-level BPE read from a JSON file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = file.read()
        self.slow = tokenizers.Tokenizer.from_str(model)
        self.slow.encode_special_tokens = True
        # Bytes that print stand for themselves in the file; the others follow from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in json.loads(model)["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.slow.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(self.slow.get_vocab().values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, text: str) -> list[int]:
        if len(text) >= 100_000 and LONGEST_SPACE.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """A SentencePiece model, which puts a space before the text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        self.tokens = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Windows:
    """Aligned windows by number: their groups as text, and their linked pairs of ids with how often
    each is linked. A pair may return in a window."""

    def __init__(self, lengths_a: list[int], lengths_b: list[int]):
        self.lengths_a, self.lengths_b = lengths_a, lengths_b
        self.names = [str(i) for i in range(max(len(lengths_a), len(lengths_b)))]
        self.texts: list[bytes] = []
        self.groups, self.times, self.pairs, self.ends = array("q"), array("q"), array("q"), array("q", [0])

    def add(self, a: list[int], b: list[int]) -> int:
        """Align a window whose tokens of both kinds cover the same bytes; returns its number."""
        groups, names = [], self.names
        at_a = at_b = to_b = end_a = end_b = 0
        for to_a, token in enumerate(a, 1):
            end_a += self.lengths_a[token]
            while end_b < end_a:
                end_b += self.lengths_b[b[to_b]]
                to_b += 1
            if end_a == end_b:
                some_a, some_b = a[at_a:to_a], b[at_b:to_b]
                groups.append(f"{','.join([names[x] for x in some_a])}|{','.join([names[y] for y in some_b])}")
                if len(some_b) > 8:  # few ids return often in a long group
                    counted_b = Counter(some_b).items()
                    for x, n in Counter(some_a).items():
                        self.pairs.extend([x << 32 | y for y, _ in counted_b])
                        self.times.extend([n * m for _, m in counted_b])
                else:
                    self.pairs.extend([x << 32 | y for x in some_a for y in some_b])
                    self.times.extend([1] * (len(some_a) * len(some_b)))
                at_a, at_b = to_a, to_b
        self.texts.append(";".join(groups).encode())
        self.groups.append(len(groups))
        self.ends.append(len(self.pairs))
        return len(self.texts) - 1


class Aligner:
    """Aligns texts, and remembers the windows it has seen until it is cleared."""

    def __init__(self, tokenizer_a, tokenizer_b):
        self.a, self.b = tokenizer_a, tokenizer_b
        self.lengths = [np.array([len(t) for t in x.tokens], np.int64) for x in (self.a, self.b)]
        self.spaced = [np.array([t.startswith(b" ") for t in x.tokens]) for x in (self.a, self.b)]
        self.clear()

    def clear(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.windows = Windows(*(x.tolist() for x in self.lengths))

    def encode(self, data: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of both tokenizers.

        A text that is null or empty, or that a tokenizer doesn't keep byte for byte, has none.
        """
        text = (data or b"").decode(errors="replace")
        if not text or "\ufffd" in text and text.encode() != data:
            return _NONE, _NONE
        a, b = self.a.encode(" " + text), self.b.encode(text)
        # Byte-level tokens keep all that is valid UTF-8.
        if b"".join(map(self.b.tokens.__getitem__, b)) != b" " + data:
            return _NONE, _NONE
        return np.array(a, np.int32), np.array(b, np.int32)

    def cut(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Behind which token of each kind the windows of some texts end.

        The texts follow each other. An anchor is an end that both share, with a token that
        starts with a space after it; each text starts with one.
        """
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        before = ends_a[:-1][self.spaced[0][a[1:]]], ends_b[:-1][self.spaced[1][b[1:]]]
        shared = before[0][np.isin(before[0], before[1], assume_unique=True, kind="sort")]
        anchors = np.append(shared, ends_a[-1:])
        return np.searchsorted(ends_a, anchors) + 1, np.searchsorted(ends_b, anchors) + 1

    def number(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> np.ndarray:
        """The number of each window. Equal ones are found by a 64-bit hash of their ids, then each
        is looked up once by the ids themselves."""
        at_a, at_b = np.append(0, to_a[:-1]), np.append(0, to_b[:-1])
        hashes = hash_runs(a, at_a, to_a) * np.uint64(3) + hash_runs(b, at_b, to_b)
        _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        numbers, known = [], self.known
        for from_a, end_a, from_b, end_b in zip(*(x[first].tolist() for x in (at_a, to_a, at_b, to_b))):
            some_a, some_b = a[from_a:end_a], b[from_b:end_b]
            key = some_a.tobytes(), some_b.tobytes()
            window = known.get(key)
            if window is None:
                window = self.windows.add(some_a.tolist(), some_b.tolist())
                if end_a - from_a <= HELD_TOKENS:
                    known[key] = window
            numbers.append(window)
        return np.array(numbers, np.int64)[same]


_NONE = np.zeros(0, np.int32)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype(np.int32), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int32)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


_aligners: dict[str, Aligner] = {}


def aligner(folder: str) -> Aligner:
    """The aligner of the two tokenizers in a folder, kept for the life of a worker."""
    if folder not in _aligners:
        _aligners[folder] = Aligner(ByteTokenizer(os.path.join(folder, BYTE_BPE)), PieceTokenizer(os.path.join(folder, PIECE_BPE)))
    return _aligners[folder]


class _Piece:
    """Some documents as numbers of windows."""

    def __init__(self, tokens: Aligner):
        self.aligner, self.docs, self.tokens, self.held = tokens, [], [], 0

    def add(self, doc: object, data: bytes | None) -> None:
        self.docs.append(doc)
        self.tokens.append(self.aligner.encode(data))
        self.held += len(self.tokens[-1][0])

    def batch(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        """One row: the documents, their windows, and the pairs of ids linked in each window.
        ``pairs`` and ``counts`` say in how many of these documents a pair is linked."""
        held, (a, b) = self.aligner.windows, (np.concatenate(t) for t in zip(*self.tokens))
        n_a, n_b = ([len(t[k]) for t in self.tokens] for k in (0, 1))
        to_a, to_b = self.aligner.cut(a, b) if len(a) else (_NONE, _NONE)
        numbers = self.aligner.number(a, b, to_a, to_b) if len(a) else np.zeros(0, np.int64)
        upto = np.append(0, np.searchsorted(to_a, np.cumsum(n_a), side="right"))
        texts = list(map(held.texts.__getitem__, numbers.tolist()))
        digests = [hashlib.sha256(b";".join(texts[x:y])).hexdigest() if y > x else "" for x, y in pairwise(upto.tolist())]
        used, found = np.unique(numbers, return_inverse=True)
        ends, groups = np.array(held.ends), np.array(held.groups)[used]
        starts, sizes = ends[used], ends[used + 1] - ends[used]
        at = _spread(starts, sizes)
        window_pairs, times = np.array(held.pairs)[at], np.array(held.times)[at]
        pairs, codes = np.unique(window_pairs, return_inverse=True)
        # Each window of a document once, then each pair of these windows once.
        owners = np.repeat(np.arange(len(self.docs)), np.diff(upto))
        once = _distinct(owners << 32 | found)
        first, window = np.append(0, np.cumsum(sizes))[once & 0xFFFFFFFF], sizes[once & 0xFFFFFFFF]
        linked = _distinct(np.repeat(once >> 32, window) << 32 | codes[_spread(first, window)])
        counts = np.bincount(linked & 0xFFFFFFFF, minlength=len(pairs))
        links = np.diff(np.append(0, np.cumsum(times))[np.append(0, np.cumsum(sizes))])
        n_groups, n_links = (np.diff(np.append(0, np.cumsum(v[found]))[upto]) for v in (groups, links))
        columns = {
            "piece": pa.array([number], pa.int64()), "docs": pa.array([self.docs], pa.list_(id_type)),
            **{k: pa.array([v], pa.list_(pa.int64())) for k, v in (
                ("n_a", n_a), ("n_b", n_b), ("n_groups", n_groups), ("n_links", n_links), ("upto", upto))},
            "digests": pa.array([digests], pa.list_(pa.string())),
            **{k: pa.array([_packed(v)], pa.binary()) for k, v in (
                ("found", found), ("sizes", sizes), ("codes", codes), ("times", times))},
            "pairs": pa.array([pairs], pa.list_(pa.int64())), "counts": pa.array([counts], pa.list_(pa.int64()))}
        return pa.RecordBatch.from_pydict(columns)


def _pieces(folder: str, id_type: pa.DataType):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = aligner(folder), None
        piece = _Piece(tokens)
        for batch in batches:
            ids, parts = batch["id"].to_pylist(), batch["part"]
            for at, data in enumerate(as_bytes(batch["text"])):
                number = parts[at].as_py() if number is None else number
                piece.add(ids[at], data)
                if piece.held >= PIECE_TOKENS:
                    yield piece.batch(number, id_type)
                    piece, number = _Piece(tokens), None
                    if len(tokens.windows.texts) > HELD_WINDOWS:
                        tokens.clear()
        if piece.docs:
            yield piece.batch(number, id_type)
    return align


def _score(pieces: pa.Table, counts: pa.Table) -> pa.Table:
    """Each document's links of the highest count, and the sum of its links' counts."""
    row = {c: pieces[c][0].as_py() for c in pieces.column_names if c not in ("pairs", "counts")}
    order = np.argsort(counts["pair"].to_numpy())
    total, best = counts["total"].to_numpy()[order], counts["best"].to_numpy()[order]
    at = _unpacked(row["codes"])  # into the piece's pairs, which are sorted
    times, sizes, found = (_unpacked(row[c]) for c in ("times", "sizes", "found"))
    ends, sums = np.append(0, np.cumsum(sizes)), []
    for value in (times * best[at], times * total[at]):
        window = np.diff(np.append(0, np.cumsum(value))[ends])
        sums.append(np.diff(np.append(0, np.cumsum(window[found]))[row["upto"]]))
    return pa.table({
        "id": pieces["docs"].combine_chunks().flatten(), "n_a": row["n_a"], "n_b": row["n_b"], "n_groups": row["n_groups"],
        "n_links": row["n_links"], "n_best": pa.array(sums[0], pa.int64()), "count_sum": pa.array(sums[1], pa.int64()),
        "groups_sha256": pa.array(row["digests"], pa.string())})


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document.

    ``folder`` holds their files and defaults to TOKENIZER_DIR; every executor needs it. A
    group is the tokens of both between two shared ends, and links each token of one to each
    of the other. A pair of ids counts in how many documents it is linked. One row per
    document: its id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair
    has the highest count of its first id, ties included), ``count_sum`` (over the links) and
    ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2``. A text that is null or empty, or that
    a tokenizer changes, has zeros and an empty hash. Repeated rows and null ids are documents
    like others. Other columns are ignored.

    Documents are aligned once, and kept as numbers of windows in pieces of some thousands. A
    piece asks once for the count of each of its pairs, and no table of all pairs is broadcast.
    """
    folder, kind = folder or os.environ["TOKENIZER_DIR"], docs.schema[id_col].dataType
    arrays = "n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, upto array<long>, digests array<string>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("part"))
    id_type = pa.int64() if kind.simpleString() == "bigint" else pa.int32() if kind.simpleString() == "int" else pa.string()
    pieces = rows.mapInArrow(_pieces(folder, id_type), f"piece long, docs array<{kind.simpleString()}>, {arrays}, found binary, sizes binary, "
                             "codes binary, times binary, pairs array<long>, counts array<long>").checkpoint()
    wanted = pieces.select(F.col("piece").alias("of"), F.explode(F.arrays_zip("pairs", "counts")).alias("p")).select(
        "of", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    totals = wanted.groupBy("pair").agg(F.sum("n").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))  # at most one row per id of the other
    counts = totals.select("pair", "total", (F.col("total") == highest).cast("long").alias("best"))
    answers = wanted.drop("n").join(counts, "pair")
    return (pieces.drop("pairs", "counts").groupBy("piece").cogroup(answers.groupBy("of")).applyInArrow(
        _score, f"id {kind.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                "groups_sha256 string").withColumnRenamed("id", id_col))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token alignment of every document."""
    return align_tokens(read_table(spark, data_dir, "documents"))
