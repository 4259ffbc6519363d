"""Words of whole texts, read from UTF-8 bytes.

All separators are ASCII, so splitting and lower-casing bytes gives the same words as
splitting characters, without decoding the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: ``bytes.translate`` table that lower-cases A-Z and leaves every other byte.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: As LOWER, and every ASCII byte that is no letter or digit becomes a space.
ALPHANUMERIC = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)

#: Bytes of text handled at once; longer texts are cut at white space.
PIECE_BYTES = 1 << 18

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_WORD = np.array([not _SPACE.match(bytes([b])) for b in range(256)])

_FACTOR, _WINDOW_FACTOR = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def as_bytes(texts: pa.Array, at_once: int = 64) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text, copied a few at a time; null stays None."""
    for at in range(0, len(texts), at_once):
        yield from texts.slice(at, at_once).cast(pa.large_binary()).to_pylist()


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """The text cut at white space into pieces of about ``size`` bytes; no word is split."""
    at = 0
    while len(text) - at > size:
        space = _SPACE.search(text, at + size)
        if not space:
            break
        yield text[at:space.start()]
        at = space.end()
    yield text[at:]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _power_tables(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd factor and of its inverse, modulo 2**64."""
    if factor not in _powers or len(_powers[factor][0]) <= n:
        size = 1 << n.bit_length()
        _powers[factor] = tuple(
            np.cumprod(np.append(np.ones(1, np.uint64), np.full(size, f, np.uint64)), dtype=np.uint64)
            for f in (factor, pow(factor, -1, 1 << 64)))
    return _powers[factor]


def _sums(values: np.ndarray, factor: int) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums, and the inverse powers that shift a difference to position 0."""
    powers, inverse = _power_tables(factor, len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return total, inverse


def hash_words(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the white-space separated words of all texts, one text after the
    other, and the position of each text's first word (with the total at the end)."""
    hashes, counts = [], []
    group: list[bytes] = []
    owners: list[int] = []

    def flush() -> None:
        if not group:
            return
        data = np.frombuffer(b" ".join(group) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False))
        starts, ends = edges[::2], edges[1::2]
        total, inverse = _sums(data.astype(np.uint64) + np.uint64(1), _FACTOR)
        hashes.append(mix((total[ends] - total[starts]) * inverse[starts]))
        firsts = np.cumsum([0] + [len(p) + 1 for p in group])
        for owner, n in zip(owners, np.diff(np.searchsorted(starts, firsts)).tolist()):
            counts[owner] += n
        group.clear()
        owners.clear()

    held = 0
    for text in texts:
        counts.append(0)
        for piece in pieces(text or b""):
            if held + len(piece) > PIECE_BYTES:
                flush()
                held = 0
            group.append(piece)
            owners.append(len(counts) - 1)
            held += len(piece) + 1
    flush()
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
            np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` consecutive word hashes, by its first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total, inverse = _sums(words, _WINDOW_FACTOR)
    return mix((total[size:] - total[:-size]) * inverse[:len(words) - size + 1])


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of whole numbers between a start and an end."""
    total, inverse = _sums(mix(values.astype(np.uint64) + np.uint64(1)), _WINDOW_FACTOR)
    return mix((total[ends] - total[starts]) * inverse[starts])
