"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within a small Hamming distance are found with the generalised pigeonhole
principle: when the 64 bits are split into m parts and part i is given a threshold t_i
with sum(t_i + 1) = distance + 1, two fingerprints within the distance differ by at most
t_i bits in at least one part i. Correlated bits share a part, the thresholds come from a
dynamic program over estimated costs, and each candidate pair is verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.text import LOWER, as_bytes, pieces, read_table

BITS = 64

#: Fingerprints that may share a part's value before they are linked through common
#: neighbours instead of in pairs. Both ways find the same links.
CROWD = 64


def simhash(text: bytes | None, words_per_shingle: int) -> int:
    """Bit b is set if it is set in more than half of the shingles' XXH64 hashes.

    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    counts, n, held, joined = np.zeros(BITS, np.int64), 0, [], b""
    for piece in pieces(text or b""):
        words = held + piece.translate(LOWER).split()
        joined = b" ".join(words)
        if len(words) >= words_per_shingle:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.concatenate([[0], ends[:-words_per_shingle] + 1]).tolist()
            digest = xxhash.xxh64_intdigest
            hashes = np.array([digest(joined[a:b], 42) for a, b in
                               zip(starts, ends[words_per_shingle - 1:].tolist())], "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            for at in range(0, len(bits), 255):  # a byte holds the sum of 255 bits
                counts += bits[at:at + 255].sum(axis=0, dtype=np.uint8)
            n += len(hashes)
        held = words[max(0, len(words) - words_per_shingle + 1):]
    if not n:
        return xxhash.xxh64_intdigest(joined, 42) if joined else 0
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprint(text, words_per_shingle: int = 3):
    """Column of SimHash fingerprints (as signed 64-bit integers) of a text column."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [simhash(t, words_per_shingle) for t in as_bytes(texts)]
        return pa.array(np.array(values, np.uint64).view(np.int64))
    return fingerprints(text)


@dataclass
class Part:
    """Bits compared together, and by how many of them two fingerprints may differ there."""
    bits: list[int]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def changes(self, most: int | None = None) -> list[int]:
        """Masks that flip at most ``threshold`` bits of the part."""
        most = self.threshold if most is None else most
        return [_signed(sum(1 << b for b in flipped))
                for k in range(most + 1) for flipped in combinations(self.bits, k)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how often bits i and j are set together."""
    def together(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8)
                                 .reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_pydict({
            "i": pa.array(range(BITS + 1), pa.int32()),
            "counts": pa.array([*total.tolist(), [float(n)] * BITS], pa.list_(pa.float64()))})

    counts = (prints.select("print").mapInArrow(together, "i int, counts array<double>")
              .select("i", F.posexplode("counts").alias("j", "n"))
              .groupBy("i", "j").agg(F.sum("n").alias("n")).collect())
    table = np.zeros((BITS + 1, BITS))
    for i, j, n in counts:
        table[i, j] = n
    return int(table[BITS, 0]), table[:BITS]


def _correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Bits in parts of about equal size; each part grows by the bit most correlated with it."""
    p = together.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlation = np.abs((together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            best = max(left, key=lambda b: correlation[b, group].mean())
            left.remove(best)
            group.append(best)
        groups.append(group)
    return groups


def plan_parts(n: int, together: np.ndarray, distance: int) -> list[Part]:
    """Parts and thresholds with the least estimated cost for ``n`` fingerprints.

    The cost of threshold t in a part is the number of values to look up, plus the expected
    number of candidate pairs if bits differ independently with their measured frequencies.
    For each number of parts a dynamic program hands out the distance + 1 units of threshold.
    """
    p = together.diagonal() / max(n, 1)
    differ = 2 * p * (1 - p)
    best: tuple[float, list[Part]] = (float("inf"), [])
    for m in range(1, distance + 2):
        groups = _correlated_parts(together, n, m)
        plans = {0: (0.0, [])}  # by units handed out so far
        for bits in groups:
            chance = np.zeros(distance + 1)  # of k differing bits
            chance[0] = 1
            for b in bits:
                chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
                chance[0] *= 1 - differ[b]
            cost = [0.0] + [n * sum(comb(len(bits), k) for k in range(t + 1))
                            + n * n / 2 * chance[:t + 1].sum() for t in range(distance + 1)]
            plans = {used: min(((c + cost[used - u], [*ts, used - u - 1])
                                for u, (c, ts) in plans.items() if u <= used), key=lambda x: x[0])
                     for used in range(distance + 2)}
        total, thresholds = plans[distance + 1]
        if total < best[0]:
            best = total, [Part(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _around(prints: DataFrame, distance: int) -> DataFrame:
    """Links among crowded fingerprints through values that lie between them.

    Two fingerprints are within ``distance`` exactly if some value is within half of it
    (rounded down) of one and half of it (rounded up) of the other. All fingerprints around
    a value link to the smallest of the near ones, so a crowd gives a star and no pairs.
    """
    every = Part(list(range(BITS)), (distance + 1) // 2)
    near = F.array(*[F.lit(c) for c in every.changes(distance // 2)])
    reach = F.array(*[F.lit(c) for c in every.changes()])
    around = (prints.select("print", F.explode(reach).alias("change"))
              .select("print", F.expr("print ^ change").alias("value"),
                      F.array_contains(near, F.col("change")).alias("near"))
              if distance % 2 else
              prints.select("print", F.explode(reach).alias("change"))
              .select("print", F.expr("print ^ change").alias("value"), F.lit(True).alias("near")))
    centres = around.where("near").groupBy("value").agg(F.min("print").alias("b"), F.count("*").alias("n"))
    centres = centres if distance % 2 else centres.where("n > 1")
    return (around.join(centres, "value").where("print <> b")
            .select(F.col("print").alias("a"), "b").distinct())


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``print`` within ``distance`` bits.

    Returns every such pair, except that in crowds (more than CROWD fingerprints sharing a
    part's value) it returns links which connect the same fingerprints.
    """
    parts = plan_parts(*_bit_statistics(prints), distance)
    probes = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(k).alias("part"), F.lit(part.mask).alias("mask"), F.lit(change).alias("change"))
        for k, part in enumerate(parts) for change in part.changes()])).alias("p")).select(
        "print", "p.part", F.expr("(print & p.mask) ^ p.change").alias("value"),
        F.expr("p.change = 0").alias("own"))
    sizes = (probes.groupBy("part", "value").agg(F.count_if("own").alias("owners"), F.count("*").alias("n"))
             .where("owners > 0 and n > 1"))
    shared = probes.join(sizes, ["part", "value"]).drop("n").checkpoint()
    owners = shared.where(f"own and owners <= {CROWD}").select("part", "value", F.col("print").alias("b"))
    pairs = (shared.where(f"owners <= {CROWD}").select("part", "value", F.col("print").alias("a"))
             .join(owners, ["part", "value"])
             .where(f"a <> b and bit_count(a ^ b) <= {distance}").select("a", "b"))
    crowded = shared.where(f"owners > {CROWD}").select("print").distinct()
    return pairs.union(_around(crowded, distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed 64-bit) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest id reachable over links. Null and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows keep their own rows in the
    result; null ids count as larger than any other.
    """
    rows = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words_per_shingle).alias("print"))
    rows = rows.checkpoint()
    prints = rows.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(links(prints, distance)).select(F.col("node").alias("print"), "root")
    linked = prints.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(linked.join(lowest, "root").select("print", "component_id"), "print")
            .select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
