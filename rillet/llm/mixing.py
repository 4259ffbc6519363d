"""Mix sources to target weights in blocks of words.

Each source's documents form one long sequence of words, cut into blocks of fixed length.
The mix is a sequence of slots in output shards. Each shard draws how many slots every
source gets from a multinomial distribution; a source's slots are then mapped to its blocks
through a pseudorandom permutation, and slots and blocks are joined by index. A source that
gets more slots than it has blocks starts over with a new permutation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.numbering import running_total
from rillet.llm.text import as_bytes, pieces, read_table

BLOCK_WORDS = 128
SHARD_SLOTS = 16_384

#: A source is repeated at most this often.
MOST_EPOCHS = 3


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of white-space separated words; 0 for null."""
    return pa.array([sum(len(p.split()) for p in pieces(t or b"")) for t in as_bytes(texts)], pa.int64())


_KEY = ("key_a", "key_b")


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """128 bits that tell documents apart, also those without an id or with the same one."""
    return [F.xxhash64(id_col, text_col).alias(_KEY[0]), F.xxhash64(text_col, id_col, F.lit(1)).alias(_KEY[1])]


def share_targets(sizes: list[int], weights: list[float], most: float = MOST_EPOCHS) -> list[float]:
    """Split the sum of ``sizes`` by weight, with no source above ``most`` times its size.

    What a source can't take is shared among the others by weight, again and again.
    """
    targets, full, left = [0.0] * len(sizes), set(), float(sum(sizes))
    while len(full) < len(sizes):
        open_ = [i for i in range(len(sizes)) if i not in full]
        unit = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in over or open_:
            targets[i] = float(most * sizes[i]) if over else unit * weights[i]
        if not over:
            break
        full.update(over)
        left -= sum(targets[i] for i in over)
    return targets


def _draw_slots(spark: SparkSession, quotas: list[int], seed: int) -> DataFrame:
    """(shard, source, k): source ``source`` fills its k-th slot in the shard.

    Counts per shard are multinomial. Slots beyond a source's quota are left out, and those
    short of it form the last shards, so the totals are exact.
    """
    total = sum(quotas)
    shards = -(-total // SHARD_SLOTS)
    share = np.array(quotas, float) / max(total, 1)

    def draw(batches):
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                slots = min(SHARD_SLOTS, total - shard * SHARD_SLOTS)
                drawn = np.random.default_rng([seed, shard]).multinomial(slots, share)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard] * len(share), pa.int64()),
                    "source": pa.array(range(len(share)), pa.int32()), "slots": pa.array(drawn, pa.int64())})

    counts = spark.range(shards).mapInArrow(draw, "shard long, source int, slots long")
    quota = spark.createDataFrame(list(enumerate(quotas)), "source int, quota long")
    upto = Window.partitionBy("source").orderBy("shard")
    drawn = counts.withColumn("end", F.sum("slots").over(upto))
    short = (drawn.groupBy("source").agg(F.max("end").alias("start")).join(quota, "source")
             .where("start < quota").select(F.lit(None).cast("long").alias("shard"), "source", "start", "quota"))
    full = (drawn.join(quota, "source").selectExpr("shard", "source", "end - slots AS start", "least(end, quota) AS quota")
            .where("start < quota"))
    return (full.union(short).select("shard", "source", F.explode(F.sequence("start", F.col("quota") - 1)).alias("k"),
                                     "start")
            .select(F.coalesce("shard", F.lit(shards) + F.expr(f"(k - start) div {SHARD_SLOTS}")).alias("shard"),
                    "source", "k"))


def _permuted(source: Column, k: Column, blocks: list[int], seed: int) -> Column:
    """Block for slot ``k`` of each source: k modulo the blocks, shuffled anew every epoch.

    A four-round Feistel network permutes the next even power of two; values that fall
    outside go through it again until they are inside.
    """
    sizes = np.array(blocks, np.int64)

    @F.arrow_udf("long")
    def permute(sources: pa.Array, slots: pa.Array) -> pa.Array:
        source, k = sources.to_numpy(zero_copy_only=False).astype(np.int64), slots.to_numpy(zero_copy_only=False)
        n = sizes[source]
        half = np.array([(int(max(s, 2) - 1).bit_length() + 1) // 2 for s in sizes.tolist()], np.uint64)[source]
        key = (source + k // n * len(sizes) + seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        value, todo = (k % n).astype(np.uint64), np.arange(len(k))
        while len(todo):
            bits, v = half[todo], value[todo]
            mask = (np.uint64(1) << bits) - np.uint64(1)
            left, right = v >> bits, v & mask
            for turn in range(4):
                h = (right + key[todo] + np.uint64(turn)) * np.uint64(0xD6E8FEB86659FD93)
                h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                left, right = right, left ^ (h >> np.uint64(32) & mask)
            value[todo] = left << bits | right
            todo = todo[value[todo] >= n[todo].astype(np.uint64)]
        return pa.array(value.astype(np.int64))
    return permute(source, k)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(documents, mix) for a mix as large as all documents together.

    Sources are weighted in order of their names, null last, by repeating ``weights``.
    ``documents`` has a row for each document: ``doc`` (its id), ``source``, ``size`` in
    words, ``at`` (where it starts in its source; null if it has no words), ``source_size``,
    ``target`` and a hash of id and text in ``key_a`` and ``key_b``. ``mix`` has a row for each part of a document in a slot: ``shard``,
    ``source``, ``k``, ``at``, and the words from ``first`` up to ``last`` of the document.
    The same documents give the same mix. Empty input gives two empty results.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("doc"), F.col(source_col).cast("string").alias("name"),
                        word_count(F.col(text_col)).alias("size"), *_row_key(id_col, text_col)).checkpoint()
    # One row per source is collected: as many as there are weights to set.
    sizes = {r[0]: r[1] for r in sized.groupBy("name").agg(F.sum("size")).collect()}
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    counts = [sizes[n] for n in names]
    targets = share_targets(counts, [weights[i % len(weights)] for i in range(len(names))])
    blocks = [-(-n // BLOCK_WORDS) for n in counts]
    quotas = [round(t * b / n) if n else 0 for t, b, n in zip(targets, blocks, counts)]
    sources = spark.createDataFrame(
        [(n, i, c, t) for i, (n, c, t) in enumerate(zip(names, counts, targets))],
        "source_name string, source int, source_size long, target double")
    placed = (running_total(sized, "name", ["doc", *_KEY], F.col("size"), "at")
              .join(sources, F.col("name").eqNullSafe(F.col("source_name")))
              .select("doc", "source", "size", F.when(F.col("size") > 0, F.col("at")).alias("at"),
                      "source_size", "target", *_KEY))
    parts = (placed.where("size > 0")
             .select("source", "at", "size", F.explode(F.expr(
                 f"sequence(at div {BLOCK_WORDS}, (at + size - 1) div {BLOCK_WORDS})")).alias("block"))
             .selectExpr("source", "block", "at", f"greatest(0, block * {BLOCK_WORDS} - at) AS first",
                         f"least(size, (block + 1) * {BLOCK_WORDS} - at) AS last"))
    slots = _draw_slots(spark, quotas, seed)
    slots = slots.withColumn("block", _permuted(F.col("source"), F.col("k"), blocks, seed))
    return placed, slots.join(parts, ["source", "block"]).drop("block")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    placed, mix = mix_sources(read_table(spark, data_dir, "documents"))
    taken = mix.groupBy("source", "at").agg(F.sum(F.expr("last - first")).alias("taken"))
    return (placed.join(taken, ["source", "at"], "left")
            .select(F.col("doc").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


_SPANS = "array<struct<epoch: bigint, first: bigint, last: bigint>>"


@F.arrow_udf(T.ArrayType(T.StringType()))
def _passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text of each span of words, spans that touch within an epoch joined."""
    out = []
    for text, taken in zip(as_bytes(texts), spans.to_pylist()):
        runs: list[list[int]] = []
        for s in sorted((s["epoch"], s["first"], s["last"]) for s in taken):
            if runs and runs[-1][0] == s[0] and runs[-1][2] == s[1]:
                runs[-1][2] = s[2]
            else:
                runs.append(list(s))
        data = np.frombuffer(b" " + text + b" ", np.uint8)
        word = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(word[1:] != word[:-1])  # in the text: word starts and ends by turns
        n = len(edges) // 2
        out.append([(text if (a, b) == (0, n) else text[edges[2 * a]:edges[2 * b - 1]]).decode()
                    for _, a, b in runs])
    return pa.array(out, pa.list_(pa.string()))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                length_col: str = "n_chars", **options) -> DataFrame:
    """The mix as documents: all columns of ``docs``, a row for each passage taken.

    A document that the mix takes whole n times comes n times. One of which only some
    blocks are taken comes as the passages that they cover, with their own length.
    """
    placed, mix = mix_sources(docs, id_col, text_col, source_col, **options)
    sizes = placed.where("size > 0").select("source", "at", "source_size", *_KEY)
    epoch = F.expr(f"k div ((source_size + {BLOCK_WORDS} - 1) div {BLOCK_WORDS})")
    spans = (mix.join(sizes, ["source", "at"])
             .groupBy(*_KEY, "at").agg(F.collect_list(F.struct(
                 epoch.alias("epoch"), "first", "last")).cast(_SPANS).alias("spans")))
    taken = spans.groupBy(*[F.col(k).alias(f"_{k}") for k in _KEY]).agg(
        F.collect_list("spans").alias("_placed"))
    columns = docs.columns
    one, other = [k.alias(f"_{name}") for k, name in zip(_row_key(id_col, text_col), _KEY)]
    keys = [f"_{k}" for k in _KEY]
    out = (docs.select("*", one, other).dropDuplicates(keys).join(taken, keys)
           .withColumn("_spans", F.explode("_placed"))  # more than one if the same row came several times
           .withColumn(text_col, F.explode(_passages(F.col(text_col), F.col("_spans")))))
    if length_col in columns:
        out = out.withColumn(length_col, F.char_length(text_col).cast("long"))
    return out.select(*columns)
