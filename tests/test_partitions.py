"""Splitting a topic's partitions against a plain version, and what its readers receive after it."""

from __future__ import annotations

import zlib
from collections import defaultdict

from rillet.plans.partitions import add_partitions
from rillet.sources.topics import read_topic


def received(records, positions):
    """What each reader gets: (reader, seq) from its stored position or by its reset policy."""
    by_partition = defaultdict(list)
    for partition, offset, seq in records:
        by_partition[partition].append((offset, seq))
    found = set()
    for group, partition, committed, policy in positions:
        rows = by_partition[partition]
        if rows:
            first, end = min(rows)[0], max(rows)[0] + 1
            start = committed if committed is not None and first <= committed <= end else first if policy == "earliest" else end
            found |= {(group, seq) for offset, seq in rows if offset >= start}
    return found


def test_split_topic_and_positions(spark, data_root, scratch):
    for name in ("sf0.001", "odd"):
        folder, store = f"{data_root}/{name}", f"{scratch}/{name}"
        got = add_partitions(spark, folder, store=store).collect()
        old = {r.seq: r for r in read_topic(spark, folder, "txn_log").collect()}
        expected, sizes = {}, defaultdict(int)
        for r in sorted(old.values(), key=lambda r: (r.partition, r.offset, r.seq)):
            partition = r.partition + (12 if r.key is not None and zlib.crc32(r.key.encode()) % 24 >= 12 else 0)
            expected[r.seq] = (partition, sizes[partition], r.ts, r.key, r.value, r.message_id)
            sizes[partition] += 1
        assert len(got) == len(expected)
        assert {r.seq: (r.partition, r.offset, r.ts, r.key, r.value, r.message_id) for r in got} == expected

        positions = set(read_topic(spark, folder, "reader_positions").collect())
        moved = spark.read.parquet(store).collect()
        mine = [p for p in positions if p.topic == "txn_log"]
        assert len({(p.group_id, p.partition) for p in moved if p.topic == "txn_log"}) == 2 * len({(p.group_id, p.partition) for p in mine})
        before = received([(r.partition, r.offset, r.seq) for r in old.values()],
                          [(p.group_id, p.partition, p.committed_offset, p.reset_policy) for p in mine])
        after = received([(r.partition, r.offset, r.seq) for r in got],
                         [(p.group_id, p.partition, p.committed_offset, p.reset_policy) for p in moved if p.topic == "txn_log"])
        assert before and before == after
