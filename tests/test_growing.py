"""Following text files while they grow."""

from __future__ import annotations

import os

from rillet.sources import growing
from rillet.streaming.apps import follow_files_app

# Made-up lines: an empty one, a carriage return, characters of several bytes, a long line.
DATA = "one\n\ntwo\r\nümläut 中文\n".encode() + b"x" * 5000 + b"\nlast\n"


def plain_lines(data: bytes, name: str) -> list[tuple]:
    at, found = 0, []
    for line in data.split(b"\n")[:-1]:
        found.append((name, at, line.decode()))
        at += len(line) + 1
    return found


def test_ranges_of_any_size_give_every_line_once(scratch, monkeypatch):
    with open(f"{scratch}/a", "wb") as file:
        file.write(DATA + b"unfinished")
    for size in (1, 3, 7, 1000, 1 << 20):
        monkeypatch.setattr(growing, "RANGE_BYTES", size)
        reader = growing.GrowingLinesReader(scratch)
        end = reader.latestOffset()
        assert end == {"a": len(DATA)}
        for start in ({}, {"a": 4}):
            rows = [tuple(r.values()) for part in reader.partitions(start, end) for b in reader.read(part) for r in b.to_pylist()]
            assert rows == [r for r in plain_lines(DATA, "a") if r[1] >= start.get("a", 0)]


def test_lines_arrive_once_across_restarts(spark, scratch):
    text, topic = f"{scratch}/text", f"{scratch}/topic"
    os.mkdir(text)
    app = os.path.basename(scratch)
    for cut, upto in ((0, 6), (6, 17), (17, len(DATA))):  # within lines and within a character
        for name in ("a", "b"):
            with open(f"{text}/{name}", "ab") as file:
                file.write(DATA[cut:upto])
        follow_files_app(spark, text, topic, app)
        got = sorted(map(tuple, spark.read.parquet(topic).collect()))
        finished = DATA[:upto][:DATA[:upto].rfind(b"\n") + 1]
        assert got == plain_lines(finished, "a") + plain_lines(finished, "b")
