"""Text files that grow while they are read: a streaming source of finished lines."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Bytes of one file that a task reads; a line belongs to the range in which it begins.
RANGE_BYTES = 64 << 20

#: Bytes of lines that are handed on together.
BATCH_BYTES = 1 << 20

SCHEMA = "path string, position long, value string"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path.replace("file:/", "/", 1) if path.startswith("file:/") and path[6:7] != "/" else path)


@dataclass
class FileRange(InputPartition):
    path: str
    start: int
    end: int
    begins: bool  # whether a line begins at the start


class GrowingLines(DataSource):
    """Format ``growing_lines``: the lines of all text files in the folder ``path``.

    A line is read once its newline has been written. Its position is the number of bytes before
    it. Files may only grow. Names that start with a dot or an underscore are skipped.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingLinesReader(self.options["path"])


class GrowingLinesReader(DataSourceStreamReader):
    """An offset is the end of the last finished line of every file."""

    def __init__(self, folder: str):
        self.folder, self.ends = folder, {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, folder = file_system(self.folder)
        for info in files.get_file_info(fs.FileSelector(folder)):
            if info.type == fs.FileType.File and info.base_name[0] not in "._":
                self.ends[info.base_name] = last_line_end(files, info.path, self.ends.get(info.base_name, 0), info.size)
        return {name: end for name, end in self.ends.items() if end}

    def partitions(self, start: dict, end: dict) -> list[FileRange]:
        return [FileRange(name, at, min(at + RANGE_BYTES, upto), at == start.get(name, 0))
                for name, upto in sorted(end.items()) for at in range(start.get(name, 0), upto, RANGE_BYTES)]

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(self.folder)
        with files.open_input_file(f"{folder}/{partition.path}") as raw:
            at = partition.start if partition.begins else partition.start - 1
            raw.seek(at)
            lines = io.BufferedReader(raw, 1 << 20)
            if not partition.begins:
                at += len(lines.readline())  # the rest of a line of the range before
            positions, values, held = [], [], 0
            while at < partition.end:
                line = lines.readline()
                positions.append(at)
                values.append(line[:-1].decode(errors="replace"))
                at += len(line)
                held += len(line)
                if held >= BATCH_BYTES or at >= partition.end:
                    yield pa.RecordBatch.from_pydict({
                        "path": pa.array([partition.path] * len(values)), "position": pa.array(positions, pa.int64()),
                        "value": pa.array(values, pa.string())})
                    positions, values, held = [], [], 0


def last_line_end(files: fs.FileSystem, path: str, known: int, size: int, block: int = 1 << 20) -> int:
    """Where the last finished line of a file ends; ``known`` is such an end from before."""
    with files.open_input_file(path) as file:
        for end in range(size, known, -block):
            start = max(known, end - block)
            file.seek(start)
            found = file.read(end - start).rfind(b"\n")
            if found >= 0:
                return start + found + 1
    return known
