"""Landing raw lines as files in a table's raw folder.

Source systems deliver whole files; a table of lines (file name, line number,
text and partition values) is written back into exactly those files, each in
its partition folder, keeping files already there. A file whose name ends in
``.gz`` is written gzip-compressed, so readers pick the codec from the name.

The lines are shuffled once so that all lines of a file meet in one task,
sorted by line number there, and streamed to the file batch by batch; no file
is ever held whole in memory. Each file is written under a temporary name and
renamed when complete, so a retried or speculative task replaces a file
atomically instead of leaving a partial one. Copies of a line (same file, line
number and text) are written once. A text with a line break, two texts with one
line number, or a file name that an earlier delivery has used for other content
fail the job.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from itertools import groupby

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlake.session import estimated_bytes

# The writer runs in Python workers; ship this module's code with the task so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDING_SCHEMA = "folder string, file_name string, n_lines bigint, n_bytes bigint"

# Input bytes per landing task when the task count is derived from the input.
BYTES_PER_TASK = 64 * 1024 * 1024
COMPARED_BYTES = 1 << 20


def _filesystem(location: str):
    import pyarrow.fs as pafs

    if "://" in location or location.startswith("file:"):
        fs, root = pafs.FileSystem.from_uri(location)
        return fs, root
    return pafs.LocalFileSystem(), location


def _same_content(fs, one: str, other: str, codec: str | None) -> bool:
    """Whether two files hold the same text, whatever their compression headers say."""
    with fs.open_input_stream(one, compression=codec) as a, \
            fs.open_input_stream(other, compression=codec) as b:
        while True:
            part = a.read(COMPARED_BYTES)
            if part != b.read(COMPARED_BYTES):
                return False
            if not part:
                return True


def _writer(location: str, partitions: list[str], hive: bool):
    def folder_of(values) -> str:
        parts = [f"{k}={v}" if hive else str(v) for k, v in zip(partitions, values)]
        return "/".join(parts)

    def write(batches):
        import pandas as pd

        fs, root = _filesystem(location)
        state = {"key": None, "stream": None, "tmp": None, "final": None,
                 "lines": 0, "bytes": 0, "last": None, "codec": None}
        done = []

        def close():
            if state["stream"] is None:
                return
            state["stream"].close()
            if fs.get_file_info(state["final"]).is_file:
                # A retried task finds its own output; another delivery must not replace it.
                same = _same_content(fs, state["tmp"], state["final"], state["codec"])
                fs.delete_file(state["tmp"])
                if not same:
                    raise FileExistsError(f"{state['final']} was landed before with other lines")
            else:
                fs.move(state["tmp"], state["final"])
            key = state["key"]
            done.append((folder_of(key[:-1]), key[-1], state["lines"], state["bytes"]))
            state.update(stream=None, key=None)

        def append(numbers, texts):
            """Write the next lines of the open file at once, copies of a line only once."""
            kept, last = [], state["last"]
            for line_no, line in zip(numbers, texts):
                if (line_no, line) == last:
                    continue
                if last and line_no == last[0]:
                    raise ValueError(f"{state['final']} has two texts for line {line_no}")
                if line and ("\n" in line or "\r" in line):
                    raise ValueError(f"line {line_no} of {state['final']} holds a line break and would be read as two")
                kept.append(line if line is not None else "")
                last = (line_no, line)
            if kept:
                data = ("\n".join(kept) + "\n").encode("utf-8")
                state["stream"].write(data)
                state["lines"] += len(kept)
                state["bytes"] += len(data)
                state["last"] = last

        for pdf in batches:
            numbers, texts = pdf["line_no"].tolist(), pdf["line"].tolist()
            end = 0
            for key, rows in groupby(zip(*[pdf[p] for p in partitions], pdf["file_name"])):
                start, end = end, end + sum(1 for _ in rows)
                if key != state["key"]:
                    close()
                    folder = posixpath.join(root, folder_of(key[:-1])) if partitions else root
                    fs.create_dir(folder, recursive=True)
                    name = key[-1]
                    tmp = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
                    codec = "gzip" if name.endswith(".gz") else None
                    state.update(key=key, tmp=tmp, final=posixpath.join(folder, name),
                                 stream=fs.open_output_stream(tmp, compression=codec),
                                 lines=0, bytes=0, last=None, codec=codec)
                append(numbers[start:end], texts[start:end])
        close()
        if done:
            yield pd.DataFrame(done, columns=["folder", "file_name", "n_lines", "n_bytes"])

    return write


def land_lines(lines: DataFrame, location: str, partitions=(), hive: bool = True,
               num_partitions: int | None = None) -> DataFrame:
    """Write ``lines`` into files under ``location`` and return one row per file.

    ``lines`` has ``file_name``, ``line_no``, ``line`` and the partition
    columns. The result is lazy: the files are written when it is evaluated,
    e.g. by ``land_raw``. Without ``num_partitions`` the task count follows
    the input size, so tasks stay small as the data grows; all lines of one
    file always go to one task, which streams them to storage.
    """
    partitions = list(partitions)
    keys = partitions + ["file_name"]
    if not num_partitions:
        spark = lines.sparkSession
        size = estimated_bytes(lines)
        default = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # An unknown size is reported as the largest long; keep the default then.
        by_size = -(-size // BYTES_PER_TASK) if size < (1 << 62) else default
        num_partitions = int(max(default, by_size))
    shuffled = lines.repartition(num_partitions, *keys)
    ordered = shuffled.sortWithinPartitions(*keys, "line_no", "line")
    return ordered.select(*keys, "line_no", "line").mapInPandas(
        _writer(location, partitions, hive), LANDING_SCHEMA)


def land_raw(lines: DataFrame, location: str, partitions=(), hive: bool = True) -> dict:
    """Land ``lines`` as raw files now; returns counts of files and lines written."""
    summary = land_lines(lines, location, partitions, hive).agg(
        F.count(F.lit(1)).alias("files"), F.sum("n_lines").alias("lines"),
        F.sum("n_bytes").alias("bytes")).collect()[0]
    return {"files": summary.files, "lines": summary.lines or 0, "bytes": summary.bytes or 0}
