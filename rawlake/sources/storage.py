"""Driver-side storage metadata through Hadoop's FileSystem API.

Only folder metadata is touched here (existence, markers, file listings for a
summary); data is always read and written by Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one visible file at any depth."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return False
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return fs.exists(jpath)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, jpath = _fs_path(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, size) of every visible file under ``path``, recursively.

    Meant for small folders written by one job (offset tables, candidate
    lists); large folders are summarised with ``content_summary``.
    """
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        if not p.getName().startswith(("_", ".")):
            out.append((str(p.toString()), int(st.getLen())))
    return out


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move every visible file below ``source`` to the same place below ``target``.

    Repeating an interrupted move carries on with the files still left.
    """
    root = qualify(spark, source).rstrip("/")
    for path, _ in file_listing(spark, source):
        fs, moved = _fs_path(spark, path)
        _, place = _fs_path(spark, target.rstrip("/") + path[len(root):])
        fs.mkdirs(place.getParent())
        if not fs.rename(moved, place):
            raise OSError(f"could not move {path} to {place.toString()}")


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included), as tasks report it."""
    fs, jpath = _fs_path(spark, path)
    return str(fs.makeQualified(jpath).toString())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Qualified path, sizes and modification times of the files under ``path``."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return qualify(spark, path)
    parts = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return qualify(spark, path) + "|" + "|".join(sorted(parts))


def content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """(number of files, total bytes) under ``path``, or (0, 0) if absent."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return 0, 0
    summary = fs.getContentSummary(jpath)
    return int(summary.getFileCount()), int(summary.getLength())


def subfolders(spark: SparkSession, path: str, depth: int) -> list[list[str]]:
    """Visible folder names ``depth`` levels below ``path``, as name lists.

    Lists folders level by level, so the cost follows the number of
    partition folders, not the number of files.
    """
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    level = [([], jpath)]
    for _ in range(depth):
        nxt = []
        for names, folder in level:
            for st in fs.listStatus(folder):
                name = st.getPath().getName()
                if st.isDirectory() and not name.startswith(("_", ".")):
                    nxt.append((names + [name], st.getPath()))
        level = nxt
    return sorted(names for names, _ in level)
