"""Publishing small result files safely through the Hadoop FileSystem API.

New output is written to a staging folder first.  Only when it is complete is the
published folder replaced: the earlier folder is moved into a ``.history`` folder
beside it (kept, never deleted) and the staging folder takes its place, so a failed
run leaves the earlier files as they were.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def fingerprint(spark: SparkSession, path: str) -> tuple[str, int, str]:
    """The path, the size in bytes and a hash of the names, sizes and times of the files
    under it.  State kept under this key is found again until the files change."""
    fs, p = _fs(spark, path)
    files = fs.listFiles(p, True)
    size, seen = 0, []
    while files.hasNext():
        f = files.next()
        size += f.getLen()
        seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return path, size, hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def write_lines_per_group(lines: DataFrame, group: str, path: str, file_name: str, line_sep: str = "\n") -> None:
    """Write the ``line`` column as one text file per value of ``group``, lines in
    ``line_no`` order, at ``<path>/<group>=<value>/<file_name>``."""
    spark = lines.sparkSession
    (
        lines.repartition(group)
        .sortWithinPartitions(group, "line_no")
        .select(group, "line")
        .write.mode("errorifexists")
        .option("lineSep", line_sep)
        .partitionBy(group)
        .text(path)
    )
    fs, root = _fs(spark, path)
    for folder in fs.listStatus(root):
        if not folder.isDirectory():
            continue
        parts = [s.getPath() for s in fs.listStatus(folder.getPath()) if s.getPath().getName().startswith("part-")]
        for i, part in enumerate(sorted(parts, key=lambda q: q.getName())):
            name = file_name if i == 0 else f"{file_name}.{i}"
            fs.rename(part, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder.getPath(), name))


def publish(spark: SparkSession, target: str, write) -> str:
    """Call ``write(staging_path)``, then swap the result in at ``target``."""
    publish_together(spark, {target: write})
    return target


def publish_together(spark: SparkSession, writes: dict) -> None:
    """Write every target's new output aside, then swap all of them in.

    ``writes`` maps a target folder to its ``write(staging_path)``.  When a write or a
    swap fails, every target has its earlier output again and the error is raised."""
    token = uuid.uuid4().hex[:12]
    staged = {target: f"{target.rstrip('/')}.staging-{token}" for target in writes}
    earlier = {target: f"{target.rstrip('/')}.history/{token}" for target in writes}
    for target, write in writes.items():
        write(staged[target])
    undo = []
    try:
        for target in writes:
            fs, t = _fs(spark, target)
            if fs.exists(t):
                fs.mkdirs(_fs(spark, earlier[target])[1].getParent())
                rename_into(spark, target, earlier[target])
                undo.append((earlier[target], target))
            elif t.getParent() is not None:
                fs.mkdirs(t.getParent())
            rename_into(spark, staged[target], target)
            undo.append((target, staged[target]))
    except Exception:
        for now, before in reversed(undo):
            rename_into(spark, now, before)
        raise


def rename_into(spark: SparkSession, source: str, dest: str) -> None:
    """Move the folder ``source`` (written by this run) to ``dest``."""
    fs, s = _fs(spark, source)
    jvm = spark.sparkContext._jvm
    if not fs.rename(s, jvm.org.apache.hadoop.fs.Path(dest)):
        raise IOError(f"could not move {source} to {dest}")


def commit_folder(spark: SparkSession, dest: str, write) -> bool:
    """Write a folder exactly once: skip when ``dest`` is already committed, else
    call ``write(staging)`` on a new folder beside it and move that into place.
    Returns whether it was written now."""
    if exists(spark, f"{dest.rstrip('/')}/_SUCCESS"):
        return False
    parent, name = dest.rstrip("/").rsplit("/", 1)
    staging = f"{parent}.staging/{name}-{uuid.uuid4().hex[:12]}"
    write(staging)
    fs, d = _fs(spark, dest)
    if fs.exists(d):
        # A folder without _SUCCESS is the remnant of an interrupted attempt; set it aside.
        history = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}.history")
        fs.mkdirs(history)
        fs.rename(d, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(history, f"{name}-{uuid.uuid4().hex[:12]}"))
    fs.mkdirs(d.getParent())
    rename_into(spark, staging, dest)
    return True


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the committed ``batch=<id>`` folders under ``path``."""
    out = []
    for folder in list_dirs(spark, path):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("batch=") and exists(spark, f"{folder}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def committed_parts(spark: SparkSession, path: str) -> list[str]:
    """The committed sub-folders (holding _SUCCESS) of ``path``."""
    return [f for f in list_dirs(spark, path) if exists(spark, f"{f}/_SUCCESS")]
