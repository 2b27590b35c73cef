"""Files on a file system that every executor can read (a shared mount).

Targets are classified, directories listed and files read on executors, each as a
``mapInPandas`` step over a DataFrame of paths, so the work spreads over the cluster.
Links are never followed; hidden, empty and oddly named files are all listed, and
missing or unreadable paths become error rows instead of failed jobs.
"""

from __future__ import annotations

import os
import stat
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigscan.operators import tree
from sigscan.operators.blocks import FileDigest

RESOLVED_SCHEMA = "target_id long, target string, kind string, message string, size_bytes long, list_error string"
CHILD_SCHEMA = (
    "target_id long, walk_key array<string>, full_path string, name string, entry_type string, "
    "link_target_type string, size_bytes long, list_error string"
)


def _os_error(exc: OSError) -> str:
    return f"[Errno {exc.errno}] {exc.strerror}" if exc.errno is not None else str(exc)


def _kind_of(mode: int) -> str:
    if stat.S_ISREG(mode):
        return "file"
    if stat.S_ISDIR(mode):
        return "dir"
    if stat.S_ISLNK(mode):
        return "symlink"
    if stat.S_ISFIFO(mode):
        return "fifo"
    if stat.S_ISSOCK(mode):
        return "socket"
    return "device"


def _link_target_type(path: str) -> str | None:
    try:
        st = os.stat(path)
    except OSError:
        return None
    return "dir" if stat.S_ISDIR(st.st_mode) else "file"


def _resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for target_id, target in zip(pdf["target_id"], pdf["target"]):
            try:
                st = os.lstat(target)
            except OSError:
                rows.append((target_id, target, "error", tree.TARGET_MISSING, None, None))
                continue
            kind = _kind_of(st.st_mode)
            if kind == "symlink":
                if _link_target_type(target) is None:
                    rows.append((target_id, target, "error", tree.TARGET_MISSING, None, None))
                else:
                    rows.append((target_id, target, "skipped", tree.TARGET_LINK, None, None))
            elif kind == "file":
                rows.append((target_id, target, "file", None, st.st_size, None))
            elif kind == "dir":
                rows.append((target_id, target, "dir", None, None, None))
            else:
                rows.append((target_id, target, "error", tree.TARGET_OTHER, None, None))
        yield pd.DataFrame.from_records(
            rows, columns=["target_id", "target", "kind", "message", "size_bytes", "list_error"]
        ).astype({"size_bytes": "Int64"})


def resolve_paths(targets: DataFrame) -> DataFrame:
    """Classify each target path as error (missing or other), skipped (link), file or dir."""
    return targets.select("target_id", "target").mapInPandas(_resolve, RESOLVED_SCHEMA)


def _list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["target_id", "walk_key", "full_path", "name", "entry_type", "link_target_type", "size_bytes", "list_error"]
    for pdf in batches:
        rows = []
        for target_id, directory, key in zip(pdf["target_id"], pdf["dir"], pdf["walk_key"]):
            key = list(key)
            try:
                with os.scandir(directory) as it:
                    found = list(it)
            except OSError as exc:
                # The directory itself stands as an error where its contents would be.
                rows.append((target_id, key[:-1], directory, key[-1][1:] if key else "", "dir", None, None, _os_error(exc)))
                continue
            for e in found:
                full = os.path.join(directory, e.name)
                try:
                    st = e.stat(follow_symlinks=False)
                except OSError:
                    # Gone since it was listed: reading it will report the error.
                    rows.append((target_id, key, full, e.name, "file", None, None, None))
                    continue
                kind = _kind_of(st.st_mode)
                rows.append(
                    (
                        target_id,
                        key,
                        full,
                        e.name,
                        kind,
                        _link_target_type(full) if kind == "symlink" else None,
                        st.st_size if kind == "file" else None,
                        None,
                    )
                )
        yield pd.DataFrame.from_records(rows, columns=cols).astype({"size_bytes": "Int64"})


def list_paths(dir_targets: DataFrame) -> DataFrame:
    """Every entry below each directory target, level by level, without following links.

    Same output as ``tree.list_tree``. Each level is listed on executors and
    checkpointed, so a lost executor repeats at most one level.
    """
    frontier = dir_targets.select(
        "target_id", F.col("target").alias("dir"), F.array().cast("array<string>").alias("walk_key")
    )
    levels = []
    while True:
        spread = frontier.repartition(max(frontier.rdd.getNumPartitions(), 1))
        children = spread.mapInPandas(_list, CHILD_SCHEMA).checkpoint()
        levels.append(tree._items(children))
        frontier = (
            children.filter((F.col("entry_type") == "dir") & F.col("list_error").isNull())
            .select(
                "target_id",
                F.col("full_path").alias("dir"),
                F.concat("walk_key", F.array(F.concat(F.lit("2"), F.col("name")))).alias("walk_key"),
            )
            .checkpoint()
        )
        if frontier.isEmpty():
            break
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out


SEGMENT_SCHEMA = "target_id bigint, path string, content binary, md5 string, sha256 string, size_bytes bigint, problem string, grown boolean"


def segments(overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the content of each file item in overlapping segments, and one last row per file.

    For ``mapInArrow`` on items: target_id, path, size_bytes, cap_bytes and chunk_bytes; rows
    are as in ``SEGMENT_SCHEMA``. Files are read where the rows are, ``chunk_bytes`` at a
    time, so memory doesn't grow with a file. Segments and last rows are those of
    ``blocks.segments``. A file that grew past its cap since it was listed is ``grown``: its
    last row has its size and no digests.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in SEGMENT_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_()]

        def row(*values) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for item in (r for batch in batches for r in batch.to_pylist()):
            key, file, cap = (item["target_id"], item["path"]), FileDigest(item["path"]), item["cap_bytes"]
            try:
                with open(item["path"], "rb") as content:
                    while file.size <= cap and (data := content.read(item["chunk_bytes"])):
                        yield row(*key, file.add(file.next, data, None, overlap), None, None, None, None, None)
                    size = file.size if file.size <= cap else os.path.getsize(item["path"])
            except OSError as exc:
                yield row(*key, None, None, None, item["size_bytes"], _os_error(exc), False)
                continue
            if size > cap:
                yield row(*key, None, None, None, size, None, True)
            else:
                yield row(*key, *file.result()[1:], False)

    return read


def read_segments(items: DataFrame, overlap: int) -> DataFrame:
    """The ``segments`` of each file item."""
    columns = ["target_id", "path", "size_bytes", "cap_bytes", "chunk_bytes"]
    return items.select(*columns).mapInArrow(segments(overlap), SEGMENT_SCHEMA)
