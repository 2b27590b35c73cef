"""Listings, walk order and file-system scans on trees built here."""

import datetime as dt
import hashlib
import os
from sigscan.sources import filesystem

T0 = dt.datetime(2026, 1, 1)


def listing(spark, root, entries):
    """entries: (rel_path, type, link_target_type, size, list_error)."""
    rows = [(i, root, rel, t, None, lt, size, T0, err, T0) for i, (rel, t, lt, size, err) in enumerate(entries)]
    return spark.createDataFrame(
        rows,
        "entry_id long, root string, rel_path string, entry_type string, link_target string, "
        "link_target_type string, size_bytes long, mtime timestamp, list_error string, listed_at timestamp",
    )


TREE = [
    ("", "dir", None, None, None),
    ("z.txt", "file", None, 5, None),
    ("a", "dir", None, None, None),
    ("a/x.txt", "file", None, 0, None),
    ("a/.hid", "file", None, 3, None),
    ("a/link-dir", "symlink", "dir", None, None),
    ("a/dangling", "symlink", None, None, None),
    ("b", "dir", None, None, "[Errno 13] Permission denied"),
    ("c", "symlink", "dir", None, None),
    ("c/inside", "file", None, 1, None),
    ("p", "fifo", None, None, None),
    ("g[1].txt", "file", None, 9, None),
]


def test_walk_rank_is_dense_per_group_across_partitions(spark):
    rows = [(g, f"p{i:04d}", [f"1{i:04d}"]) for g in (1, 2) for i in range(300)]
    df = spark.createDataFrame(rows, "target_id long, path string, walk_key array<string>")
    from sigscan.operators.ranking import rank_within

    out = rank_within(df, "target_id", ["walk_key", "path"], "walk_rank", partitions=7).collect()
    for g in (1, 2):
        got = sorted((r.walk_rank, r.path) for r in out if r.target_id == g)
        assert got == [(i + 1, f"p{i:04d}") for i in range(300)]


def test_file_that_grew_or_went_since_it_was_listed(spark, scratch):
    with open(f"{scratch}/grown", "wb") as f:
        f.write(b"x" * 20)
    items = [(1, f"{scratch}/{name}", 5, 10, 4) for name in ("grown", "gone")]
    df = spark.createDataFrame(items, "target_id long, path string, size_bytes long, cap_bytes long, chunk_bytes long")
    last = {os.path.basename(r.path): r for r in filesystem.read_segments(df, 2).collect() if r.grown is not None}
    assert (last["grown"].grown, last["grown"].size_bytes, last["grown"].sha256) == (True, 20, None)
    assert last["gone"].problem and last["gone"].size_bytes == 5
