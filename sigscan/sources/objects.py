"""Object tables: deliveries of object bytes collected from hosts.

``scan_objects`` holds one row per delivery. A delivery can arrive twice as an
identical row (same ``object_id``), and a path recurs whenever a new version of the
object arrives. The current version of a path is the delivery with the latest
``mtime`` (null counts as oldest), then the latest ``ingested_at``, then the largest
``object_id``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigscan.functions import byte_length, clean_host, oversize_message, utf8_bytes
from sigscan.operators.joins import broadcast_if_bounded

OBJECT_COLUMNS = [
    "object_id",
    "path",
    "host",
    "source",
    "size_bytes",
    "content",
    "read_error",
    "mtime",
    "ingested_at",
]


def version_order() -> Column:
    """Sort key of deliveries of one path; the largest key is the current version."""
    return F.struct(
        F.col("mtime").isNotNull().alias("has_mtime"),
        F.col("mtime"),
        F.col("ingested_at"),
        F.col("object_id"),
    )


def measured(scan_objects: DataFrame, *more: Column) -> DataFrame:
    """The current version of each path without its content: size, digest and ``unread``.

    Content is measured where each row is read; only small rows are reduced to the current
    version. ``size_bytes`` is the content's length, or the declared size of an object
    whose content is missing (``unread``).
    """
    rows = scan_objects.select(
        "path",
        "object_id",
        clean_host("host").alias("host"),
        F.coalesce(byte_length("content"), F.col("size_bytes").cast("long")).alias("size_bytes"),
        F.col("content").isNull().alias("unread"),
        "read_error",
        "mtime",
        "ingested_at",
        *more,
    )
    rest = [c for c in rows.columns if c != "path"]
    return rows.groupBy("path").agg(F.max_by(F.struct(*rest), version_order()).alias("r")).select("path", "r.*")


# Rows of a file that one mark covers, a bit each.
MARKED_ROWS = 1 << 12
# Marks sent to every task: each takes up to a kilobyte, so these cover a billion objects.
MARKS_MAX = 250_000


def has_positions(df: DataFrame) -> bool:
    """Whether ``df`` reads files whose rows are numbered."""
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return False
    return True


def row_place() -> list[Column]:
    """File and row number of each row of a table that is read from files."""
    return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]


def current_rows(scan_objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The row of each path's current version, and ``path, versions``.

    Current rows are chosen from the small key columns. Their places, file and row number,
    become marks of one bit a row, and content is read where a mark says so: old versions
    and repeated deliveries are dropped by the tasks that read them, and nothing moves. A
    table that isn't read from files has no places; its rows are told apart by identifier.
    """
    keys = ["path", "object_id", "mtime", "ingested_at"]
    versions = F.count_distinct("object_id").alias("versions")
    if not has_positions(scan_objects):
        chosen = scan_objects.select(*keys).groupBy("path").agg(F.max_by("object_id", version_order()).alias("object_id"), versions)
        rows = scan_objects.select(*OBJECT_COLUMNS).dropDuplicates(["path", "object_id"])
        return rows.join(chosen.drop("versions"), ["path", "object_id"], "left_semi"), chosen.select("path", "versions")
    order = F.struct(version_order(), "_file", "_row")
    chosen = (
        scan_objects.select(*keys, *row_place()).groupBy("path").agg(F.max_by(F.struct("_file", "_row"), order).alias("at"), versions).checkpoint()
    )
    return rows_at(scan_objects.select(*OBJECT_COLUMNS), chosen.select("at.*")).select(*OBJECT_COLUMNS), chosen.select("path", "versions")


def rows_at(scan_objects: DataFrame, places: DataFrame) -> DataFrame:
    """The rows at ``places`` (``_file, _row``) of a table that is read from files.

    The places become marks of one bit a row; the tasks that read the table drop all others.
    """
    bits = places.groupBy("_file", F.floor(F.col("_row") / 64).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(_row % 64)))").alias("bits"))
    mark = F.floor(F.col("word") * 64 / MARKED_ROWS).alias("_mark")
    marks = bits.groupBy("_file", mark).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_words"))
    rows = scan_objects.select(*scan_objects.columns, *row_place()).withColumn("_mark", F.floor(F.col("_row") / MARKED_ROWS))
    marked = rows.join(broadcast_if_bounded(marks.checkpoint(), MARKS_MAX), ["_file", "_mark"])
    chosen = marked.filter(F.expr("shiftright(_words[_row div 64], int(_row % 64)) & 1 = 1"))
    return chosen.select(*scan_objects.columns)


def latest_object_versions(scan_objects: DataFrame) -> DataFrame:
    """The current delivery of each distinct path, host trimmed and lowercased."""
    rows, versions = current_rows(scan_objects)
    return rows.join(broadcast_if_bounded(versions), "path").select(
        "path",
        "object_id",
        clean_host("host").alias("host"),
        "source",
        "size_bytes",
        "content",
        "read_error",
        "mtime",
        "ingested_at",
        "versions",
    )


def read_objects(scan_objects: DataFrame) -> DataFrame:
    """Bytes and byte size of each current object: the content's length, else the declared size."""
    return current_rows(scan_objects)[0].select(
        "path",
        "content",
        F.coalesce(byte_length("content"), F.col("size_bytes").cast("long")).alias("size_bytes"),
    )


def skip_oversize(objects: DataFrame, cap: int) -> DataFrame:
    """Objects larger than ``cap`` bytes, as skipped rows; unknown sizes are not skipped."""
    if cap <= 0:
        raise ValueError("the size cap must be positive")
    return objects.filter(F.col("size_bytes") > cap).select(
        "path", "size_bytes", oversize_message(cap).alias("message")
    )


def scan_errors(objects: DataFrame, cap: int, fallback: str) -> DataFrame:
    """Unread objects within the cap (or of unknown size), as error rows."""
    within = F.col("size_bytes").isNull() | (F.col("size_bytes") <= cap)
    return objects.filter(F.col("unread") & within).select(
        "path", F.coalesce(F.col("read_error"), F.lit(fallback)).alias("message")
    )


def text_objects(df: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """Objects from a text column: content is its UTF-8 bytes; null text gives no content."""
    return df.select(*keys, utf8_bytes(text_col).alias("content"))


# Reference SQL (DuckDB) for the object-table queries, used by the tests as an
# independent statement of what each returns.
LATEST_OBJECT_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM scan_objects),
v AS (SELECT path, count(DISTINCT object_id) AS versions FROM d GROUP BY path),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY path
    ORDER BY mtime IS NOT NULL DESC, mtime DESC, ingested_at DESC, object_id DESC) AS rn
  FROM d)
SELECT r.path, object_id, lower(trim(host)) AS host, source, size_bytes, content, read_error,
       mtime, ingested_at, v.versions
FROM r JOIN v USING (path) WHERE rn = 1
"""

READ_OBJECTS_SQL = (
    "WITH cur AS (" + LATEST_OBJECT_VERSIONS_SQL + ") "
    "SELECT path, content, coalesce(octet_length(content), size_bytes) AS size_bytes FROM cur"
)

SKIP_OVERSIZE_SQL = (
    "WITH r AS (" + READ_OBJECTS_SQL + ") "
    "SELECT path, size_bytes, 'File is larger than max_file_size_bytes=104857600' AS message "
    "FROM r WHERE size_bytes > 104857600"
)

SCAN_ERRORS_SQL = (
    "WITH cur AS (" + LATEST_OBJECT_VERSIONS_SQL + ") "
    "SELECT path, coalesce(read_error, 'object content could not be read') AS message FROM cur "
    "WHERE content IS NULL AND (size_bytes IS NULL OR size_bytes <= 104857600)"
)
