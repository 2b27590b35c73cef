"""sigscan: signature-based content scanning on Apache Spark.

Objects (any table with a binary or text column, or files on a shared file system)
are matched against known MD5 and SHA-256 digests and literal byte patterns, weighted
heuristic indicators are added up, and every object is classified as clean,
suspicious or infected. Rule feeds, results, evidence, skips, errors and summaries are
all DataFrames.
"""

__version__ = "0.1.0"

SCANNER_NAME = "sigscan"
