"""Bulk digest lists delivered as rows rather than inside a feed.

A list is cleaned into one rule per feed, algorithm and lowercase digest (the entry
with the largest ``seq`` wins); rejected rows are kept aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCANNED_ALGORITHMS = ("md5", "sha256")


def _checks(rows: DataFrame) -> DataFrame:
    algo = F.col("algorithm")
    digest = F.col("digest")
    bad_digest = F.when(
        (algo == "md5") & ~digest.rlike("^[0-9A-Fa-f]{32}\\z"), F.lit("md5 digest is not 32 hex characters")
    ).when((algo == "sha256") & ~digest.rlike("^[0-9A-Fa-f]{64}\\z"), F.lit("sha256 digest is not 64 hex characters"))
    bad_name = F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit("name is missing or empty"))
    return rows.filter(algo.isin(*SCANNED_ALGORITHMS)).withColumn(
        "reasons", F.array_compact(F.array(bad_digest, bad_name))
    )


def quarantine_digest_rows(digest_rules: DataFrame) -> DataFrame:
    """Rows of md5 or sha256 with a malformed digest or a missing name, with the reason."""
    checked = _checks(digest_rules.select("seq", "algorithm", "digest", "name"))
    return checked.filter(F.size("reasons") > 0).select(
        "seq", "algorithm", "digest", F.concat_ws("; ", "reasons").alias("reason")
    )


def ingest_digest_list(digest_rules: DataFrame) -> DataFrame:
    """One valid rule per feed, algorithm and lowercase digest; the largest ``seq`` wins.

    Aggregation is partial on the map side, so a digest repeated many times is reduced
    before the shuffle.
    """
    checked = _checks(
        digest_rules.select("seq", "feed_path", "algorithm", "digest", "name", "threat_level", "description")
    )
    valid = checked.filter(F.size("reasons") == 0).select(
        "feed_path",
        "algorithm",
        F.lower("digest").alias("digest"),
        "seq",
        "name",
        F.coalesce("threat_level", F.lit("high")).alias("threat_level"),
        F.coalesce("description", F.lit("")).alias("description"),
    )
    best = valid.groupBy("feed_path", "algorithm", "digest").agg(
        F.max_by(F.struct("name", "threat_level", "description", "seq"), F.col("seq")).alias("r")
    )
    return best.select(
        "feed_path", "algorithm", "digest", "r.name", "r.threat_level", "r.description", "r.seq"
    )


def write_digest_list(digest_rules: DataFrame, rules_path: str, quarantine_path: str) -> None:
    """Write the cleaned rule table and the quarantined rows as Parquet, replacing both."""
    ingest_digest_list(digest_rules).write.mode("overwrite").parquet(rules_path)
    quarantine_digest_rows(digest_rules).write.mode("overwrite").parquet(quarantine_path)


# Reference SQL (DuckDB) for the bulk digest list.
INGEST_DIGEST_LIST_SQL = """
WITH v AS (
  SELECT feed_path, algorithm, lower(digest) AS digest, name,
         coalesce(threat_level, 'high') AS threat_level, coalesce(description, '') AS description, seq
  FROM digest_rules
  WHERE ((algorithm = 'md5' AND regexp_full_match(digest, '[0-9A-Fa-f]{32}'))
      OR (algorithm = 'sha256' AND regexp_full_match(digest, '[0-9A-Fa-f]{64}')))
    AND name IS NOT NULL AND name <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY feed_path, algorithm, digest ORDER BY seq DESC) AS rn FROM v)
SELECT feed_path, algorithm, digest, name, threat_level, description, seq FROM r WHERE rn = 1
"""

QUARANTINE_DIGEST_ROWS_SQL = """
SELECT seq, algorithm, digest, 'rejected' AS reason
FROM digest_rules
WHERE algorithm IN ('md5', 'sha256')
  AND (NOT ((algorithm = 'md5' AND regexp_full_match(digest, '[0-9A-Fa-f]{32}'))
         OR (algorithm = 'sha256' AND regexp_full_match(digest, '[0-9A-Fa-f]{64}')))
       OR name IS NULL OR name = '')
"""
