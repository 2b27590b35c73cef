"""Threat-level ranking.

Labels are free text. Only the five exact lower-case labels below carry a rank; any
other label (``HIGH``, ``info``) ranks 0 and so never wins over a known label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Threat labels in rank order: none 0, low 1, medium 2, high 3, critical 4.
THREAT_LABELS = ("none", "low", "medium", "high", "critical")


def threat_rank(level: Column | str) -> Column:
    """Rank of a label, 0 for null or unknown labels."""
    level = F.col(level) if isinstance(level, str) else level
    ranks = F.create_map(*[x for i, name in enumerate(THREAT_LABELS) for x in (F.lit(name), F.lit(i))])
    return F.coalesce(F.try_element_at(ranks, level), F.lit(0))


def label_for_rank(rank: Column | str) -> Column:
    """Label of a rank in 0..4; null rank gives 'none'."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    labels = F.array(*[F.lit(x) for x in THREAT_LABELS])
    return F.element_at(labels, (F.coalesce(rank, F.lit(0)) + 1).cast("int"))
