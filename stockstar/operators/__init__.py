"""Table operators reused across layers, built from Spark's own primitives."""

from stockstar.operators.keys import assign_keys
from stockstar.operators.ranking import rank_desc
from stockstar.operators.versions import latest_version

__all__ = ["assign_keys", "latest_version", "rank_desc"]
