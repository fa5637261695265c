"""Tier, status and change kind values used by the business rules. All comparisons require an exact match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer tiers, from lowest to highest.
TIERS = ("bronze", "silver", "gold", "platinum")

# Order statuses.
PENDING = "pending"
SHIPPED = "shipped"
DELIVERED = "delivered"
CANCELLED = "cancelled"
FINAL_STATUSES = (DELIVERED, CANCELLED)

# Operation types in the order change log.
INSERT = "insert"
DELETE = "delete"


def tier_rank(tier: Column) -> Column:
    """Return the tier's rank, starting at 1 for the lowest; null for values not in `TIERS`."""
    return F.nullif(F.array_position(F.lit(list(TIERS)), tier), F.lit(0))


def is_uncancelled() -> Column:
    """Return whether `status` counts towards revenue. A null status yields null, so filters drop the row."""
    return F.col("status") != CANCELLED


def is_delete() -> Column:
    """Return whether the change log entry deletes its order."""
    return F.col("change_kind") == DELETE
