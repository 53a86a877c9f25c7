"""What changed between two copies of the reconciliation mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECONCILED = "reconciled"


def _states(mart: DataFrame, name: str) -> DataFrame:
    return mart.where(F.col("order_id").isNotNull()).select(
        "order_id", F.struct("recon_status", "paid_minus_value").alias(name))


def break_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Orders whose status or gap differs between two marts, one row each.

    ``change`` is ``added`` or ``removed`` for an order of one mart only,
    ``resolved`` or ``broken`` when it became or stopped being reconciled, and
    ``changed`` otherwise. Rows without an order id cannot be followed and are
    left out. Mart rows that repeat for repeated headers have the same status
    and gap, so ``max`` picks the one there is.
    """
    sides = _states(old, "old").unionByName(_states(new, "new"), allowMissingColumns=True)
    paired = sides.groupBy("order_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = (F.when(F.col("old").isNull(), "added")
              .when(F.col("new").isNull(), "removed")
              .when(F.col("old.recon_status") == F.col("new.recon_status"), "changed")
              .when(F.col("new.recon_status") == RECONCILED, "resolved")
              .when(F.col("old.recon_status") == RECONCILED, "broken")
              .otherwise("changed"))
    return paired.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "order_id", change.alias("change"),
        F.col("old.recon_status").alias("old_status"), F.col("new.recon_status").alias("new_status"),
        F.col("old.paid_minus_value").alias("old_gap"), F.col("new.paid_minus_value").alias("new_gap"))
