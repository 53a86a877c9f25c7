"""Incremental upsert of the stored mart from newly landed lines and payments.

Only orders named by the new rows are recomputed, from all their lines and
payments. Only the buckets of the mart that hold such orders are rewritten, and
they are published together with the batch id, so replaying a batch that was
already merged changes nothing. NULL order ids form one key of their own here,
so the NULL-key rows are refreshed too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymatch.operators.reconcile import MART_COLUMNS, order_reconciliation
from paymatch.sources.store import is_published_batch, read_table
from paymatch.sources.upsert import matching, upsert


def merge_mart(spark: SparkSession, target: str, orders: DataFrame, items: DataFrame,
               payments: DataFrame, new_items: DataFrame, new_payments: DataFrame,
               batch_id: str) -> DataFrame:
    """Upsert the mart at ``target`` with the orders the new rows touch.

    ``items`` and ``payments`` are the full staged tables with the new rows
    already landed; ``new_items`` and ``new_payments`` are the new rows
    alone. ``batch_id`` names the landing of those rows: a second merge under
    the same name changes nothing, and two equal batches need two names.
    Returns the published mart after the merge.
    """
    if is_published_batch(spark, target, batch_id):
        return read_table(spark, target)
    touched = new_items.select("order_id").unionByName(new_payments.select("order_id")).distinct()
    fresh = order_reconciliation(*[matching(df, touched, "left_semi") for df in (orders, items, payments)])
    upsert(fresh.select(*MART_COLUMNS), target, touched, batch_id)
    return read_table(spark, target)
