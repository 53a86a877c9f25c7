"""Finer explanations of breaks, beyond the six-way triage.

The triage lets any voucher excuse any shortfall and treats every
overpayment alike. Here the payments are examined once more per order:

* ``voucher_covered``: paid short, and the vouchers used are worth at least
  the shortfall, so the discount accounts for it;
* ``voucher_exceeded``: paid short with a voucher, but by more than the
  vouchers are worth: the rest is unexplained;
* ``instalment_interest``: paid more, and some payment ran over several
  instalments;
* ``overpaid``: paid more in a single instalment everywhere.

Other statuses are kept as they are.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.functions.money import money_to_cents
from paymatch.operators.reconcile import MART_COLUMNS, classify_breaks, reconcile_balances

REFINED = ("reconciled", "missing_items", "missing_payment", "voucher_covered",
           "voucher_exceeded", "instalment_interest", "overpaid", "underpaid")


def discount_aware_triage(orders: DataFrame, items: DataFrame, payments: DataFrame,
                          tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """The mart with ``voucher_paid``, ``max_installments`` and ``refined_status``.

    The voucher value and instalments ride along in the paid-side rollup, so
    the refinement costs no extra scan or shuffle. Rows without payments
    have NULL explanations.
    """
    mart = classify_breaks(reconcile_balances(orders, items, payments, explain=True), tolerance)
    shortfall = -money_to_cents(F.col("paid_minus_value"))
    status = F.col("recon_status")
    refined = (
        F.when(status == "voucher_reduced",
               F.when(shortfall <= money_to_cents(F.col("voucher_paid")), "voucher_covered")
               .otherwise("voucher_exceeded"))
        .when(status == "overpaid_or_interest",
              F.when(F.col("max_installments") > 1, "instalment_interest").otherwise("overpaid"))
        .otherwise(status))
    return mart.select(*MART_COLUMNS, "voucher_paid",
                       F.col("max_installments").cast("long").alias("max_installments"),
                       refined.alias("refined_status"))
