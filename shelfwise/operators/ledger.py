"""Approval ledger: decisions in, append-only history out.

Button clicks arrive as a decisions table ``(action_id, decision,
approved_by, decided_at)``. Applying a batch appends one ledger row per
approve/reject decision; a retried batch appends nothing, because rows whose
(action_id, approval_timestamp) already exist in the ledger are skipped.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import half_even, strip_ws
from shelfwise.sources.schema import APPROVAL_LEDGER
from shelfwise.sources.tables import _exists, read_stage

LEDGER_COLUMNS = APPROVAL_LEDGER.fieldNames()
RETRY_KEY = ["action_id", "approval_timestamp"]


def approval_requests(summaries: DataFrame, as_of: datetime) -> DataFrame:
    """Mark each summary row as an approval request: status pending, request time."""
    return summaries.withColumns({"approval_status": F.lit("pending"),
                                  "requested_at": F.lit(as_of).cast("timestamp_ntz")})


def decided_status() -> Column:
    """'approved' or 'rejected' for a click; NULL for one without a clear decision."""
    verdict = F.lower(strip_ws("decision"))
    return F.when(verdict == "approve", F.lit("approved")).when(verdict == "reject", F.lit("rejected"))


def decisions_to_rows(decisions: DataFrame, actions: DataFrame | None = None) -> DataFrame:
    """Ledger rows for approve/reject decisions; undecided or unknown ones are skipped.

    Ids come from the action id (store, product, batch stamp joined by '_').
    Without an action table the recommended action and quantity are NULL.
    """
    parts = F.split(F.col("action_id"), "_")
    rows = decisions.withColumn("approval_status", decided_status()).filter("approval_status is not null").select(
        "action_id", F.to_date("decided_at").alias("date"),
        F.try_element_at(parts, F.lit(1)).alias("store_id"),
        F.try_element_at(parts, F.lit(2)).alias("product_id"), "approval_status",
        F.coalesce(F.col("approved_by"), F.lit("user")).alias("approved_by"),
        F.col("decided_at").cast("timestamp_ntz").alias("approval_timestamp"))
    if actions is not None:
        rows = rows.join(actions.select("action_id", "recommended_action",
                                        "recommended_quantity").dropDuplicates(["action_id"]),
                         "action_id", "left")
    else:
        rows = rows.withColumns({"recommended_action": F.lit(None).cast("string"),
                                 "recommended_quantity": F.lit(None).cast("long")})
    return rows.select(LEDGER_COLUMNS)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every ledger row as stored; an absent ledger gives zero rows of the schema."""
    return read_stage(spark, path, APPROVAL_LEDGER, missing_ok=True)


def append_decisions(spark: SparkSession, decisions: DataFrame, ledger_path: str,
                     actions: DataFrame | None = None) -> int:
    """Append new decision rows to the ledger; returns how many were appended.

    Rows already present by (action_id, approval_timestamp) are skipped, so
    re-running a batch is a no-op. Assumes one writer at a time.
    """
    new = decisions_to_rows(decisions, actions)
    if _exists(spark, ledger_path):
        seen = read_ledger(spark, ledger_path).select(*RETRY_KEY).distinct()
        new = new.join(seen, RETRY_KEY, "left_anti")
    # The batch is written to a staging folder first, so the anti-join has
    # finished reading the ledger before anything is added to it.
    staging = f"{ledger_path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    new.write.parquet(staging)
    staged = spark.read.parquet(staging)
    count = staged.count()
    if count:
        staged.write.mode("append").parquet(ledger_path)
    return count


def approval_rates(ledger: DataFrame) -> DataFrame:
    """Outcomes per approver and recommended action over distinct ledger rows."""
    rows = ledger.dropDuplicates()
    approved = F.col("approval_status") == "approved"
    return rows.groupBy("approved_by", "recommended_action").agg(
        F.count(F.lit(1)).alias("decisions"), F.count_if(approved).alias("approved"),
        F.count_if(F.col("approval_status") == "rejected").alias("rejected"),
        F.count_distinct("action_id").alias("actions"),
        F.coalesce(F.sum(F.when(approved, F.col("recommended_quantity"))), F.lit(0))
        .cast("long").alias("units_approved"),
    ).withColumn("approval_rate", half_even(F.col("approved") / F.col("decisions"), 4)) \
        .select("approved_by", "recommended_action", "decisions", "approved", "rejected",
                "approval_rate", "actions", "units_approved")


def reconcile(shown: DataFrame, decisions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Where each action stands: what was shown, the last clear click, the last ledger row, and whether they agree.

    ``state`` is 'conflict' if click and ledger differ, 'not recorded' if the
    ledger lacks the decision, 'closed' if it has one, 'open' if an approval is
    still needed, else 'none needed'. All three tables go through one grouping,
    which keeps the greatest entry of each kind, so repeated rows change nothing.
    """
    status = decided_status()
    entries = [
        shown.select("action_id", F.lit(True).alias("shown"), "approval_required"),
        decisions.select("action_id", F.when(status.isNotNull(), F.struct(
            "decided_at", "decision_id", status.alias("status"))).alias("click")),
        ledger.select("action_id", F.struct("approval_timestamp", "approval_status").alias("entry"))]
    rows = entries[0].unionByName(entries[1], allowMissingColumns=True).unionByName(entries[2], allowMissingColumns=True)
    last = rows.groupBy("action_id").agg(
        F.coalesce(F.max("shown"), F.lit(False)).alias("shown"), F.max("approval_required").alias("approval_required"),
        F.max("click").alias("click"), F.max("entry").alias("entry")).select(
        "action_id", "shown", "approval_required", F.col("click.status").alias("decision"),
        F.col("entry.approval_status").alias("ledger_status"), F.col("entry").isNotNull().alias("_recorded"))
    state = (F.when(F.col("decision") != F.col("ledger_status"), "conflict")
             .when(F.col("decision").isNotNull() & ~F.col("_recorded"), "not recorded")
             .when(F.col("_recorded"), "closed").when(F.col("approval_required"), "open").otherwise("none needed"))
    return last.withColumn("state", state).drop("_recorded")
