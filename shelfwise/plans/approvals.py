"""Approval jobs: record decisions in the ledger, read it back, rates and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import ledger as lg
from shelfwise.operators.outcomes import approval_outcomes as outcomes
from shelfwise.plans.replenishment import cleaned_daily
from shelfwise.plans.sql_common import CLEANED_CTE, rnd
from shelfwise.session import new_run_dir
from shelfwise.sources.tables import read_input, table_path, write_stage


def record_approvals(spark: SparkSession, root: str, ledger_path: str | None = None,
                     actions: DataFrame | None = None) -> DataFrame:
    """Apply the decisions table to the ledger and return the whole ledger afterwards.

    With ``actions`` the new rows carry the action and quantity that were shown. Without ``ledger_path`` a fresh ledger is seeded from the stored ledger
    table; an existing ``ledger_path`` is appended to in place.
    """
    if ledger_path is None:
        ledger_path = new_run_dir(spark, "ledger") + "/approval_ledger"
        write_stage(read_input(spark, root, "approval_ledger"), ledger_path)
    lg.append_decisions(spark, read_input(spark, root, "action_decisions"), ledger_path, actions)
    return lg.read_ledger(spark, ledger_path)


def ledger_with_actions(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Record decisions together with the action and quantity that the approver was shown."""
    return record_approvals(spark, root, ledger_path, spark.read.parquet(table_path(root, "shown_actions")))


def approval_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored ledger row, or an empty nine-column table without a ledger."""
    return lg.read_ledger(spark, table_path(root, "approval_ledger"))


def approval_rates(spark: SparkSession, root: str) -> DataFrame:
    return lg.approval_rates(approval_history(spark, root))


def approval_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Stock-out days of the series before and after each decision, per action and outcome."""
    return outcomes(approval_history(spark, root), cleaned_daily(spark, root))


def reconcile_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Approval audit: actions that still wait for a decision, and where clicks and ledger disagree."""
    return lg.reconcile(spark.read.parquet(table_path(root, "shown_actions")),
                        read_input(spark, root, "action_decisions"), approval_history(spark, root))


# ---------------------------------------------------------------- DuckDB SQL

APPROVAL_HISTORY_SQL = (
    "SELECT action_id, date, store_id, product_id, recommended_action, recommended_quantity, "
    "approval_status, approved_by, approval_timestamp FROM approval_ledger")

RECORD_APPROVALS_SQL = (
    "WITH d AS (SELECT action_id, CAST(decided_at AS DATE) AS date, split_part(action_id, '_', 1) AS store_id, "
    "CASE WHEN len(string_split(action_id, '_')) >= 2 THEN split_part(action_id, '_', 2) END AS product_id, "
    "CAST(NULL AS VARCHAR) AS recommended_action, CAST(NULL AS BIGINT) AS recommended_quantity, "
    "CASE WHEN lower(regexp_replace(decision, '^\\s+|\\s+$', '', 'g')) = 'approve' THEN 'approved' ELSE 'rejected' END "
    "AS approval_status, coalesce(approved_by, 'user') AS approved_by, decided_at AS approval_timestamp "
    "FROM action_decisions WHERE lower(regexp_replace(decision, '^\\s+|\\s+$', '', 'g')) IN ('approve', 'reject')) "
    + APPROVAL_HISTORY_SQL + " UNION ALL SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM approval_ledger l "
    "WHERE l.action_id = d.action_id AND l.approval_timestamp = d.approval_timestamp)")

APPROVAL_RATES_SQL = (
    "SELECT approved_by, recommended_action, count(*) AS decisions, count(*) FILTER (WHERE approval_status = "
    "'approved') AS approved, count(*) FILTER (WHERE approval_status = 'rejected') AS rejected, "
    "round_even(count(*) FILTER (WHERE approval_status = 'approved') / count(*) * 10000, 0) / 10000 AS approval_rate, "
    "count(DISTINCT action_id) AS actions, CAST(coalesce(sum(recommended_quantity) FILTER (WHERE approval_status = "
    "'approved'), 0) AS BIGINT) AS units_approved FROM (SELECT DISTINCT * FROM approval_ledger) "
    "GROUP BY approved_by, recommended_action")

LEDGER_WITH_ACTIONS_SQL = RECORD_APPROVALS_SQL.replace(
    "SELECT * FROM d WHERE", "SELECT d.* REPLACE (a.recommended_action AS recommended_action, a.recommended_quantity "
    "AS recommended_quantity) FROM d LEFT JOIN shown_actions a ON a.action_id = d.action_id WHERE")

APPROVAL_OUTCOMES_SQL = "WITH " + CLEANED_CTE + (
    ", days AS (SELECT store_id, product_id, date, units_sold > inventory_level AS stockout FROM cleaned WHERE date "
    "IS NOT NULL QUALIFY row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY ingest_seq DESC) = 1), "
    "decided AS (SELECT row_number() OVER () AS id, recommended_action, approval_status, "
    "regexp_replace(store_id, '^\\s+|\\s+$', '', 'g') AS store_id, "
    "regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') AS product_id, CAST(approval_timestamp AS DATE) AS d "
    "FROM (SELECT DISTINCT * FROM approval_ledger)), "
    "seen AS (SELECT c.*, s.stockout, s.date < c.d AS before, s.date IS NOT NULL AS hit FROM decided c LEFT JOIN days s "
    "ON c.store_id = s.store_id AND c.product_id = s.product_id AND abs(s.date - c.d) BETWEEN 1 AND 7), "
    "n AS (SELECT recommended_action, approval_status, count(DISTINCT id) AS decisions, "
    "count(*) FILTER (WHERE hit AND before) AS days_before, count(*) FILTER (WHERE stockout AND before) AS stockouts_before, "
    "count(*) FILTER (WHERE hit AND NOT before) AS days_after, count(*) FILTER (WHERE stockout AND NOT before) AS "
    "stockouts_after FROM seen GROUP BY ALL) SELECT recommended_action, approval_status, decisions, days_before, "
    "stockouts_before, " + rnd("stockouts_before / nullif(days_before, 0)", 4) + " AS rate_before, days_after, "
    "stockouts_after, " + rnd("stockouts_after / nullif(days_after, 0)", 4) + " AS rate_after FROM n")

_VERDICT = "lower(regexp_replace(decision, '^\\s+|\\s+$', '', 'g'))"
RECONCILE_APPROVALS_SQL = (
    "WITH ids AS (SELECT action_id FROM shown_actions UNION SELECT action_id FROM action_decisions UNION "
    "SELECT action_id FROM approval_ledger), "
    "clicks AS (SELECT action_id, CASE " + _VERDICT + " WHEN 'approve' THEN 'approved' ELSE 'rejected' END AS decision "
    "FROM action_decisions WHERE " + _VERDICT + " IN ('approve', 'reject') QUALIFY row_number() OVER "
    "(PARTITION BY action_id ORDER BY decided_at DESC, decision_id DESC) = 1), "
    "entries AS (SELECT action_id, approval_status AS ledger_status FROM approval_ledger QUALIFY row_number() OVER "
    "(PARTITION BY action_id ORDER BY approval_timestamp DESC, approval_status DESC) = 1) "
    "SELECT i.action_id, s.action_id IS NOT NULL AS shown, s.approval_required, c.decision, e.ledger_status, "
    "CASE WHEN c.decision <> e.ledger_status THEN 'conflict' WHEN c.decision IS NOT NULL AND e.action_id IS NULL "
    "THEN 'not recorded' WHEN e.action_id IS NOT NULL THEN 'closed' WHEN s.approval_required THEN 'open' "
    "ELSE 'none needed' END AS state FROM ids i LEFT JOIN shown_actions s USING (action_id) "
    "LEFT JOIN clicks c USING (action_id) LEFT JOIN entries e USING (action_id)")
