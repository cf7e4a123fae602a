from datetime import datetime

from shelfwise.operators.ledger import append_decisions, approval_rates, read_ledger
from shelfwise.sources.schema import ACTION_DECISIONS, APPROVAL_LEDGER


def decisions(spark, rows):
    return spark.createDataFrame(rows, ACTION_DECISIONS)


def test_approve_into_empty_ledger_and_rerun(spark, out_dir):
    ledger = f"{out_dir}/ledger"
    assert read_ledger(spark, ledger).count() == 0
    assert read_ledger(spark, ledger).columns == APPROVAL_LEDGER.fieldNames()
    batch = decisions(spark, [
        (1, "S1_P1_20240630000000", " Approve ", None, datetime(2024, 6, 30, 9, 0)),
        (2, "S1_P2_20240630000000", None, "ann", datetime(2024, 6, 30, 9, 5)),
        (3, "S2_P1_20240630000000", "REJECT", "bob", datetime(2024, 6, 30, 9, 6)),
        (4, "S2_P2_20240630000000", "maybe", "bob", datetime(2024, 6, 30, 9, 7)),
        (5, "S1_P1_20240630000000", "reject", "cy", datetime(2024, 7, 1, 8, 0)),
    ])
    assert append_decisions(spark, batch, ledger) == 3
    rows = {(r["action_id"], r["approval_status"]): r for r in read_ledger(spark, ledger).collect()}
    first = rows[("S1_P1_20240630000000", "approved")]
    assert first["approved_by"] == "user" and first["store_id"] == "S1" and first["product_id"] == "P1"
    assert first["date"].isoformat() == "2024-06-30" and first["recommended_action"] is None
    assert ("S2_P1_20240630000000", "rejected") in rows
    assert ("S1_P1_20240630000000", "rejected") in rows
    assert append_decisions(spark, batch, ledger) == 0
    assert read_ledger(spark, ledger).count() == 3


def test_approval_rates_count_repeats_once(spark):
    ts = datetime(2024, 1, 1)
    row = ("a1", None, "S1", "P1", "Reorder urgently", 5, "approved", "ann", ts)
    ledger = spark.createDataFrame([row, row, ("a2", None, "S1", "P2", "Reorder urgently", None,
                                               "approved", "ann", ts),
                                    ("a3", None, "S1", "P3", "Reorder urgently", 7, "rejected",
                                     "ann", ts)], APPROVAL_LEDGER)
    r = approval_rates(ledger).first()
    assert (r["decisions"], r["approved"], r["rejected"], r["actions"], r["units_approved"]) == (3, 2, 1, 3, 5)
    assert r["approval_rate"] == 0.6667
