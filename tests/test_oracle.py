"""Each job against its reference SQL, evaluated by DuckDB over the same tables."""

import pytest

from faresettle import jobs
from faresettle.operators import alerts, attribution, audit, blockers, cards, config, explanations, ingest, runs, settle, usage

from conftest import duck
from helpers import canon

CASES = {
    "feed_quality": audit.FEED_QUALITY_SQL,
    "feed_duplicates": ingest.FEED_DUPLICATES_SQL,
    "ignored_corrections": ingest.IGNORED_CORRECTIONS_SQL,
    "unattributed_transactions": attribution.UNATTRIBUTED_TRANSACTIONS_SQL,
    "late_downloads": audit.LATE_DOWNLOADS_SQL,
    "cents_conservation": audit.CENTS_CONSERVATION_SQL,
    "lodgement_reconciliation": audit.LODGEMENT_RECONCILIATION_SQL,
    "settlement_balance_check": audit.SETTLEMENT_BALANCE_CHECK_SQL,
    "merchant_pending_balances": audit.MERCHANT_PENDING_BALANCES_SQL,
    "lodgement_transactions": audit.LODGEMENT_TRANSACTIONS_SQL,
    "fraud_trail": cards.FRAUD_TRAIL_SQL,
    "distinct_cards": cards.DISTINCT_CARDS_SQL,
    "card_history": cards.CARD_HISTORY_SQL,
    "balance_breaks": cards.BALANCE_BREAKS_SQL,
    "first_break_per_card": cards.FIRST_BREAK_PER_CARD_SQL,
    "flagged_card_history": cards.FLAGGED_CARD_HISTORY_SQL,
    "card_balances": cards.CARD_BALANCES_SQL,
    "terminal_breaks": cards.TERMINAL_BREAKS_SQL,
    "ingest_new": ingest.INGEST_NEW_SQL,
    "run_history": runs.RUN_HISTORY_SQL,
    "run_admission": runs.RUN_ADMISSION_SQL,
    "merchant_payment_history": audit.MERCHANT_PAYMENT_HISTORY_SQL,
    "terminal_merchant_integrity": audit.TERMINAL_MERCHANT_INTEGRITY_SQL,
    "attribute_transactions": attribution.ATTRIBUTE_TRANSACTIONS_SQL,
    "merchant_totals": settle.MERCHANT_TOTALS_SQL,
    "due_merchant_count": settle.DUE_MERCHANT_COUNT_SQL,
    "pending_transactions": attribution.PENDING_TRANSACTIONS_SQL,
    "settlements_on_date": audit.SETTLEMENTS_ON_DATE_SQL,
    "summary_totals": audit.SUMMARY_TOTALS_SQL,
    "active_parameters": config.ACTIVE_PARAMETERS_SQL,
    "reference_lookup": config.REFERENCE_LOOKUP_SQL,
    "paying_organisation": config.PAYING_ORGANISATION_SQL,
    "minimum_settlement": config.MINIMUM_SETTLEMENT_SQL,
    "amount_mismatches": audit.AMOUNT_MISMATCHES_SQL,
    "payment_blockers": blockers.PAYMENT_BLOCKERS_SQL,
    "break_explanations": explanations.BREAK_EXPLANATIONS_SQL,
    "card_alerts": alerts.CARD_ALERTS_SQL,
    "fraud_cases": explanations.FRAUD_CASES_SQL,
    "card_float": usage.CARD_FLOAT_SQL,
    "terminal_outages": usage.TERMINAL_OUTAGES_SQL,
    "correction_adjustments": usage.CORRECTION_ADJUSTMENTS_SQL,
    "month_end_settlement": jobs.MONTH_END_SETTLEMENT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in getattr(jobs, name)(spark, tables_dir).collect()]
    expected = duck(tables_dir).execute(CASES[name]).fetchall()
    assert canon(got) == canon(expected)
