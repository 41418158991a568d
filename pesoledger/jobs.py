"""Job registry, and lookup of the reference SQL that defines a job's expected result."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from pesoledger.models import income, late_returns, rent
from pesoledger.plans import (
    bonus_detail,
    consulting_close,
    deliveries,
    engagement_intake,
    engagement_keys,
    fee_history,
    flat_import,
    publication,
    registration,
    ticket_ledger,
)
from pesoledger.quality import (
    audits,
    consulting,
    estimates,
    printing,
    profiles,
    validation,
)
from pesoledger.reports import (
    backlog,
    bonuses,
    books,
    cards,
    companies,
    customers,
    fees,
    fines,
    invoices,
    loans,
    lookups,
    raises,
    rentals,
    staff,
    stock,
    tickets,
)
from pesoledger.streaming import billing, engagements, returns, ticket_sales

# Called as ``job(spark, data_dir, **kwargs)``; every keyword parameter has a default.
Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        backlog.overdue_backlog_rollforward,
        bonuses.worker_benefits,
        bonuses.education_raise,
        bonuses.payroll_cost_by_branch,
        bonuses.tenure_bonus_projection,
        books.book_utilisation,
        books.high_use_books,
        books.peak_copies_on_loan,
        cards.high_credit_cards,
        cards.card_credit_by_age,
        companies.company_loyalty,
        companies.company_tier_changes,
        customers.credit_standing,
        customers.credit_exposure,
        customers.income_brackets,
        customers.recent_enrolments,
        fees.cross_sector_fees,
        fees.monthly_fee_summary,
        fees.sector_fee_shares,
        fees.repeat_business,
        fines.late_fines,
        fines.payable_fines,
        fines.student_fine_statements,
        fines.fines_by_programme,
        fines.overdue_loans,
        invoices.invoice_analysis,
        invoices.invoice_mix_by_month,
        invoices.invoice_register_order,
        invoices.invoice_amount_formats,
        loans.borrower_loan_counts,
        loans.returning_borrowers,
        lookups.loans_by_due_date_layout,
        lookups.engagements_by_end_layout,
        lookups.surname_lookup_layout,
        lookups.tickets_by_number_layout,
        raises.fees_before_raise,
        raises.apply_salary_raise,
        raises.fees_after_raise,
        raises.salary_raise_changes,
        raises.raise_cost_by_profession,
        raises.compound_salary_raises,
        rentals.rent_per_area,
        rentals.rents_above_type_level,
        staff.worker_roster,
        staff.branch_salary,
        staff.salary_text_order,
        staff.pay_statement,
        stock.stock_alerts,
        stock.stock_valuation,
        stock.product_pattern_search,
        tickets.cashier_sales,
        tickets.cashier_monthly_leaders,
        tickets.ticket_rank_per_worker,
        bonus_detail.bonus_load,
        bonus_detail.bonus_reload_rerun,
        consulting_close.consulting_close_run,
        consulting_close.late_booking_restatement,
        deliveries.product_report_export,
        deliveries.sales_reports_run,
        deliveries.rental_reports_run,
        deliveries.payroll_reports_run,
        deliveries.card_reports_run,
        deliveries.library_reports_run,
        deliveries.advisory_reports_run,
        engagement_keys.engagement_surrogate_keys,
        fee_history.fee_summary_backfill,
        fee_history.fee_summary_upsert,
        publication.committed_pay_overview,
        publication.library_live_publication,
        registration.source_tables_load,
        registration.publish_library_aliases,
        ticket_ledger.ticket_ledger_append,
        ticket_ledger.ticket_ledger_compaction,
        audits.reference_audit,
        audits.code_list_audit,
        audits.band_coverage_audit,
        audits.commission_reconciliation,
        audits.marital_history_audit,
        consulting.repeated_engagement_audit,
        consulting.company_name_audit,
        estimates.approx_ticket_stats,
        estimates.approx_ticket_quantiles,
        estimates.approx_active_borrowers,
        estimates.approx_frequent_keys,
        printing.field_overflow_audit,
        profiles.loan_table_stats,
        validation.invoice_validated_load,
        validation.invoice_rut_check,
        validation.stored_rut_audit,
        validation.unmatched_billing,
        billing.stream_daily_invoices,
        engagements.stream_monthly_fees,
        engagements.stream_premium_companies,
        returns.stream_late_fines,
        ticket_sales.stream_largest_ticket,
        ticket_sales.stream_ticket_commissions,
        income.income_brackets_fitted,
        late_returns.late_return_risk,
        rent.rent_estimate,
    )
}

# Ingestion jobs upstream of the extracts: they read raw files or a database's flat tables.
LOADERS: dict[str, Job] = {
    job.__name__: job
    for job in (engagement_intake.engagement_intake, flat_import.import_flat_tables)
}


def check_sql(job: Job, name: str | None = None) -> str | None:
    """Return DuckDB SQL over the extracts for the job's result with default parameters, or None.

    The file is in the ``sql`` directory next to the job's module, named after ``name`` or the job.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{name or job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
