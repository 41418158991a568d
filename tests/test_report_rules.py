"""Test report thresholds and non-obvious business rules against hand-calculated results.

All names, IDs and addresses are synthetic.
"""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.cases import STUDENTS, make_late_loan, make_worker
from tests.support import index_by_key, values


def test_invoice_analysis_formats_row(run):
    invoice = (7, "2024-05-09", "1-9", "1000.50", "-190.10", 10**8, None)
    assert values(run("invoice_analysis", factura=[invoice, (8, "2025-01-01")])) == [
        (
            7,
            "09 de Mayo      ",
            "00000001-9",
            "$1,001",
            "-$190",
            "#" * 12,
            "Alto",
            "CHEQUE",
        )
    ]


def test_invoice_size_class_defaults_to_high(run):
    size_by_total = {
        -1: "Alto",
        0: "Bajo",
        50_000: "Bajo",
        "50000.50": "Alto",
        50_001: "Medio",
    }
    size_by_total |= {100_000: "Medio", "100000.01": "Alto", None: "Alto"}
    invoices = [
        {"numfactura": n, "fecha": "2020-01-01", "total": total}
        for n, total in enumerate(size_by_total)
    ]
    report_df = run(
        "invoice_analysis", {"as_of": datetime(2021, 1, 1)}, factura=invoices
    )
    assert values(report_df, "size_class") == list(size_by_total.values())


def test_credit_standing_boundary_values(run):
    standings = {"499.99": "Bueno ($500)", 500: "Regular ($500)", 800: "Regular ($800)"}
    standings |= {"800.01": "Crítico", None: "Crítico"}
    customers = [
        {"numrun": n, "estado": "A", "credito": 1000, "saldo": balance}
        for n, balance in enumerate(standings)
    ]
    customers += [
        {"numrun": 8, "estado": "A", "credito": 0},
        {"numrun": 9, "estado": "a"},
    ]
    assert values(run("credit_standing", cliente=customers), "standing") == list(
        standings.values()
    )


def test_stock_alerts_apply_rate_and_threshold_parameters(run):
    products = [
        (4, "ZAPATO", "0.50", 9, 1000, "i"),
        (3, "zapato", 100, 80, 1000, "i"),
        (2, "un Zapato", None, 81, 1005, "i"),
        (1, "zapato", 1, 81, 1000, "I"),
    ]
    report_df = run(
        "stock_alerts", {"rate": "901", "low": 10, "high": 80}, producto=products
    )
    assert values(report_df, "cost_usd", "cost_pesos", "alert", "offer") == [
        (".50 USD", "$451 PESOS", "¡ ALERTA stock muy bajo!", "N/A"),
        ("###### USD", "$90,100 PESOS", "¡Reabastecer pronto!", "N/A"),
        ("Sin registro", "Sin registro", "OK", "$905"),
    ]


def test_mean_salaries_are_rounded_before_filtering_and_sorted_as_strings(run):
    staff = [
        make_worker(1, 899_999),
        make_worker(2, 900_000),
        make_worker(3, 1_200_000, id_sucursal=2),
    ]
    assert values(run("branch_salary", trabajador=staff), "mean_text") == [
        "900,000",
        "1,200,000",
    ]


def test_rent_and_area_means_ignore_nulls_independently(run):
    properties = [(1, 1, 3_000, 2), (2, 1, 3_002, None), (3, 1, None, 2), (4, 9, 1, 1)]
    report_df = run("rent_per_area", propiedad=properties)
    assert values(report_df) == [("Casa", 3, 3001, 2, 1501, "Medio")]


@pytest.mark.parametrize("ansi", [True, False])
def test_rent_per_area_fails_on_division_by_zero(run, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert values(run("rent_per_area", propiedad=[(1, 1, None, 0)])) == []
    with pytest.raises(
        PySparkException, match="mean area of property type Casa is zero"
    ):
        run("rent_per_area", propiedad=[(1, 1, 3_000, 0)]).collect()


def test_cashier_sales_count_ticket_once_per_commission(run):
    report_df = run(
        "cashier_sales",
        trabajador=[make_worker(1), make_worker(2)],
        tickets_concierto=[(10, 1, 30_000), (11, 1, 999_999), (12, 2, 50_000)],
        comisiones_ticket=[(10, 5), (10, 5), (12, 5)],
    )
    assert values(
        report_df, "numrut", "tickets", "sold_text", "commission", "city"
    ) == [(1, 2, "$60,000", 10, "Puerto Alto")]


def test_worker_benefits(run):
    staff = [
        make_worker(1, 999_949, fecing="2014-06-16", asignacion_familiar=[5, None, 6]),
        make_worker(
            2,
            999_950,
            fecing="2014-06-15",
            asignacion_familiar=[5],
            est_civil=[(1, None)] * 3,
        ),
        make_worker(3, est_civil=[(1, "2025-06-15"), None]),
    ]
    report_df = run("worker_benefits", trabajador=staff)
    assert values(
        report_df, "tenure", "dependants", "health_bonus", "tenure_bonus"
    ) == [
        (10, 2, " 9,999", "    99,995"),
        (11, 3, "######", "   149,993"),
    ]


def test_enrolment_year_is_compared_with_rounded_global_mean(run):
    eligible_attrs = {"cod_tipo_cliente": 1, "cod_prof_ofic": 1}
    customers = [
        {
            "numrun": year,
            "fecha_inscripcion": f"{year}-01-01",
            **(eligible_attrs if year > 2016 else {}),
        }
        for year in (2015, 2016, 2017, 2018)
    ]
    report_df = run("recent_enrolments", cliente=customers)
    assert values(report_df, "enrol_year", "mean_year") == [("2018", " 2017")]


def test_card_credit_is_compared_with_previous_year_maximum(run):
    cards = [(1_000_000, "2024-12-31"), (1_000_000, None), ("999999.99", "2025-01-01")]
    cardholders = [{"numrun": 1, "tarjetas": cards}]
    report_df = run("high_credit_cards", cliente=cardholders)
    assert (
        values(report_df, "credit_text", "bar_text")
        == [("$1,000,000", "$########")] * 2
    )
    assert (
        values(
            run(
                "high_credit_cards",
                {"as_of": datetime(2020, 1, 1)},
                cliente=cardholders,
            )
        )
        == []
    )


def test_cross_sector_fees_include_only_professionals_in_both_sectors(run):
    report_df = run(
        "cross_sector_fees",
        trabajador=[make_worker(n) for n in (1, 2, 3, 4)],
        empresa=[(3, "Banco", 3), (4, "Tienda", 4), (5, "Otra", None)],
        asesoria=[
            *[(1, 3, "0.50"), (1, 4, "0.50"), (2, 3, None), (2, 4, None)],
            *[(3, 3, None), (3, 4, None), (3, 5, 70), (4, 3, 10), (4, 3, 10)],
        ],
    )
    assert index_by_key(
        report_df, "id_profesional", "bank_fees", "retail_fees", "total_fees"
    ) == {
        1: ("1", "1", "1"),
        2: ("0", "0", None),
        3: ("0", "0", "0"),
    }


def test_salary_raise_edge_cases(run):
    fees = {1: "999999.50", 2: 1_000_000, 3: None}
    engagements = [
        (worker_id, None, fee, "2024-03-31T23:59:59") for worker_id, fee in fees.items()
    ]
    staff = [
        make_worker(1, 50),
        make_worker(2, 50),
        make_worker(3, 50),
        make_worker(4, "50.25"),
    ]
    report_df = run("apply_salary_raise", trabajador=staff, asesoria=engagements)
    assert index_by_key(report_df, "numrut", "sueldo_base") == {
        1: 55,
        2: 58,
        3: None,
        4: Decimal("50.25"),
    }


def test_raises_compound_on_previous_rounded_salary(run):
    engagements = [(1, None, 1, f"{year}-03-01") for year in (2020, 2021, 2022, 2023)]
    year_range = {"first_year": 2021, "last_year": 2023}
    report_df = run(
        "compound_salary_raises",
        year_range,
        trabajador=[make_worker(1, 5)],
        asesoria=engagements,
    )
    assert values(report_df) == [(1, 5, 3, 8)]


def test_bonus_details(run):
    staff = [
        *(make_worker(n, "1000.40") for n in (1, 2, 3)),
        make_worker(4, 1000, fecing="2020-01-01"),
        make_worker(5, fecing="2025-01-01"),
        make_worker(6, fecnac="1975-06-15T23:00"),
        make_worker(7, cod_afp=2),
    ]
    tickets = [
        (10, 1, 100_000),
        (11, 1, 100_000),
        (12, 2, 900_000),
        (9, 2, None),
        (8, 3, 50_002),
    ]
    report_df = run("bonus_load", trabajador=staff, tickets_concierto=tickets)
    assert values(
        report_df, "numrut", "ticket", "amount", "bonus", "with_bonus", "with_tenure"
    ) == [
        (1, "11", "100000", "5000", "6000", "1030"),
        (3, "8", "50002", "2500", "3501", "1030"),
        (2, "9", "No hay info", "0", "1000", "1030"),
        (4, "No hay info", "No hay info", "0", "1000", "1030"),
        (4, "No hay info", "No hay info", "0", "1000", "1100"),
    ]


def test_education_raise_applies_once_to_cashiers_or_workers_with_few_dependants(run):
    staff = [
        make_worker(n, id_categoria_t=category, asignacion_familiar=dependants)
        for n, (category, dependants) in enumerate(
            [(1, [5]), (2, [None, None]), (2, [5, 6, 7])]
        )
    ]
    report_df = run("education_raise", trabajador=staff)
    assert values(report_df, "numrut", "rate", "new_salary") == [
        (0, ".5%", "1,005,000"),
        (1, ".5%", "1,005,000"),
    ]
    duplicate_cashier_codes = [("tipo_trabajador", 3, "CAJERO")]
    with pytest.raises(Py4JJavaError, match="TOO_MANY_ROWS"):
        run(
            "education_raise", more_codes=duplicate_cashier_codes, trabajador=staff
        ).collect()


def test_pay_statement_uses_top_rate_for_salary_between_tiers(run):
    staff = [
        make_worker(1, 500_000),
        make_worker(2, "500000.50", comision="0.01"),
        make_worker(3, 900_000),
    ]
    assert index_by_key(
        run("pay_statement", trabajador=staff), "numrut", "commission", "fee"
    ) == {
        1: (0, 25_000),
        2: (Decimal("50.000050"), 60_000),
        3: (0, 72_000),
    }


def test_book_utilisation_counts_annual_loans(run):
    counts_by_book = {1: (23, 40), 2: (4, 5), 3: (3, 1), 4: (0, 2), 5: (1, 0)}
    books = [
        (book_id, "Título", [None, *range(num_copies)])
        for book_id, (_, num_copies) in counts_by_book.items()
    ]
    borrowed_book_ids = [
        book_id
        for book_id, (num_loans, _) in counts_by_book.items()
        for _ in range(num_loans)
    ]
    loans = [
        (loan_id, book_id, 1, "2023-06-01")
        for loan_id, book_id in enumerate(borrowed_book_ids)
    ]
    report_df = run("book_utilisation", libro=books, prestamo=loans)
    assert index_by_key(report_df, "libroid", "available", "use_pct", "use_level") == {
        1: (17, 58, "Medio"),
        2: (1, 80, "Medio"),
        3: (-2, 300, "Alto"),
        4: (2, 0, "Bajo"),
    }


def test_late_and_payable_fines(run):
    loans = [
        make_late_loan(1, 2),
        make_late_loan(2, 95),
        make_late_loan(3, 96),
        make_late_loan(4, 96, borrower=2),
    ]
    loans += [
        make_late_loan(5, 0),
        make_late_loan(6, 96, borrower=3),
        make_late_loan(7, 96, book=404),
    ]
    tables = {"prestamo": loans, "cliente": STUDENTS, "libro": [(1,)]}
    assert values(
        run("late_fines", **tables), "prestamoid", "days_late", "fine", "net_fine"
    ) == [
        (1, 0, None, None),
        (2, 3, 101, 50),
        (3, 4, 900, 450),
        (4, 4, 900, 0),
    ]
    assert index_by_key(run("payable_fines", **tables), "prestamoid", "net_fine") == {
        2: 50,
        3: 450,
    }


OVERLAPPING_BANDS = [("valor_multa_prestamo", 3, None, None, 7, 9)]


@pytest.mark.parametrize(
    ("name", "parameters"),
    [
        ("late_fines", {}),
        ("payable_fines", {}),
        ("fines_by_programme", {}),
        ("student_fine_statements", {}),
        ("stream_late_fines", {}),
        ("overdue_loans", {"at": datetime(2023, 5, 9)}),
    ],
)
def test_overlapping_fine_bands_fail_only_when_reported_loan_matches_both(
    run, name, parameters
):
    def run_report(*loans):
        return run(
            name,
            parameters,
            OVERLAPPING_BANDS,
            prestamo=loans,
            cliente=STUDENTS,
            libro=[(1,)],
        )

    later_due_date = datetime(2023, 8, 1)
    excluded_loan = (2, 1, 3, None, later_due_date, later_due_date + timedelta(days=7))
    run_report(make_late_loan(1, 96), excluded_loan).collect()
    with pytest.raises(
        PySparkException, match="7 matches several valor_multa_prestamo bands"
    ):
        run_report(make_late_loan(1, 7 * 24 + 5, borrower=2)).collect()


def test_loyalty_tiers_group_companies_by_name(run):
    companies = [(1, "Sur"), (2, "Sur"), (3, "sur"), (4, ""), (5, None)]
    engagements = [
        (None, company_id, 1) for company_id in (1, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 4, 5)
    ]
    tables = {"empresa": companies, "asesoria": engagements}
    assert values(
        run("company_loyalty", **tables), "nomempresa", "engagements", "tier"
    ) == [
        ("Sur", 6, "CLIENTE PREMIUM"),
        ("sur", 5, "CLIENTE"),
        (None, 2, "CLIENTE"),
    ]
    audit_df = run("company_name_audit", **tables)
    assert index_by_key(audit_df, "nomempresa", "premium_by_merger") == {
        "Sur": True,
        None: False,
    }
