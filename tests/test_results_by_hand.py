"""Test jobs against hand-computed results, using synthetic rows with ties, nulls and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallyhouse.cli import JOBS
from tests.support import assert_rows_equal, write_files, write_table

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
DEC = date(2023, 12, 1)
JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB_2 = date(2024, 2, 2)
OPEN_END = datetime(9999, 1, 1)


def at(day: date, *time_parts: int) -> datetime:
    return datetime(day.year, day.month, day.day, *time_parts)


def lines(folder: str, name: str, *data_lines: str) -> list[tuple]:
    return [
        (folder, name, line_no, line)
        for line_no, line in enumerate(["HEADER", *data_lines], 1)
    ]


def make_store_line(
    customer_id: str,
    name: str,
    order_date: str,
    product_name: str,
    sales: str,
    profit: str,
) -> str:
    return f"1,o,{order_date},,,{customer_id},{name},,,,,,,,Desk,,{product_name},{sales},1,0,{profit}"


TABLES = {
    "calendrier id_date date_complete": [
        (n, at(day, 9)) for n, day in enumerate([JAN_30, JAN_31, FEB, FEB_2], 1)
    ],
    "services id_service nom_service categorie": [
        (1, "Store", "Data"),
        (1, "Old", None),
        (2, "Queue", None),
        (3, "", ""),
    ],
    "localisation id_localisation nom_az": [(1, "Quay"), (2, "Hill"), (3, None)],
    "utilisateurs_dynamique id_utilisateur pays_utilisateur date_debut date_fin est_actif": [
        (1, "FR", at(DEC), at(JAN_31), "N"),
        (1, "DE", at(JAN_31), OPEN_END, "Y"),
        (2, "DE", at(FEB, 0, 0, 1), OPEN_END, "Y"),
        (3, "IT", at(DEC), OPEN_END, "y"),
    ],
    "facturation id_utilisateur id_service id_localisation id_date total_brut quantite_consommee": [
        (1, 1, 1, 1, "10", "1"),
        (1, 2, 1, 2, "5,5", "-1"),
        (2, 2, 2, 3, "4,5", "2"),
        (2, 1, 2, 2, "x", "3,000"),
        (3, 1, 3, 3, ",25", None),
        (None, 3, 1, 4, "-1", "1"),
    ],
    "actifs id_service id_localisation id_ressource id_date cout_total cout_theorique_max cout_electricite cout_materiel": [
        (1, 1, 7, 1, "2", "1", "1", "x"),
        (1, 1, 7, 2, "4", "3,99", "2", "1"),
        (1, 1, 7, 3, "6", "1", None, None),
        (2, 1, 7, 4, "8", "8", None, None),
        (2, 2, 8, 1, "3", "1", None, None),
        (2, 2, 8, 2, None, "1", None, None),
    ],
    "file_lines folder file_name line_no line": [
        *lines(
            "warehouse",
            "incident.csv",
            "1,1,1,2,7,1,1,1,9,0,9,0,9,0,9",
            "1,1,1,1,7,1,1,1,3,0,1,5,,5,4",
            "2,1,1,2,7,1,1,1,5,0,0,0,0,0,",
            "3,1,1,2,8,1,1,1,5,0,0,2",
        ),
        *lines(
            "warehouse",
            "monitoring.csv",
            *(f"1,7,1,1,1,1,{cpu},,,,Y,,,," for cpu in (19, 20, 0, 81, "")),
        ),
        *lines(
            "warehouse",
            "facturation.csv",
            *(f"1,1,1,1,1,{gross}" + ",1,0" * 5 for gross in ("2,75", "-1,5", "9")),
        ),
        *lines(
            "store",
            "superstore.csv",
            make_store_line("c1", "Ann", "1/2/2024", "lamp", "1.5", "2"),
            make_store_line("c2", "Ann", "1/2/2024", '"size,7,cm"', "2", "x"),
            make_store_line("c1", "", "01/02/2024", '"lamp, red"', "-4", "-2"),
        ),
    ],
    "export_lines folder file_name line_no line": [
        *lines(
            "warehouse",
            "intervention.csv",
            "5,1,7",
            "05,1,8",
            "6,1,",
            "6,3,8",
            "6,9,8",
            ",2,7",
        ),
        *lines(
            "warehouse",
            "utilisateurs_statique.csv",
            "1,,,,,,,,2024-01-01 00:00:00",
            "01,,,,,,,,2023-12-31 23:59:59",
            "4,,,,,,,,2023-12-01 00:00:00",
            "2,,,,,,,,2024-02-29 10:00:00",
            "3,,,,,,,,2023-12-05",
        ),
    ],
    "superstore row_id order_id customer_id customer_name product_id profit": [
        (1, "o1", "c1", "Ann", "a", D(5)),
        (2, "o1", "c2", None, "b", D(5)),
        (3, "o2", None, "Bo", "a", D(9)),
        (4, "o2", None, "Bo", "b", D(-4)),
        (5, "o2", "c3", "Cy", "b", None),
        (6, "o3", "c4", "Di", "c", D("5.0001")),
    ],
    "passages stop_name line mode departure_ts": [
        *[("OCCITANIE", 1, "tram", at(JAN_31, 23, 59, 59))] * 2,
        ("OCCITANIE", None, "bus", at(FEB)),
        ("OCCITANIE", 1, "Tram", at(FEB)),
        ("Gare", 2, "tram", None),
        ("Gare", 2, "tram", at(FEB)),
        (None, 2, "bus", at(FEB)),
    ],
    "taxi_zones zone_id zone_name": [(1, "Quay"), (2, None)],
    "taxi_trips pickup_ts passenger_count trip_distance pickup_zone dropoff_zone payment_type fare_amount tip_amount": [
        (at(JAN_31, 23, 59, 59), 2, D(1), 1, 2, 4, D(10), D(2)),
        (at(JAN_31, 8), 2, D(2), 1, 2, 1, D(20), None),
        (at(JAN_30, 8), 2, None, 1, 1, None, D(30), D(0)),
        (at(JAN_30, 23), 1, D(6), 2, 1, 2, None, D(9)),
        (at(FEB), None, None, 9, None, 4, D(100), D(5)),
        (None, 3, None, None, 9, 4, None, None),
    ],
}

EXPECTED = {
    "join_star": [
        (1, 1, 1, JAN_30, "DE", "Store", "Quay", 10),
        (1, 2, 1, JAN_31, "DE", "Queue", "Quay", D("5.5")),
        (2, 2, 2, FEB, "DE", "Queue", "Hill", D("4.5")),
        (2, 1, 2, JAN_31, "DE", "Store", "Hill", None),
    ],
    "revenue_by_country_as_billed": [
        ("FR", JAN, 1, 10),
        ("DE", JAN, 1, D("5.5")),
        ("IT", FEB, 1, D("0.25")),
        (None, FEB, 2, D("3.5")),
    ],
    "active_user_revenue_share": [
        (1, "DE", D("15.5"), 1, 0.775),
        (2, "DE", D("4.5"), 2, 1.0),
    ],
    "top_services_per_country": [("DE", 1, "Queue", 10), ("DE", 2, "Store", 10)],
    "service_margin_by_month": [
        ("Store", JAN, 10, 6, 4),
        ("Store", FEB, D("0.25"), 6, D("-5.75")),
        ("Queue", JAN, D("5.5"), 3, D("2.5")),
        ("Queue", FEB, D("4.5"), 8, D("-3.5")),
    ],
    "revenue_rollup": [
        (3, 2024, 1, "Data", 1, 10, 1),
        (3, 2024, 1, None, 1, D("5.5"), 1),
        (3, 2024, 2, "Data", 1, D("0.25"), 1),
        (3, 2024, 2, None, 2, D("3.5"), 1),
        (2, 2024, 1, None, 2, D("15.5"), 1),
        (2, 2024, 2, None, 3, D("3.75"), 2),
        (1, 2024, None, None, 5, D("19.25"), 3),
        (0, None, None, None, 5, D("19.25"), 3),
    ],
    "cost_breakdown_by_zone": [
        ("Quay", "electricite", 3, 0.75),
        ("Quay", "materiel", 1, 0.25),
        *[("Quay", component, 0, 0.0) for component in ("maintenance", "personnel")],
        *[
            ("Hill", component, 0, None)
            for component in ("electricite", "maintenance", "materiel", "personnel")
        ],
    ],
    "resource_cost_overruns": [(7, JAN_30, FEB, 3, D("6.01"))],
    # The daily costs 2, 4, 6, 8 extrapolate linearly to 10, 12, ... 68.
    "zone_cost_forecast": [("Quay", 4, 2.0, 1170.0)],
    "user_cost_chargeback": [
        (1, JAN, 1, 1.5),
        (2, JAN, 1, 4.5),
        (None, JAN, 1, 3.0),
        (2, FEB, 1, 8.0),
        (None, FEB, 1, 6.0),
    ],
    "user_cohort_retention": [
        (DEC, JAN, 2, 1, 0.5, D("15.5")),
        (FEB, JAN, 1, 1, 1.0, 0),
        (FEB, FEB, 1, 1, 1.0, D("4.5")),
    ],
    "support_agent_workload": [
        (5, 1, 0, 0.5, 1.5),
        (6, 2, 1, 1.5, 1.5),
        (None, 1, 0, 1.0, 5.0),
    ],
    "incident_cost_by_zone": [("Quay", 1, 0, 4, 5, 1), ("Hill", 2, 1, 2, 5, 1)],
    "idle_resource_costs": [(7, 4, 0.5, 20, 10.0)],
    "resource_usage_and_incidents": [(7, 4, 30.0, 81, 2), (8, 0, None, None, 1)],
    "lost_cents_audit": [(1, 2, D("1.25"), 1, D("0.25"))],
    "profit_by_customer": [("c1", 0)],
    "sales_by_customer_name": [("Ann", D("3.5")), ("", -4)],
    "sales_by_category_date": [
        ("Desk", "1/2/2024", D("3.5")),
        ("Desk", "01/02/2024", -4),
    ],
    "shifted_field_audit": [("Desk", 3, 1, 1, D("-0.5"), D("8.5"))],
    "sort_customers_by_profit": [
        (1, "c4", "Di", D("5.0001")),
        (2, "c1", "Ann", 5),
        (3, "c2", None, 5),
        (4, None, "Bo", 5),
    ],
    "topk_customers_by_profit": [
        (1, "c4", "Di", D("5.0001")),
        (2, "c1", "Ann", 5),
        (3, "c2", None, 5),
    ],
    "topk_rows_by_profit": [
        (1, 3, "o2", None, "a", None, 9),
        (2, 6, "o3", "c4", "c", None, D("5.0001")),
        (3, 1, "o1", "c1", "a", None, 5),
    ],
    "products_bought_together": [("a", "b", 2, 1.5)],
    "transit_stop_hourly": [(1, JAN_31, 23, 2), (None, FEB, 0, 1)],
    "transit_daily_by_mode": [
        ("OCCITANIE", JAN_31, 2, 0),
        ("OCCITANIE", FEB, 0, 1),
        ("Gare", FEB, 1, 0),
    ],
    "transit_top_tram_stops": [(1, "Gare", 2), (2, "OCCITANIE", 2)],
    "transit_top_bus_stops": [(1, "OCCITANIE", 1)],
    "transit_top_stops": [(1, "OCCITANIE", 3), (2, "Gare", 2)],
    "taxi_peak_hours": [(8, 2, 1), (23, 2, 1), (0, 1, 3)],
    "taxi_busiest_days": [(JAN, 1, JAN_30, 2), (JAN, 2, JAN_31, 2), (FEB, 1, FEB, 1)],
    "taxi_top_payment_by_day": [(JAN_30, 2, 1), (JAN_31, 1, 1), (FEB, 4, 1)],
    "taxi_top_zones": [
        ("pickup", 1, 1, "Quay", None, None, 3),
        ("pickup", 2, 2, None, None, None, 1),
        ("dropoff", 1, 1, "Quay", None, None, 2),
        ("dropoff", 2, 2, None, None, None, 2),
    ],
    "taxi_two_passenger_share": [(6, 3, 0.5, False)],
    "taxi_tip_percentage": [(3, 5.0)],
    "taxi_avg_distance": [(3, 3.0)],
    "taxi_fare_mean_median": [(4, 40.0, 25.0)],
    "taxi_disputes_by_day": [(JAN_30, 0), (JAN_31, 1), (FEB, 1)],
    "taxi_zone_flows": [
        (1, 2, 2, 2 / 3, 1.5, 15.0),
        (1, 1, 1, 1 / 3, None, 30.0),
        (2, 1, 1, 1.0, 6.0, None),
    ],
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    source = tmp_path_factory.mktemp("by_hand")
    for table_spec, rows in TABLES.items():
        name, *columns = table_spec.split()
        write_table(
            source, name, [dict(zip(columns, row, strict=True)) for row in rows]
        )

    def assert_job_result(name: str) -> None:
        assert_rows_equal(
            JOBS[name](spark, source, **({"k": 3} if name.startswith("topk") else {})),
            EXPECTED[name],
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(assert_job_result, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(comparisons, name):
    comparisons[name].result()


def test_coverage_reports_reason_for_each_excluded_join_key(spark, source):
    write_files(
        source,
        {
            "customers.tbl": ["1|Ann|", "2|Bo|", "3||x|", "3||y|"],
            "orders.tbl": ["9|01|", "9|3|", "9|4|"],
        },
    )
    expected = [(2, "no_orders", 1, 0), (3, "no_name", 2, 1), (4, "no_customer", 0, 1)]
    assert_rows_equal(JOBS["customer_order_coverage"](spark, source), expected)
