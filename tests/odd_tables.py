"""Small synthetic tables of edge-case values, including intentionally malformed lines.

Values are sampled from short lists so that ties, duplicates, offsetting amounts and key collisions are frequent.
"""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache

LABELS = [
    "a",
    "a ",
    " a",
    "A",
    "b",
    "a-b",
    "Z",
    "10",
    "2",
    "é",
    "e\u0301",
    "ｚ",
    "𝔵",
    "",
    "x,y",
    'say "hi"',
    '"',
]
KEYS = ["1", "01", "2", "3", "4", "5", "6", "7", "9" * 18] * 4 + [
    "",
    "-1",
    " 1",
    "1.0",
    "9" * 19,
    "١",
]
NUMBERS = ["5", "-5", "0", "1.5", "-1.50", "007.25", "999999999999.99"] * 5
NUMBERS += [
    "0.125",
    "1.23456",
    "",
    ".5",
    "5.",
    "+5",
    " 5",
    "1e3",
    "NaN",
    "abc",
    "1234567890123",
    "5\u2028",
]
AMOUNTS = ["5", "-5", "0", "1,5", "-1,50", ",07", "-,5", "12,05", "999999999999,99"] * 3
AMOUNTS += [
    None,
    "",
    ",",
    "5,",
    "1.5",
    "1,234",
    "+5",
    " 5",
    "5\n",
    "-",
    "1234567890123",
    "1,2,3",
]
EXPORT_DAYS = [
    date(2024, 6, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
]
CALENDAR_DAYS = [
    date(2024, 12, 27) + timedelta(days)
    for days in (*range(9), 8, 10, 11, 12, 140, 400)
]


@cache
def odd_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return edge-case rows in arbitrary order, keyed by input table name."""
    rng = random.Random(seed)
    tables = {
        "text_lines": _generate_text_lines(rng),
        "file_lines": _generate_file_lines(rng),
        "superstore": _generate_superstore(rng),
        **_generate_warehouse_tables(rng),
        "passages": _generate_passages(rng),
        **_generate_taxi_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"export_lines": _generate_export_lines(rng)}


def _generate_rows(rng: random.Random, n_rows: int, **columns) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in columns.items()}
        for _ in range(n_rows)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)


def _to_nullable_decimals(*values: str) -> list[Decimal | None]:
    return [None, *map(Decimal, values)]


def _generate_text_lines(rng: random.Random) -> list[dict]:
    tokens = [
        "Apple",
        "APPLE",
        "pear",
        "Éclair",
        "open-source",
        "$5+10",
        "𝔵" * 4,
        "𝔵" * 5,
        "Жизнь",
        "no\xa0break",
    ]
    tokens += LABELS
    separators = [" "] * 8 + [
        "\t",
        "\x0b",
        "\x0c",
        "  ",
        "。",
        "’",
        "_",
        "\u2028",
        "\x85",
        "\x1c",
    ]
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line": rng.choice(["", " "]) + "".join(words),
        }
        for name, n_lines in {
            "long.txt": 150,
            "with space.txt": 30,
            "short.txt": 1,
        }.items()
        for line_no in range(1, n_lines + 1)
        for words in [
            [
                rng.choice(tokens) + rng.choice(separators)
                for _ in range(rng.randrange(9))
            ]
        ]
    ]


def _generate_file_lines(rng: random.Random) -> list[dict]:
    choice = rng.choice
    us_dates = ["1/2/2024", "01/02/2024", "2/29/2024", "12/31/9999", ""] * 4
    us_dates += [
        "2/29/2023",
        "13/1/2024",
        "1/2/24",
        "001/2/2024",
        "1/1/0000",
        "1/2/2024 ",
        "b-c",
    ]
    iso_dates = ["2024-02-29", "2023-01-02", ""] * 4 + [
        "2023-02-29",
        "2023-1-2",
        "0000-01-01",
        "2023-01-02T",
    ]
    fractional_parts = ["5", "05", "50"] * 8 + ["", "125", "1234", "12345", "x", "-5"]

    def maybe_quote(value: str) -> str:
        needs_quotes = "," in value or '"' in value or rng.random() < 0.1
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes and rng.random() < 0.99
            else value
        )

    def make_store_line() -> str:
        values = [
            choice(KEYS),
            choice(LABELS[5:]),
            choice(us_dates),
            choice(us_dates),
            *rng.choices(LABELS, k=13),
        ]
        return ",".join(map(maybe_quote, values + rng.choices(NUMBERS, k=4)))

    def make_customer_line() -> str:
        key = choice([*KEYS, "20", "21", "22"])
        name = "" if key == "7" else choice(LABELS)
        return "|".join(
            [
                key,
                name,
                choice(LABELS),
                choice(KEYS),
                "",
                choice(NUMBERS),
                *rng.choices(LABELS, k=2),
                "",
            ]
        )

    def make_order_line() -> str:
        values = [
            choice(KEYS),
            choice([*KEYS, "30", "31"]),
            "O",
            choice(NUMBERS),
            choice(iso_dates),
            "",
            "desk",
            choice(KEYS),
        ]
        return "|".join([*values, choice(LABELS), ""])

    def make_comma_decimals(n: int) -> list[str]:
        integer_parts = rng.choices(
            ["12", "-3", "", "-", "0", "7"] * 4 + ["x", "1" * 13], k=n
        )
        return [
            part if rng.random() < 0.08 else f"{part},{choice(fractional_parts)}"
            for part in integer_parts
        ]

    def make_asset_line() -> str:
        cost_components = rng.choices([0, 100, 200, 500, 50, 150, 105, 220, -100], k=4)
        cents = [
            sum(cost_components) + choice([0, 0, 0, 2, -2, 3]),
            *cost_components,
            choice([500, 550]),
        ]
        amounts = [
            re.sub(r"(\b0)?[.]", ",", f"{Decimal(value) / 100:f}") for value in cents
        ]
        return ",".join(
            rng.choices(KEYS, k=4) + choice([amounts, amounts, make_comma_decimals(6)])
        )

    def maybe_corrupt(line: str) -> str:
        truncated = line[: rng.randrange(len(line) + 1)]
        return choice(
            [line] * 25 + ["", " \t", ",,,", truncated, f"{line},1|1\t1", f"{line},"]
        )

    line_factories = {
        "store/superstore_1.csv": make_store_line,
        "store/Superstore_2.csv": make_store_line,
        "join/customers.tbl": make_customer_line,
        "join/orders_of_customers.tbl": make_customer_line,
        "join/orders.tbl": make_order_line,
        "join/Backlog.tbl": make_order_line,
        "warehouse/facturation.csv": lambda: ",".join(
            rng.choices(KEYS, k=5) + make_comma_decimals(6)
        ),
        "warehouse/actifs_1.csv": make_asset_line,
        "warehouse/actifs_2.csv": make_asset_line,
        "warehouse/incident.csv": lambda: ",".join(
            [*rng.choices([*KEYS, "40"], k=8), *make_comma_decimals(3), "4"]
        ),
        "warehouse/incident_monitoring.csv": lambda: ",".join(
            [*rng.choices(KEYS, k=8), ",,Y,60,-4,,"]
        ),
        "warehouse/notes.txt": make_order_line,
        "ledger/totals.tsv": lambda: f"{choice(LABELS)}\t{choice(NUMBERS)}"
        + choice(["", "", "\t\t"]),
    }
    return [
        {
            "folder": path.split("/")[0],
            "file_name": path.split("/")[1],
            "line_no": line_no,
            "line": maybe_corrupt(make_line()),
        }
        for path, make_line in line_factories.items()
        for line_no in range(1, 151)
    ]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    choice = rng.choice
    timestamps = [
        "2024-12-31 23:59:59",
        "2025-01-01 00:00:00",
        "2025-03-09 02:30:00",
        "2023-02-29 00:00:00",
        "2020-01-01",
    ]
    timestamps += [
        "",
        "0000-01-01 00:00:00",
        "2020-01-01T00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 00:00:00.5",
    ]
    line_factories = {
        "intervention.csv": lambda: ",".join(
            rng.choices(KEYS[1:7] * 4 + KEYS[-6:], k=choice([2, 3, 3, 3, 4]))
        ),
        "utilisateurs_statique.csv": lambda: choice(KEYS)
        + "," * choice([7, 8, 8, 8, 9])
        + choice(timestamps),
    }
    return [
        {
            "folder": "warehouse",
            "file_name": name,
            "line_no": line_no,
            "line": make_line(),
        }
        for name, make_line in line_factories.items()
        for line_no in range(1, 101)
    ]


def _generate_superstore(rng: random.Random) -> list[dict]:
    labels = [None, *LABELS]
    dates = [None, date(2024, 1, 1), date(2024, 1, 31), date(2025, 1, 2)]
    amounts = _to_nullable_decimals("5", "-5", "0", "1.2345", "99999999999999.9999")
    rows = _generate_rows(
        rng,
        250,
        **dict.fromkeys(
            ["order_id", "customer_id", "product_id", "product_name"], labels
        ),
        **dict.fromkeys(["customer_name", "state", "category"], [None, "", "a", "A"]),
        **dict.fromkeys(["order_date", "ship_date"], dates),
        **dict.fromkeys(["sales", "quantity", "profit"], amounts),
    )
    return _with_duplicates(
        rng, [{"row_id": index - 5, **row} for index, row in enumerate(rows)]
    )


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[dict]]:
    dimension_ids = range(1, 9)
    ids = [None, *range(11)]
    names = [None, None, "", *LABELS[:6], "𝔵", "ｚ"]
    foreign_keys = {
        "id_service": ids,
        "id_localisation": ids,
        "id_date": [None, *range(len(CALENDAR_DAYS) + 1)],
    }
    billing = _generate_rows(
        rng,
        500,
        **foreign_keys,
        id_utilisateur=[*ids, *range(20, 90)],
        total_brut=AMOUNTS,
        total_taxe=["0", ",01", ",02", None],
        remise=["0", "0", "x"],
        total_net=["5", "1,5"],
        date_export=EXPORT_DAYS,
    )
    billing += _generate_rows(
        rng,
        400,
        **foreign_keys,
        id_utilisateur=ids,
        total_brut=AMOUNTS,
        date_export=EXPORT_DAYS,
    )
    billing += [
        {
            "id_utilisateur": 99,
            "id_service": 99,
            "id_date": 1,
            "total_brut": gross,
            "date_export": day,
        }
        for gross, day in (("7", EXPORT_DAYS[0]), ("-7,00", EXPORT_DAYS[-1]))
    ]
    for index, row in enumerate(billing):
        row["quantite_consommee"] = ["1", "-1", ",125", "2,5", "0,0001", None, "0"][
            index % 7
        ]
    cost_columns = [
        "cout_total",
        "cout_electricite",
        "cout_maintenance",
        "cout_materiel",
        "cout_personnel",
    ]
    amounts = dict.fromkeys([*cost_columns, "cout_theorique_max"], AMOUNTS)
    assets = _generate_rows(
        rng, 500, **foreign_keys, id_ressource=ids, **amounts, date_export=EXPORT_DAYS
    )
    midnights = [
        datetime.combine(day, datetime.min.time()) for day in CALENDAR_DAYS[1::3]
    ]
    timestamps = [None, datetime(2020, 1, 1), *midnights]
    timestamps += [timestamp + timedelta(microseconds=1) for timestamp in midnights[:2]]
    users = _generate_rows(
        rng,
        70,
        id_utilisateur=dimension_ids,
        secteur_activite=[None, "", "s"],
        pays_utilisateur=names,
        date_debut=timestamps,
        date_fin=[*timestamps, datetime(9999, 12, 31, 23, 59)],
        est_actif=["Y", "Y", "N", "y", "Y ", None],
        date_export=EXPORT_DAYS[1:3],
    )
    calendar = [
        {
            "id_date": date_id,
            "date_complete": datetime(*day.timetuple()[:3], 23, 59),
            "mois": rng.choice(names),
        }
        for date_id, day in enumerate(rng.sample(CALENDAR_DAYS, len(CALENDAR_DAYS)))
    ]
    services = _generate_rows(
        rng,
        14,
        id_service=dimension_ids,
        nom_service=names,
        categorie=[None, "", "c", "C"],
    )
    return {
        "facturation": _with_duplicates(rng, billing),
        "actifs": _with_duplicates(rng, assets),
        "utilisateurs_dynamique": _with_duplicates(rng, users),
        "services": [
            *services,
            {"id_service": 99, "nom_service": "cancels out"},
            {"id_service": 9, "nom_service": ""},
        ],
        "localisation": _generate_rows(
            rng, 14, id_localisation=dimension_ids, nom_az=names
        ),
        "calendrier": calendar,
    }


def _generate_passages(rng: random.Random) -> list[dict]:
    """Generate stop times, with some nulls, for transit lines chained by shared stops and two lines outside that chain."""
    stops = ["OCCITANIE", "occitanie", "", *[f"stop {index}" for index in range(20)]]
    start_times = [
        datetime(2025, 3, *time_parts)
        for time_parts in ((6, 6, 30), (6, 7), (6, 23, 30), (9, 2))
    ]
    travel_times = [
        timedelta(seconds=seconds)
        for seconds in (0, 0.25, 600, 1800, 1800.000001, 3600)
    ]
    rows = []
    for journey_id in range(90):
        line = rng.choice([0, 1, 2, 3, 4, 7, 8])
        departure_ts = rng.choice(start_times)
        for stop in rng.sample(stops[2 * line : 2 * line + 3], 3):
            row = {
                "stop_name": stop,
                "line": line,
                "departure_ts": departure_ts,
                "journey_id": journey_id,
            }
            row |= _generate_rows(
                rng, 1, mode=["tram", "bus"] * 4 + ["Tram", "navette"], direction=[0, 1]
            )[0]
            rows.append(
                {
                    name: value if rng.random() < 0.97 else None
                    for name, value in row.items()
                }
            )
            departure_ts += rng.choice(travel_times)
    return _with_duplicates(rng, rows)


def _generate_taxi_tables(rng: random.Random) -> dict[str, list[dict]]:
    zone_ids = [None, 1, 1, 2, 3, 4, 5, 6, 999]
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 45),
        datetime(2017, 12, 31, 23, 59, 59),
        datetime(2018, 4, 1),
    ]
    timestamps += [datetime(2018, 1, day, 3 * day - 3) for day in range(1, 7)]
    timestamps += [
        datetime(2018, 3, 11, 1, 59, 59, 999999),
        datetime(2018, 3, 11, 2, 30),
        datetime(2038, 5, 5),
    ]
    amounts = _to_nullable_decimals(
        "0", "-4.5", "2.51", "7", "7.5", "12", "500", "9999999999999999.99"
    )
    trips = _generate_rows(
        rng,
        500,
        pickup_ts=timestamps,
        passenger_count=[None, 0, 1, 2, 2],
        pickup_zone=zone_ids,
        dropoff_zone=zone_ids,
        payment_type=[None, 1, 2, 4, -1],
        **dict.fromkeys(["trip_distance", "fare_amount", "tip_amount"], amounts),
    )
    for trip in trips:
        duration_seconds = rng.choice([None, -1, 0, 59.5, 60, 700, 2400, 10800, 10801])
        if trip["pickup_ts"] and duration_seconds is not None:
            trip["dropoff_ts"] = trip["pickup_ts"] + timedelta(seconds=duration_seconds)
    zones = _generate_rows(
        rng, 7, zone_name=[None, "Quay"], latitude=[None, 1.5], longitude=[2.5]
    )
    return {
        "taxi_trips": _with_duplicates(rng, trips),
        "taxi_zones": [
            {"zone_id": zone_id, **zone} for zone_id, zone in enumerate(zones, 1)
        ],
    }
