"""Synthetic test data for a small city, with deliberately malformed strings and boundary values."""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from fleetmeter.sources.schemas import TRIPS_SCHEMA
from tests.data import update, make_delete_update

FIRST_DAY = datetime(2022, 12, 25)
LAST_DAY = datetime(2023, 5, 31)
QUIET_DAYS = {date(2023, 2, 9), date(2023, 2, 10), date(2023, 4, 3)}
HOLIDAYS = {
    date(2021, 12, 25): "Hearth Day",
    FIRST_DAY.date(): " hearth day\xa0",
    date(2023, 2, 9): "Lantern Day",
    date(2023, 3, 12): "Fête de l'Écluse",
    date(2023, 3, 13): "Rivers, Roads",
    date(2023, 5, 9): "rivers, roads ",
    date(2023, 7, 1): "Rivers, Roads",
    date(2023, 12, 25): "Hearth Day",
}
PADDING = [""] * 12 + [" ", "\t", "\xa0", "\u2003\n", "\u3000", "\x85"]
COMPANIES = [
    *(
        None,
        "",
        "***",
        "霧丘タクシー",
        "- Blue Cab",
        "Blue Cab",
        "blue cab.",
        "Blue Cob",
        "BlueCobs",
        "Blüe Cab",
    ),
    *(
        "Star 1",
        "Star 12",
        "Stra 1",
        "Z",
        "Long" * 300 + "A",
        "Long" * 300 + "B",
        "Long" * 300 + "CD",
    ),
]
PAYMENTS = [
    "Cash",
    "Credit Card",
    "CREDIT CARD",
    "credit card",
    "Mobile",
    "Unknown",
    "",
    " ",
    None,
]
AREAS = [1, 1, 1, 2, 2, 3, 4, 0, 99, None]
TRACTS = [11, 11, 12, 21, 22, 31, None, None]
# Break and trip durations in seconds, around the 4, 8 and 12 hour thresholds.
BREAK_SECONDS = [
    0,
    0,
    -300,
    600,
    3600,
    7200,
    10800,
    10860,
    14400,
    14459.5,
    14460,
    28799,
    28800,
    50000,
    300000,
]
DURATION_SECONDS = [
    600,
    600,
    900,
    900,
    1500,
    1500.5,
    1501,
    3600,
    7200,
    0,
    -0.5,
    -20000,
    43200,
    43260,
    None,
    None,
]


def _generate_trip(
    rng: Random, trip_index: int, taxi: int, start: datetime, duration: float | None
) -> dict:
    def add_padding(text: str | None) -> str | None:
        return text and rng.choice(PADDING) + text + rng.choice(PADDING)

    def maybe_inject(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.04 else default

    charges = maybe_inject(
        [
            (0.1, 0.2, 0, -0.3),
            (None,) * 4,
            (-5, 0, 0, 0),
            (0, 0, 0, 9.5),
            (-2, 2, 0, 1),
            (90_000_000.75, 0, 0, 0),
        ],
        (
            rng.randrange(13, 90) / 4,
            rng.choice([0, None, 0.1, 2.2, 3.35]),
            rng.choice([None, 0, 1.9]),
            0,
        ),
    )
    fare, tips, tolls, extras = (
        (0, charges[1], charges[2], charges[0]) if taxi == 3 else charges
    )
    return {
        "unique_key": maybe_inject(
            [None, "", "\u2003 ", f"k{trip_index - 1}", f"k{trip_index // 2}"],
            add_padding(f"k{trip_index}"),
        ),
        "taxi_id": maybe_inject(
            [None, " ", "taxi-0", f"TAXI-{taxi}"], add_padding(f"taxi-{taxi}")
        ),
        "trip_start_timestamp": maybe_inject([None], start),
        "trip_end_timestamp": (
            None
            if duration is None or taxi == 4
            else start + timedelta(seconds=duration)
        ),
        "trip_seconds": maybe_inject(
            [None, -60, 0, 30, 31, 86399], rng.choice([600, 660, 900, 1200])
        ),
        "trip_miles": {1: None, 2: 0}.get(
            taxi, rng.choice([None, 0, -1, 0.1, 1.99, 2, 9.99, 10, 1710])
        ),
        "pickup_census_tract": rng.choice(TRACTS),
        "dropoff_census_tract": rng.choice([*TRACTS, 41]),
        "pickup_community_area": rng.choice(AREAS),
        "dropoff_community_area": rng.choice([*AREAS, 5]),
        "fare": fare,
        "tips": tips,
        "tolls": tolls,
        "extras": extras,
        "trip_total": maybe_inject(
            [None],
            round(sum(filter(None, charges)) + rng.choice([0, 0, 0.01, -0.01, 0.5]), 2),
        ),
        "payment_type": add_padding(rng.choice(PAYMENTS)),
        "company": (
            None
            if taxi == 5
            else add_padding(
                maybe_inject(COMPANIES, COMPANIES[(taxi + start.month // 3) % 8])
            )
        ),
        "pickup_latitude": rng.choice([None, 38.25]),
        "pickup_location": add_padding(rng.choice([None, "", "POINT (-101.25 38.25)"])),
    }


def generate_edge_case_trips(rng: Random, n_taxis: int = 12) -> list[dict]:
    """Generate five months of trips with ties, overlaps, duplicate rows and keys, and a clone of the last taxi."""
    trips = []
    for taxi in range(n_taxis):
        start = FIRST_DAY + timedelta(hours=6, days=taxi * 5)
        last_day = LAST_DAY - timedelta(days=100 if taxi == 6 else 0)
        while start.date() <= last_day.date():
            # The last four taxis rarely take long breaks, so they qualify as overworked.
            continues_shift = taxi >= n_taxis - 4 and rng.random() < 0.8
            duration = 900 if continues_shift else rng.choice(DURATION_SECONDS)
            for _ in range(
                rng.choice([1] * 9 + [3]) * (start.date() not in QUIET_DAYS)
            ):
                trips.append(_generate_trip(rng, len(trips), taxi, start, duration))
            start += timedelta(
                seconds=max(duration or 0, 0)
                + (10_000 if continues_shift else rng.choice(BREAK_SECONDS))
            )
    trips += [
        {
            **row,
            "taxi_id": "twin",
            "unique_key": row["unique_key"] and row["unique_key"].replace("k", "t"),
        }
        for row in trips
        if (row["taxi_id"] or "").strip() == f"taxi-{n_taxis - 1}"
    ]
    trips += rng.sample(trips, 40)
    for row in rng.sample(trips, 40):
        trips.append(
            {
                **row,
                "tolls": row["tolls"] or None,
                "taxi_id": row["taxi_id"] and f" {row['taxi_id']}",
            }
        )
    rng.shuffle(trips)
    return trips


def generate_edge_case_updates(rng: Random, trips: list[dict]) -> list[dict]:
    """Generate new, late, corrected, voided and deleted trips, with multiple messages per key and redeliveries."""
    existing_trips = rng.sample(trips, 60)
    update_ids = rng.sample(range(10_000), 300)
    messages = []
    for update_id in update_ids:
        received_at = LAST_DAY + timedelta(days=1, minutes=45 * rng.randrange(100))
        row = rng.choice(existing_trips)
        delay = timedelta(
            seconds=rng.choice([-90, 59, 600, 900, 86400, 86400.5, 900000])
        )
        changes = [
            _generate_trip(
                rng,
                100_000 + update_id % 150,
                rng.randrange(14),
                received_at - delay,
                rng.choice(DURATION_SECONDS),
            ),
            {**row, "tips": 7.0},
            {**row, "taxi_id": "taxi-6"},
            {
                **row,
                "trip_start_timestamp": LAST_DAY - timedelta(days=update_id % 9),
                "trip_end_timestamp": None,
            },
            {**row, "trip_seconds": 0},
        ]
        if rng.random() < 0.15:
            messages.append(
                make_delete_update(
                    update_id, received_at, rng.choice([row["unique_key"], "unknown"])
                )
            )
        else:
            messages.append(
                update(update_id, received_at, rng.choices(changes, [5, 1, 1, 1, 1])[0])
            )
    return messages + rng.sample(messages, 30)


def to_csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_trip_csv_lines(rng: Random, trips: list[dict]) -> list[str]:
    lines = [
        to_csv_line(row.get(name) for name in TRIPS_SCHEMA.names).replace("\n", " ")
        for row in rng.sample(trips, 80)
    ]
    malformed_lines = [
        lines[0][:60],
        lines[1] + ",extra",
        lines[2] + '"open',
        lines[3].replace(":", "."),
        " ",
    ]
    return [",".join(TRIPS_SCHEMA.names), "", *lines, lines[5], *malformed_lines]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    trips = generate_edge_case_trips(rng)
    holiday_lines = [
        *(
            "holiday_date,holiday_name",
            "",
            "2024-01-01,Turning Day",
            "2024-01-01,Turning Day",
            "2024-02-30,No Day",
        ),
        *(
            '2024-03-01," Rivers, ""Roads"" "',
            "2024-04-01",
            "2024-04-02,",
            "2024-04-03,A,B",
            "2024-4-4,Short Date",
        ),
    ]
    enrolments = [
        (" taxi-0", "control", date(2023, 3, 1)),
        ("taxi-0", "coached", date(2023, 3, 1)),
        ("taxi-1", "control", date(2023, 5, 31)),
        ("taxi-2", "coached", date(2023, 4, 1)),
        ("taxi-2", "control", date(2022, 11, 30)),
        ("taxi-3", "Coached", date(2023, 3, 1)),
        ("taxi-7", "control", date(2023, 3, 15)),
        ("taxi-8", "coached", None),
        ("unknown", "coached", date(2023, 3, 1)),
        ("\t", "control", date(2023, 3, 1)),
    ]
    return {
        "taxi_trips": trips,
        "trip_updates": generate_edge_case_updates(rng, trips),
        "trip_csv_lines": [
            {"line_id": line_id, "file_name": f"export-{line_id % 2}.csv", "line": line}
            for line_id, line in enumerate(_generate_trip_csv_lines(rng, trips))
        ],
        "holidays": [
            {"holiday_date": day, "holiday_name": name}
            for day, name in HOLIDAYS.items()
        ],
        "holiday_csv_lines": [
            {"line_id": line_id, "line": line}
            for line_id, line in enumerate(holiday_lines)
        ],
        "community_areas": [
            {
                "community_area": area,
                "area_name": f"Area {area}",
                "district": "North" if area % 2 else "South",
                "latitude": 38 + area / 50,
                "longitude": -101 - area % 3 / 50,
            }
            for area in range(1, 7)
        ],
        "pilot_taxis": [
            dict(zip(("taxi_id", "pilot_group", "enrolled_on"), entry))
            for entry in enrolments
        ],
    }
