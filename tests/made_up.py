"""Synthetic input tables covering the edge cases allowed in the real data.

All names, phone numbers and statements are fictitious.
"""

import random
from datetime import date, datetime, timedelta

from standpipe.sources.schemas import SCHEMAS

SOURCE_TYPES = ["river", "shared_tap", "tap_in_home", "tap_in_home_broken", "well"] * 4
EDGE_CASE_SOURCE_TYPES = [
    "WELL",
    "Shared_Tap",
    "Tap_in_home_broken",
    "well ",
    "tapestry",
    "",
]
LOCATION_TYPES = ["Rural", "URBAN", "Rural "]
RESULTS = ["Clean", "Clean", "Contaminated: Chemical", "Contaminated: Biological"] * 2
EDGE_CASE_RESULTS = ["CLEAN", "Clean ", "contaminated: chemical", "pending"]
DESCRIPTIONS = [
    "Clean",
    "Clean ",
    "clean\nafter rain",
    "Clean Bacteria: E. coli",
    "CLEAN BACTERIA: GIARDIA LAMBLIA",
    "Clean Bacteria: E. coli ",
    "parasite: cryptosporidium",
    "Biologically contaminated",
    "Unclean",
]
NAMES = [
    "Obi Moyo",
    "OBI MOYO",
    "Nia Diop",
    "Ato Diop",
    " Zoë  d'Ürn",
    "Kit Béné",
    "Ed de Sil",
    "",
]
PHONES = ["+99086 ", "  +99011", "\t+99020 ", "+99 020", "   "]
STATEMENTS = [
    "The pump handle is loose.",
    "An elder said the official wanted CASH.",
    "Fine.\nCashew trees shade the queue.",
    "",
]
STATUSES = ["Backlog", "In progress", "Complete"] * 3 + [
    "COMPLETE",
    "Complete ",
    "",
    "x" * 51,
]
QUEUE_TIMES = [0, 0, 0, -1, -2, 1, 2, 29, 30, 59, 60, 95, 500, 501, 9999]
# The first timestamp falls in a daylight saving time gap in the test session's time zone.
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
]


def generate_tables(n_sources: int = 600, seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, ties, orphan keys and spelling variants."""
    rng = random.Random(seed)
    n_employees = n_sources // 10
    n_projects = n_sources // 2

    def choice_or_null(*choices):
        return None if rng.random() < 0.06 else rng.choice(choices)

    def random_source_id():
        return rng.choice(["S"] * 30 + ["s"]) + str(rng.randrange(n_sources + 5))

    def random_location_id():
        return choice_or_null(f"L{rng.randrange(n_sources + 5)}")

    def random_timestamp():
        timestamp = datetime(2024, 11, 20) + timedelta(hours=rng.randrange(1500))
        return rng.choice(TIMES) if rng.random() < 0.1 else timestamp

    def random_address():
        street = rng.choice(["Mill Road", "MILL ROAD", "Öd Lane"])
        address = f"{rng.randrange(40)} {street}"
        return choice_or_null(
            *[address] * 12,
            f" 0{address} ",
            f"1234567890 {street}",
            "12",
            "",
            "by the " * 9,
        )

    def random_visit(record_id):
        site_index = (
            record_id if record_id < n_sources else int(n_sources * rng.random() ** 3)
        )
        visit_count = (
            choice_or_null(1)
            if record_id < n_sources
            else choice_or_null(0, 1, 2, 2, 3, rng.randrange(99))
        )
        has_mismatched_keys = rng.random() < 0.1
        return (
            record_id,
            (
                random_location_id()
                if has_mismatched_keys
                else choice_or_null(f"L{site_index}")
            ),
            (
                random_source_id()
                if has_mismatched_keys
                else choice_or_null(f"S{site_index}")
            ),
            choice_or_null(random_timestamp()),
            visit_count,
            choice_or_null(*QUEUE_TIMES),
            choice_or_null(int((n_employees + 2) * rng.random() ** 2)),
        )

    def random_progress_fields():
        completion_date = date(2024, 5, rng.randint(1, 9))
        return (
            choice_or_null(None, *STATUSES),
            choice_or_null(None, completion_date),
            choice_or_null(None, f"note {completion_date.day}"),
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    provinces = ["North", "NORTH", "Süd"]
    towns = ["Rural", "Rural", "Ford", "Ford ", "🌊" * 31]
    tables = {
        "visits": add_duplicates([random_visit(n) for n in range(n_sources * 3)]),
        "water_quality": add_duplicates(
            [
                (n, choice_or_null(*range(11), 10, 99), choice_or_null(1, 1, 2, 3))
                for n in range(9, n_sources * 3 + 9)
            ]
        ),
        "water_source": add_duplicates(
            [
                (
                    f"S{n}",
                    choice_or_null(*SOURCE_TYPES, *EDGE_CASE_SOURCE_TYPES),
                    choice_or_null(0, 100, 100, rng.randrange(4000)),
                )
                for n in range(n_sources)
            ]
        ),
        "locations": [
            (
                f"L{n}",
                random_address(),
                choice_or_null(*provinces),
                choice_or_null(*towns),
                choice_or_null(*LOCATION_TYPES),
            )
            for n in range(n_sources)
        ],
        "well_pollution": add_duplicates(
            [
                (
                    random_source_id(),
                    choice_or_null(*DESCRIPTIONS),
                    choice_or_null(-1.0, 0.0, 0.005, 0.01, 0.011, 35.5),
                    choice_or_null(*RESULTS, *EDGE_CASE_RESULTS),
                )
                for _ in range(n_sources * 3 // 2)
            ]
        ),
        "employee": [
            (
                n,
                choice_or_null(rng.choice(NAMES), f"Sam No{n}"),
                choice_or_null(*PHONES),
                choice_or_null("old@example.net"),
                choice_or_null(
                    "Field Surveyor", "field surveyor", "Field Surveyor ", "Engineer"
                ),
                choice_or_null(*towns),
            )
            for n in range(n_employees)
        ],
        "auditor_report": add_duplicates(
            [
                (
                    random_location_id(),
                    choice_or_null(*SOURCE_TYPES),
                    choice_or_null(*range(11)),
                    choice_or_null(*STATEMENTS),
                )
                for _ in range(n_sources // 2)
            ]
        ),
        "global_water_access": [
            (
                name,
                year,
                choice_or_null(rng.randrange(9000) / 4),
                choice_or_null(rng.randrange(400) / 4),
            )
            for name in ("Orvandeth", "ORVANDETH", "Orvandeth ", "Elsewhere")
            for year in rng.sample(range(2000, 2025), 12)
        ],
        "project_progress": add_duplicates(
            [
                (
                    choice_or_null(n, n, n, rng.randrange(n_projects)),
                    choice_or_null(*[random_source_id()] * 20, "S" * 21),
                    random_address(),
                    choice_or_null(*towns),
                    choice_or_null(*provinces, "🌊" * 30),
                    choice_or_null(*SOURCE_TYPES),
                    choice_or_null(
                        "Drill well",
                        "drill well",
                        "Diagnose local infrastructure",
                        "y" * 51,
                    ),
                    *random_progress_fields(),
                )
                for n in range(n_projects)
            ]
        ),
        "project_updates": add_duplicates(
            [
                (
                    n,
                    choice_or_null(int((n_projects + 5) * rng.random() ** 2)),
                    random_timestamp(),
                    *random_progress_fields(),
                )
                for n in range(n_sources * 2)
            ]
        ),
        "source_changes": add_duplicates(
            [
                (
                    n,
                    random_timestamp(),
                    rng.choice(
                        ["rename"] * 9
                        + ["RENAME", "Delete", "delete", "rename ", "merge"]
                    ),
                    random_source_id(),
                    choice_or_null(random_source_id(), random_source_id(), f"N{n}"),
                )
                for n in range(n_sources * 2)
            ]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["follow_up_visits"] = add_duplicates(
        [
            (
                n,
                choice_or_null(random_source_id()),
                choice_or_null(random_timestamp()),
                choice_or_null(*QUEUE_TIMES),
                choice_or_null(0, 4, 10, 99),
            )
            for n in range(n_sources * 2)
        ]
    )
    return {
        table: [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]
        for table, rows in tables.items()
    }
