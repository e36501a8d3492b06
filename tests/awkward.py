"""Small edge-case tables: nulls, duplicates, boundary values and a hot key on a third of the rows.

All data is synthetic, and the malformed text is intentional.
"""

import random

from tests.builders import (
    HEADER,
    make_csv_line,
    make_event,
    make_file_row,
    make_line_rows,
    make_listing,
    make_raw_listing,
)

NAN, INFINITY = float("nan"), float("inf")

# Maps each column to (typical values, edge cases). Edge cases are sampled 25% of the time.
_VALUES = {
    "make_name": (
        ["Arden", "Brisa"],
        [None, "", " ", "arden", "\tArden\xa0", "Émeu", "A::B", "A"],
    ),
    "model_name": (
        ["Comet", "Tourer 1500"],
        [
            None,
            "",
            "COMET ",
            "Comett",
            "Comets",
            "Cometss",
            "Tourer 2500",
            "C",
            "B::C",
            "Com🚗t",
        ],
    ),
    "year": ([2019, 2020], [None, 1900, 2016, 2031]),
    "price": (
        [9000.0, 15000.5, 19999.99, 20000.0, 31000.25, 50000.0, 72000.0],
        [None, NAN, 0.0, -1.0, 1.0, 19999.9999, 50000.01, 400000.0, 1e22],
    ),
    "horsepower": ([120.0, 150.0, 300.0], [None, NAN, INFINITY, 0.0, -0.0, -1.0]),
    "engine_displacement": ([1600.0, 2000.0], [None, 0.0, -1.0, NAN]),
    "mileage": ([0.0, 30000.0, 90000.0], [None, NAN, INFINITY, 999999.0]),
    "city": (
        ["Northam", "Eastby"],
        [None, "", " Northam", "northam", "St. Ann, East", "Île d'O"],
    ),
    "daysonmarket": ([0, 7, 30, 31, 60, 61, 90, 91], [None, -1]),
    "description": (
        [
            "Clean car, clean title",
            "It's a 4-door, A/C café",
            "one owner  new tires",
            "car",
        ],
        [
            None,
            "",
            " ",
            "!!! ...",
            '18" rims, back\\slash and a\nline break',
            "CAFÉ cafe\u0301 m² ½ snake_case",
            "tab\tno\xa0break\u2009thin\x0bvertical",
            "车况 良好 🚗 𝒜uto ｚｏｏｍ",
        ],
    ),
    "listed_date": (
        ["2023-03-31", "2023-09-01", "2023-09-14", "2023-09-15", "2023-09-20"],
        [None, "09/12/2023", "2023-02-30", "2023-9-1", "2023-09-01 ", "2021-12-01"],
    ),
    "major_options": (
        [
            "['Glass Roof', 'Mats, All-Weather']",
            "['Tow Bar', 'Glass Roof']",
            "['Tow Bar']",
        ],
        [None, "[]", "['Tow Bar', 'Tow Bar', '']", "['Radio', 'Tow Bar', 'left open]"],
    ),
    "body_type": (["SUV", "Sedan"], [None, ""]),
    "has_accidents": ([True, False], [None]),
    "sp_name": (["Hill Motors", "Dale, Inc."], [None, "HILL MOTORS"]),
    "power": (
        ["325 hp @ 6,250 RPM", "90.5 hp"],
        [None, "--", "1,001 hp", "90 hp @ RPM", ",9 hp"],
    ),
    "torque": (["374 lb-ft @ 3,400 RPM"], [None, "374 lb-ft", "374 lb-ft\n"]),
    "height": (["56.0 in", "72 in"], [None, "--", " 72 in", "7. in"]),
    "maximum_seating": (["5 seats"], ["--", "5.5 seats", "99999999999 seats"]),
}

_RAW_VALUES = {
    "price": [
        "",
        "call",
        "18,495",
        "$9",
        "12abc",
        "1.8E+04",
        ".5",
        " 7000 ",
        "12d",
        "nan",
        "+5",
    ],
    "year": ["", "2019.0", "2019.7", "n/a", " 2020 ", "+2018", "2.02e3"],
    "horsepower": ["", "180 hp", "Infinity", "1e-60", "inf"],
    "daysonmarket": ["", "12.0", "new", " 3"],
    "has_accidents": ["TRUE", " false ", "unknown", "1"],
}

# Cluster centers: an ordinary town, the antimeridian and the North Pole.
_CENTERS = [(40.0, -100.0), (10.0, 179.9), (89.8, 0.0)]


def _values(rng):
    return {
        name: rng.choice(edge_cases if rng.random() < 0.25 else typical)
        for name, (typical, edge_cases) in _VALUES.items()
    }


def _random_location(rng):
    zip_code = rng.randrange(45)
    location_rng = random.Random(zip_code if rng.random() < 0.9 else rng.random())
    latitude, longitude = _CENTERS[zip_code % 3]
    location = {
        "dealer_zip": f"{zip_code:05d}" + rng.choice(["", "-0100"]),
        "latitude": min(90.0, latitude + location_rng.uniform(-0.5, 0.5)),
        "longitude": (longitude + location_rng.uniform(-0.6, 0.6) + 180) % 360 - 180,
    }
    invalid = [
        {"dealer_zip": None},
        {"latitude": None},
        {"latitude": -100.0},
        {"longitude": NAN},
    ]
    return location | (rng.choice(invalid) if rng.random() < 0.1 else {})


def listings(count=450):
    rng = random.Random(1)
    rows = []
    for n in range(count):
        vehicle_id = rng.randrange(count)
        row = make_listing(listing_id=n, **_values(rng), **_random_location(rng))
        row["vin"] = rng.choice([f"{vehicle_id:017d}"] * 8 + [None, "UNKNOWN"])
        row["sp_id"] = rng.choice(
            [str(vehicle_id // 9 + rng.randrange(2))] * 9 + [None]
        )
        if n % 3 == 0:
            row |= {
                "make_name": "Arden",
                "model_name": "Comet",
                "year": 2020,
                "city": "Northam",
            }
        if n % 10 == 0:
            row["vin"] = "7" * 17
        if n % 15 == 1:
            row["listing_id"] = 1
        rows.append(row)
    return rows + rows[:20] + [rows[3]] * 30 + [{"listing_id": count}]


def raw_listings():
    rng = random.Random(2)
    rows = []
    for listing in listings(200)[:-1]:
        overrides = {
            name: rng.choice(values)
            for name, values in _RAW_VALUES.items()
            if rng.random() < 0.2
        }
        rows.append(make_raw_listing(**listing) | overrides)
    return [*rows, {}]


def listing_lines():
    records = [make_csv_line(**row) for row in raw_listings()]
    malformed = [
        "",
        " ",
        make_csv_line() + ",one too many",
        make_csv_line().rsplit(",", 1)[0],
        make_csv_line(description="QUOTED").replace("QUOTED", '"18\\" rims, nice"'),
        make_csv_line(description="QUOTED").replace("QUOTED", '"half" and "half'),
        make_csv_line(description="QUOTED").replace("QUOTED", '"left open'),
    ]
    lines = "\n".join([HEADER, *records]).split("\n")
    return [
        *make_line_rows(*lines, file_name="a.csv"),
        *make_line_rows(HEADER, *malformed, file_name="b.csv", first_id=10_000),
        *make_line_rows(HEADER, file_name="c.csv", first_id=20_000),
    ]


def listing_files():
    records = [make_csv_line(**row) for row in raw_listings()[:60]]
    escaped_record = make_csv_line(description="QUOTED").replace(
        "QUOTED", '"18\\" rims,\nC:\\\\"'
    )
    return [
        make_file_row(1, "\n".join([HEADER, *records[:30], "", "short,record", ""])),
        make_file_row(2, "\r\n".join([HEADER, *records[30:], "", records[0]])),
        make_file_row(
            3, f"{HEADER}\n{escaped_record}\n{escaped_record}\n", escape="\\"
        ),
        make_file_row(4, HEADER),
        *(make_file_row(n, f"{HEADER}\n{records[1]}\n") for n in range(5, 12)),
        make_file_row(12, ""),
    ]


def listing_feed(count=300):
    rng = random.Random(3)
    events = [
        make_event(
            event_id=n,
            listing_id=1 if n % 3 == 0 else rng.choice([*range(30), *range(900, 920)]),
            event_type=rng.choice(["add", "add", "change", "change", "remove"]),
            hour=rng.choice(
                [0, 24, 720, 744, 1000, rng.randrange(1000), rng.uniform(0, 1000)]
            ),
            delay=rng.choice([0, 0, 5, 48, 48.001, 300]),
            **_values(rng),
        )
        for n in range(count)
    ]
    events += rng.sample(events, 30) + [events[5]] * 40
    rng.shuffle(events)
    return events
