"""Small input tables with a deliberately high proportion of edge cases.

All names, places, typos and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from tests.support import parse_utc

# Code, name, postal code, latitude and longitude.
COMMUNES = [
    ("01001", "Belmire", "01000", 47.0, 2.0),
    ("01001", "Belmire", "01000", 47.0, 2.0),
    ("01001", "Belmire-le-Haut", None, 47.213, 2.117),
    ("01002", "Belmire", "01000", 44.317, 4.921),
    ("01003", "Saint-Aubrène", "01010", 47.0, 2.0),
    ("01004", "Éclavon", "01020", 47.061, 2.093),
    ("01005", "L'Haÿ-sur-Œuvre", "01020", 47.413, 1.522),
    ("01006", "Großbach", "01030", 48.931, 7.713),
    ("01007", "Y", "01040", 49.803, 2.993),
    (
        "01008",
        "Saint-Remy-en-Bouzevanne-Saint-Genestre-et-Issonne-les-Deux-Églises",
        "01050",
        48.6,
        4.6,
    ),
    ("01009", "Sanscentre", "01060", None, 3.0),
    ("2A001", "Porto-Valdo", "20000", 41.0, 9.287),
    ("98601", "Matavai", "98600", -13.3, 179.999),
    ("98602", "Matavei", "98600", -13.41, -179.93),
    ("99901", "Polaris", "99900", 89.999, 40.0),
]

EDGE_CASE_NAMES = [
    None,
    "",
    "   ",
    " ZORVA BELMIRE",
    "ZORVA BELMIRE\n",
    "ZORVA\tBELMIRE",
    "- BELMIRE",
    "ZORVA - BELMIRE",
    "ZORVA ÉCLAVON",
    "ZORVA GROßBACH",
    "🛒 ZORVA BELMIRE",
    'ZORVA "BELMIRE", BIS',
    "ZORVA " + "NOTE COLLÉE " * 90,
]

EDGE_CASE_COORDINATES = [
    (None, None),
    (47.0, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (2.0, 47.0),
    (41.0, 10.0),
    (51.5, -5.5),
    (47.00005, 2.00005),
    (-13.3, -179.9995),
    (90.0, -120.0),
]

EDGE_CASE_CSV_LINES = [
    "",
    " ",
    '"code_insee",nom_standard',
    '02001,"Ouvert,02000,02,D,R,Reg,45.1,3.1',
    "02002,Court,02000,02,D,R",
    "02003,Long,02000,02,D,R,Reg,45.1,3.1,x",
    ",Sanscode,02000,02,D,R,Reg,45.1,3.1",
    '02004,"",02000,02,D,R,Reg,45.1,3.1',
    '02005,Virgule,02000,02,D,R,Reg,"45,1",3.1',
    "02006,Savant,02000,02,D,R,Reg,45.1,3e1",
    '02007," Le ""Bourg"", bas ","",02,D\\,,#Reg,47.001,-2',
    "02008,Flou,02000,02,D,R,Reg,,",
    "02009,Neuf,02000,02,D,R,Reg,47.004,2.004",
]

TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "2021-06-15 12:00",
        "2022-01-01",
        "2023-04-01",
        "2023-11-10 05:59:59.999999",
        "2023-11-10 06:00",
        "2024-06-01",
        "2024-06-01 00:00:00.000001",
        "2025-10-01",
        "2025-10-03 08:30",
        "2025-11-09 06:59",
    )
]


def add_typos(text: str, count: int, rng: random.Random) -> str:
    for _ in range(count):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index] + rng.choice(["", "X", "É"]) + text[index + rng.randrange(2) :]
        )
    return text


def _generate_store(rng: random.Random) -> tuple:
    _, city, _, latitude, longitude = rng.choice(
        [c for c in COMMUNES if c[3] is not None]
    )
    name = add_typos(
        f"{rng.choice(['ZORVA', 'KIPLO', 'BO'])} {city.upper()}", rng.randrange(3), rng
    )
    name = rng.choice([name] * 5 + [name.title(), rng.choice(EDGE_CASE_NAMES)])
    jitter = rng.choice([0, 0.002, 0.002, 0.006, 0.05, 0.4, 2])
    position = (
        round(min(90.0, latitude + rng.uniform(-jitter, jitter)), 6),
        round((longitude + rng.uniform(-jitter, jitter) + 180) % 360 - 180, 6),
    )
    return name, *(
        rng.choice(EDGE_CASE_COORDINATES) if rng.random() < 0.12 else position
    )


def _generate_store_feed(ids: list[int], rng: random.Random) -> list[tuple]:
    rows = [
        (store_id, *_generate_store(rng), rng.choice([None, *TIMESTAMPS]))
        for store_id in ids + ids[:15]
    ]
    colocated_rows = [
        (9000 + n, name, 47.001, 2.001, None) for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    return rows + rows[:5] + colocated_rows


def _generate_updates(rng: random.Random) -> list[tuple]:
    stores = [_generate_store(rng) for _ in range(25)] + [
        (None, 47.0, 2.0),
        ("", 47.0, 2.0),
        ("BO", None, 2.0),
    ]
    rows = []
    for update_id in range(400):
        source, store_id = rng.choice(
            [("TH", 1), (rng.choice(["TH", "GI"]), rng.randrange(1, 25))]
        )
        store = stores[(store_id + rng.choice([0, 0, 0, 1, 3])) % len(stores)]
        event_time = parse_utc("2025-09-26") + timedelta(hours=6 * rng.randrange(70))
        event_time += timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        loaded_at = event_time + timedelta(hours=rng.choice([0, 0, 0, 1, -5, 200]))
        rows.append((update_id, source, store_id, *store, event_time, loaded_at))
    return rows + rng.sample(rows, 30)


def _generate_dimension_rows(th_rows: list[tuple], rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(330):
        store_id, name, latitude, longitude, _ = (
            th_rows[0] if index % 4 == 0 else rng.choice(th_rows)
        )
        source = rng.choice(["TH"] * 14 + ["GI", "GI", "th", "GI ", "", "a/b=c", "ÉTÉ"])
        attributes = rng.choice(
            [(name, latitude, longitude), (None, latitude, None), _generate_store(rng)]
        )
        commune = (
            None,
            rng.choice([None, "01000", "01060", "77777"]),
            "D",
            rng.choice([None, "R", "r"]),
        )
        flags = (rng.choice([True, True, False, None]) for _ in range(3))
        validity = (
            rng.choice(TIMESTAMPS),
            rng.choice([None] * 6 + TIMESTAMPS),
            rng.random() < 0.6,
        )
        natural_key = rng.choice([str(store_id)] * 9 + [f"0{store_id}"])
        rows.append(
            (
                f"key-{index}",
                natural_key,
                *attributes,
                source,
                *commune,
                *flags,
                *validity,
            )
        )
    return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    th_ids = [*range(1, 200), -(2**63), 2**63 - 1]
    gi_ids = [*range(180, 290), -3]
    th_rows = _generate_store_feed(th_ids, rng)
    gi_rows = _generate_store_feed(gi_ids, rng)
    communes = [
        (
            code,
            name,
            postal_code,
            code[:2],
            f"Dép {code[:2]}",
            code[-1],
            f"Région {code[-1]}",
            *centre,
        )
        for code, name, postal_code, *centre in COMMUNES
    ]
    commune_lines = [
        ",".join("" if v is None else str(v) for v in row) for row in communes[2:-2]
    ]
    review_outcomes = [True, True, False, None]
    return {
        "th_magasins": th_rows,
        "gi_magasins": [
            (
                store_id,
                name,
                *(None if d is None else Decimal(str(d)) for d in position),
                loaded_at,
            )
            for store_id, name, *position, loaded_at in gi_rows
        ],
        "feed_updates": _generate_updates(rng),
        "communes": communes,
        "commune_file": list(
            enumerate(commune_lines + commune_lines[:2] + EDGE_CASE_CSV_LINES, 1)
        ),
        "dim_magasin": _generate_dimension_rows(th_rows, rng),
        "pair_reviews": [
            (
                n,
                rng.choice(th_ids[:12]),
                rng.choice(gi_ids[:9]),
                rng.choice(review_outcomes),
                rng.choice(TIMESTAMPS),
            )
            for n in range(150)
        ],
        "commune_reviews": [
            (
                n,
                "TH",
                rng.randrange(220),
                rng.choice(COMMUNES)[0],
                rng.choice(review_outcomes),
                rng.choice(TIMESTAMPS),
            )
            for n in range(150)
        ],
    }
