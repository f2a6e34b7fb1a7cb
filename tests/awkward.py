"""Small input tables covering edge cases. All names, values and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta

from fieldcast.sources.csv_files import STATION_HEADER

NAN = float("nan")
SKEWED_STATION = "Busy"

# The last two sort differently by code point than by UTF-16 code unit.
STATIONS = [
    SKEWED_STATION,
    "Parched",
    'Côte, "B"',
    "busy",
    "Busy ",
    "",
    "Unlisted",
    "Ｚ",
    "\U0001f327",
]
ITEMS = [
    "Maize",
    "MAIZE",
    "Maize ",
    "Beans with maize",
    "Liquorice",
    "Yams",
    "Peas",
    "",
    "Té'a",
    "Ｚ",
    "\U0001f33d",
]

STATION_LINES = [
    "2025-01-31,A,007,1,2,3,4,5,6",
    '2024-09-08 00:30:00,"B, ""old""",,1e1,-.5,+3.,NaN,"NA",null',
    ",,,,,,,,",
    "",
    " ",
    "#2025-01-31,A,007,1,2,3,4,5,6",
    "2025-01-31, back\\slash ,N/A,1,2,3,4,5,6",
    "2025-01-31,A,007,1,2,3,4,5",
    "2025-01-31,A,007,1,2,3,4,5,6,",
    "2025-02-30,A,007,1,2,3,4,5,mm",
    "2025-1-3,A,007,1,2,3,4,5,6",
    "2025-01-31T10:00:00,A,007,1,2,3,4,5,6",
    "2025-01-31 24:00:00,A,007,1,2,3,4,5,6",
    "2025-01-31,A,007,1.5f,2,3,4,5,6",
    "2025-01-31,A,007,1e999,2,3,4,5,6",
    "2025-01-31,A,007,Infinity,2,3,4,5,6",
    '2025-01-31,A,007,"3,5",2,3,4,5,6',
    STATION_HEADER,
]


def _maybe_missing(rng: random.Random, value, share: float, missing_values=(None,)):
    return rng.choice(missing_values) if rng.random() < share else value


def _make_reading(rng: random.Random, location: str, obs_time: datetime) -> dict:
    rain = (
        0.0
        if location == "Parched"
        else rng.choice([0.0, 0.0, 0.0, 0.25, 1.0, 10.0, 50.0, rng.uniform(0, 80)])
    )
    measurements = {
        "tavg": rng.uniform(-5, 30),
        "tmin": rng.choice([10.0, rng.uniform(-5, 25)]),
        "tmax": rng.choice([35.0, rng.uniform(5, 40)]),
        "prcp": rain,
        "wspd": 7.0,
        "pres": rng.uniform(1000, 1030),
    }
    missing_rate = 0.0 if location == "Parched" else 0.004
    return {
        "location": _maybe_missing(rng, location, 0.01),
        "obs_time": _maybe_missing(rng, obs_time, 0.01),
        "station_id": _maybe_missing(rng, "007", 0.01),
        **{
            name: _maybe_missing(rng, value, missing_rate, (None, NAN))
            for name, value in measurements.items()
        },
    }


def _assign_random_ids(rng: random.Random, rows: list[dict], id_col: str) -> list[dict]:
    return [
        row | {id_col: row_id}
        for row, row_id in zip(
            rows, rng.sample(range(-100, 2**40), len(rows)), strict=True
        )
    ]


def _make_weather_rows(rng: random.Random) -> list[dict]:
    start = datetime(2020, 8, 20)
    rows = [
        _make_reading(rng, station, start + timedelta(days=day_offset))
        for station, num_days in zip(
            STATIONS[1:], (400, 300, 31, 38, 150, 60, 1, 120), strict=True
        )
        for day_offset in rng.sample(range(num_days + 20), num_days)
    ]
    rows += [
        _make_reading(
            rng, SKEWED_STATION, start + timedelta(minutes=rng.randrange(500_000))
        )
        for _ in range(500)
    ]
    # Add hundreds of readings with the same timestamp, and null pressure values spanning whole segments.
    rows += [
        _make_reading(rng, SKEWED_STATION, datetime(2021, 6, 1)) for _ in range(300)
    ]
    rows += [
        _make_reading(rng, SKEWED_STATION, datetime(2021, 1, 1, 0, 0, 1))
        | {"pres": None}
        for _ in range(200)
    ]
    rows += [{"location": "Timeless"}, *rng.sample(rows, 30)]
    return _assign_random_ids(rng, rows, "row_id")


def _make_soil_rows(rng: random.Random) -> list[dict]:
    def make_row(location: str) -> dict:
        return {
            "location": _maybe_missing(rng, location, 0.02),
            "obs_date": _maybe_missing(
                rng, date(2020, 8, 20) + timedelta(days=rng.randrange(400)), 0.02
            ),
            "topsoil": _maybe_missing(
                rng, rng.uniform(5, 40), 0.2, (None, NAN, -999.0, 0.0, 100.0, 100.5)
            ),
            "root_zone": (
                20.1
                if location == "Parched"
                else _maybe_missing(rng, rng.uniform(5, 40), 0.9)
            ),
        }

    return _assign_random_ids(
        rng,
        [make_row(name) for name in (*STATIONS, "Silent") for _ in range(150)],
        "reading_id",
    )


def _make_crop_record(
    rng: random.Random, area_code: int, item: str, year: int, element: str
) -> dict:
    baseline = 1000.0 * (1 + ITEMS.index(item))
    value = rng.choices(
        [rng.uniform(0.8, 1.2) * baseline, 4000.0, 0.0, -1.0, 1e7], [80, 12, 3, 3, 2]
    )[0]
    return {
        "area_code": area_code,
        "item": _maybe_missing(rng, item, 0.02),
        "year": _maybe_missing(rng, year, 0.02),
        "year_code": year,
        "element": _maybe_missing(
            rng, element, 0.03, (None, "yield", "Storage losses")
        ),
        "unit": _maybe_missing(rng, "ha", 0.05, (None, "")),
        "value": _maybe_missing(rng, value, 0.06, (None, NAN)),
        "flag": rng.choice(["A", "A", "E", "a", None]),
        "flag_description": rng.choice(["Official", None]),
    }


def _make_crop_records(rng: random.Random, count: int, years: range) -> list[dict]:
    area_codes = [1, 1, 2, 3, 4, 5, 2**35]
    elements = ["Area harvested", "Yield"]
    return [
        _make_crop_record(rng, *map(rng.choice, (area_codes, ITEMS, years, elements)))
        for _ in range(count)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    weather = _make_weather_rows(rng)
    rows_to_update = [
        row
        for row in rng.sample(weather, 40)
        if row["location"] not in ("", None) and row["obs_time"]
    ]
    versions = [
        _make_reading(rng, row["location"], row["obs_time"])
        for row in rows_to_update * 2
    ]
    versions += [
        _make_reading(rng, name, datetime(2022, 1, 1))
        for name in ("New", SKEWED_STATION, None)
    ]
    versions.append(
        _make_reading(rng, "Parched", datetime(2020, 9, 1, 12)) | {"prcp": 5.0}
    )
    issued_versions = [
        row | {"issued_at": datetime(2025, 1, rng.randint(1, 3))} for row in versions
    ]
    updates = _assign_random_ids(rng, issued_versions, "update_id")
    crop_records = _make_crop_records(rng, 1500, range(2017, 2024))
    crop_records += [
        {
            "area_code": 1,
            "item": "Sisal",
            "year": 2023,
            "element": element,
            "value": 9.0,
        }
        for element in ("Area harvested", "Yield")
    ]
    crop_records.append({"area_code": 9, "element": "Without values"})
    revised_records = _make_crop_records(rng, 300, range(2022, 2026))
    released_records = [
        row | {"released_on": date(2026, rng.randint(1, 2), 1)}
        for row in revised_records
    ]
    revisions = _assign_random_ids(rng, released_records, "revision_id")
    csv_lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, content in {
            "a.csv": STATION_LINES * 2,
            "_b c+%.csv": STATION_LINES[:3],
            "header only": [],
        }.items()
        for line_no, line in enumerate([STATION_HEADER, *content], start=1)
    ]
    return {
        "weather_obs": weather,
        "weather_updates": updates + updates[::5],
        "weather_csv_lines": _assign_random_ids(rng, csv_lines, "line_id"),
        "zone_lists": [
            {
                "list_id": 9,
                "zone": "Other",
                "locations": [SKEWED_STATION, SKEWED_STATION, None, "Silent", ""],
            },
            {
                "list_id": 2,
                "zone": "Coast",
                "locations": [name for name in STATIONS if name != "Unlisted"],
            },
            {"list_id": 3, "zone": "Hills", "locations": []},
            {"list_id": 4, "zone": "Hills", "locations": None},
        ],
        "crop_records": _assign_random_ids(rng, crop_records, "row_id"),
        "crop_revisions": revisions + revisions[::7],
        "soil_moisture": _make_soil_rows(rng),
        "area_stations": [
            {"area_code": area_code, "location": location}
            for area_code, location in zip(
                (1, 1, 1, 2, 3, 4, 5),
                (
                    SKEWED_STATION,
                    SKEWED_STATION,
                    "",
                    "Parched",
                    None,
                    "Silent",
                    STATIONS[2],
                ),
            )
        ],
    }
