"""A copy of the input tables with edge-case rows appended. All test data is synthetic."""

from datetime import datetime
from math import inf, nan

import pyarrow as pa

from furrow.operators.downloads import HEADER_FIELDS
from tests.support import TABLES, create_data_dir, read_input_table

PAST_TIMESTAMP = datetime(1900, 1, 1)
FUTURE_TIMESTAMP = datetime(2030, 1, 1)

EDGE_CASE_DATES = [
    *(
        "2020/2/29",
        "2021/02/29",
        "2020/13/01",
        "2020/0/1",
        "0000/01/01",
        "1900/1/1",
        "2099/01/01",
    ),
    *(
        "2020/2/3 ",
        "2020/02/03\n",
        "2020-02-03",
        "20200/1/1",
        "2020/1/1/1",
        "２０２０/1/1",
        "",
        None,
    ),
]
EDGE_CASE_READINGS = [
    "-0",
    " 7 ",
    "007.50",
    "+1",
    "1e3",
    ".5",
    "5.",
    "\t7",
    "1\n",
    "٣",
    "Infinity",
    "1d",
    "",
]
EDGE_CASE_GEOCODER_RESPONSES = [
    '{"address": {"county": null}}',
    '{"address": "nowhere"}',
    '{"address": []}',
    '[{"address": {"county": "%s"}}]',
    '{"address": {"county": "%s"}} and more',
    '{"address": {"county": "%s"}, "cut": "of',
    "{'address': {'county': '%s'}}",
    ' {"address": {"county": "  %s County "}}\n',
    "null",
    "",
]
EDGE_CASE_NAMES = [
    'Comma, "Quote"',
    " padded ",
    "Back\\slash",
    "${name}",
    "O'Hara",
    "o'hara",
    "Ÿpres",
    "𝔄",
]


def write_edge_case_tables(data_dir, base_dir) -> str:
    """Copy the tables in ``base_dir`` to a new data directory, appending edge-case rows."""
    tables = {name: read_input_table(base_dir, name) for name in TABLES}
    sample_rows = {
        name: table.slice(0, 2000).to_pylist() for name, table in tables.items()
    }
    extra_rows = {
        "daily_obs": _make_observation_rows(sample_rows["daily_obs"]),
        "obs_downloads": _make_download_rows(),
        **_make_geography_rows(sample_rows),
        **_make_outcome_rows(sample_rows),
    }
    for name, table in tables.items():
        tables[name] = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
    return create_data_dir(data_dir, **tables)


def _make_observation_rows(observations):
    base_row = {**observations[0], "station": "ODD", "obs_day": "2020/3/4"}
    return [
        *({**base_row, "obs_day": day} for day in EDGE_CASE_DATES),
        *({**base_row, "era5land_srad": reading} for reading in EDGE_CASE_READINGS),
        *({**base_row, "high": reading} for reading in (None, nan, inf, -inf, -0.0)),
        {"station": "EMPTY", "obs_day": "2020/3/4", "received_at": PAST_TIMESTAMP},
        {"station": "", "obs_day": "2024/7/31", "received_at": FUTURE_TIMESTAMP},
        {"received_at": FUTURE_TIMESTAMP},
        *[observations[1]] * 50_000,
    ]


def _make_download_rows():
    header = "a\n\nb,c\nd\n" + ",".join(HEADER_FIELDS)
    line = "ODD,2020/3/4,1,2,3,4,5,6,7"
    file_texts = [
        *(
            None,
            "",
            "\n",
            header,
            header + "\r",
            header + ",extra\n" + line,
            "\n" + header + "\n" + line,
        ),
        header.replace("high", "low") + "\n" + line,
        "\r\n".join(
            [header, line, "", " ", ",,,,,,,,", line + ",", " " + line, line + "\r"]
        ),
    ]
    return [
        {
            "download_id": -1 - i,
            "file_name": "odd.csv",
            "fetched_at": FUTURE_TIMESTAMP,
            "file_text": text,
        }
        for i, text in enumerate(file_texts)
    ]


def _make_geography_rows(sample_rows):
    county = sample_rows["county_codes"][0]
    station = next(s for s in sample_rows["stations"] if s["lat"] and s["lon"])
    shape_row = next(s for s in sample_rows["county_shapes"] if s["shape"])
    active_station = {**station, "begints": PAST_TIMESTAMP, "endts": None}
    stations = [
        *({**active_station, "stid": f"crowd{i}"} for i in range(100)),
        {**active_station, "stid": "nan", "lat": nan},
        {**active_station, "stid": "inf", "lon": inf},
        {
            **active_station,
            "stid": "just",
            "begints": datetime(1951, 1, 1),
            "endts": datetime(2024, 8, 5),
        },
        {**active_station, "stid": "late", "begints": datetime(1951, 1, 1, 0, 0, 1)},
    ]
    responses = EDGE_CASE_GEOCODER_RESPONSES + ['{"address": {"county": "%s"}}'] * (
        len(stations) - len(EDGE_CASE_GEOCODER_RESPONSES)
    )
    vertex = shape_row["shape"][0][0][0]
    geometries = [shape_row["shape"], None, [], [[[vertex] * 4]]]
    return {
        "stations": stations,
        "geocode_replies": [
            {
                "stid": s["stid"],
                "fetched_at": FUTURE_TIMESTAMP,
                "reply": r.replace("%s", county["countyname"]),
            }
            for s, r in zip(stations, responses)
        ],
        "county_codes": [
            {
                **county,
                "fips": 99000 + i,
                "statefp": 99,
                "countyfp": i,
                "countyname": name,
            }
            for i, name in enumerate(
                ["Twin County Line County", county["countyname"], "Bare"]
            )
        ],
        "county_shapes": [
            {**shape_row, "fips_int": 99000 + i, "shape": geometry}
            for i, geometry in enumerate(geometries)
        ],
    }


def _make_outcome_rows(sample_rows):
    yield_row = next(row for row in sample_rows["crop_yields"] if row["county_ansi"])
    panel_row, forecast_row, score_row = (
        sample_rows[t][0] for t in ("season_panel", "forecast_log", "fold_scores")
    )
    return {
        "crop_yields": [
            *(
                {**yield_row, "published_at": FUTURE_TIMESTAMP, "yield_value": v}
                for v in (1.0, 2.0, inf, None)
            ),
            {**yield_row, "state_ansi": 98},
            {**yield_row, "state_ansi": 99, "county_ansi": 1, "crop_year": 2020},
            *[yield_row] * 400,
        ],
        "season_panel": [
            *(
                {**panel_row, "county": n, "crop_year": y}
                for n in EDGE_CASE_NAMES
                for y in (1960, 1961, 1990)
            ),
            {
                **panel_row,
                "county": EDGE_CASE_NAMES[0],
                "crop_year": 1991,
                "high_max_7": inf,
            },
            {
                **panel_row,
                "county": EDGE_CASE_NAMES[0],
                "crop_year": 1992,
                "yield_value": -inf,
            },
            {**panel_row, "county": EDGE_CASE_NAMES[0], "crop_year": 1993},
            {**panel_row, "county": "Lone", "crop_year": 2012},
        ],
        "forecast_log": [
            {**forecast_row, "fips": -1},
            {**forecast_row, "crop_year": 1999, "y_pred": inf},
            *[forecast_row] * 1500,
        ],
        "fold_scores": [
            *({**score_row, "candidate": 900, "fold": fold} for fold in (-1, 5)),
            {**score_row, "candidate": 901, "test_score": -inf},
            *(
                {
                    **score_row,
                    "candidate": 1000 + i,
                    "fold": fold,
                    "test_score": -1 + 7e-10 * (i % 3),
                }
                for i in range(200)
                for fold in range(5)
            ),
        ],
    }
