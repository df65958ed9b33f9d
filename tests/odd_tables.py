"""Small input tables of edge-case values. All data, including the malformed JSON and CSV, is synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchwell.sources.catalog import SCHEMAS
from tests.support import at

IDS = [None, -5, 0, 1, 2, 3, 417, 2**53 + 1, 2**63 - 1, -(2**63)]
TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "NULL",
        "None",
        "NaN",
        "\\N",
        "\\",
        "005",
        "#1",
        "a,b",
        '"',
        'say "hi"',
        '\\"',
        " padded ",
    ),
    *(
        "tab\there",
        "two\nlines",
        "cr\rlf\r\n",
        "\ufeffmark",
        "Café",
        "Cafe\u0301",
        "CAFE",
        "a+b*c~d/é%",
        "火事 🔥",
    ),
]
HTTP_STATUSES = [None, 103, 199, 200, 200, 200, 200, 208, 209, 399, 400, 503]
COORDINATES = [
    (1.5, 2.5),
    (1.5, 2.75),
    (0.0, 179.999),
    (0.0, -180.0),
    (89.999, 10.0),
    (90.0, -170.0),
    (95.0, 0.0),
]
TIMESTAMPS = [
    at(0),
    at(2),
    at(5),
    at(5, 0, 0, 1),
    at(5, 30),
    at(6),
    at(7, 37, 12),
    at(11),
    at(23, day=9),
]

WEATHER_BODIES = [
    '{"coord":{"lon":1.5,"lat":2},'
    '"weather":[{"main":"Clear","description":"sky"},{"main":"Clear","description":"sky"}],'
    '"main":{"temp":290.1,"feels_like":289},"wind":{"speed":3.2}}',
    ' \n{ "main" : { "temp" : 2.8e2 , "lat" : null } ,\n"weather":[{"main":"R\\u00e9gen \\"x\\"","description":7}] }\n',
    '{"coord":{"lat":"1.5","extra":1},"weather":[],"main":{"temp":"290","feels_like":true},"wind":{"speed":[1]}}',
    '{"coord":[1,2],"weather":{"main":"Clear"},"main":3,"wind":null}',
    '{"coord":{"temp":1,"Lat":9},"weather":[null,3,{"main":{"a":1}},{"main":""}],"main":{"Temp":5}}',
    '{"main":{"temp":0},"wind":{"speed":1}}',
    *(
        '{"main":{"temp":1}} trailing',
        '{"main":{"temp":1}}}',
        '{"main":{"temp":1}},{"a":1}',
        '{"main":{"temp":1}}]',
    ),
    *(
        '{"main":{"temp":29',
        "{'main':{'temp':1}}",
        '[{"main":{"temp":1}}]',
        '"{}"',
        "{}",
        "null",
        "<html>",
        "",
        None,
    ),
]

_RECORDS = [
    {
        "FOD_ID": 3,
        "LATITUDE": 1,
        "LONGITUDE": 2.5,
        "COUNTY": "",
        "FIRE_YEAR": 2000.0,
        "STAT_CAUSE_DESCR": 'a "b" é',
    },
    {
        "FOD_ID": 3,
        "LATITUDE": None,
        "COUNTY": 5,
        "FIRE_YEAR": "2001",
        "STAT_CAUSE_CODE": True,
        "REMARK": "x",
    },
    {"FOD_ID": 2**53 + 1, "FIRE_YEAR": 2**40, "county": "lower"},
    {"FOD_ID": 6},
    {"FOD_ID": 1.5, "FIRE_YEAR": 2001.5},
    {"FOD_ID": "9"},
    {},
]
PAGE_BODIES = [
    *(
        json.dumps(_RECORDS[start:end])
        for start, end in ((0, 7), (0, 1), (1, 4), (0, 0))
    ),
    *(json.dumps(json.dumps(_RECORDS[start:end])) for start, end in ((0, 3), (0, 0))),
    json.dumps(json.dumps(json.dumps(_RECORDS))),
    *(
        json.dumps(_RECORDS)[:-9],
        '[{"FOD_ID":1}] x',
        '[{"FOD_ID":1}]]',
        '[{"FOD_ID":1},2]',
        "[null]",
        "[[]]",
    ),
    *('{"FOD_ID":1}', '"text"', "", None),
]

_MATCH_CSV_LINE = (
    "13/08/2021,Home ,Away,2,0,H,1,0,H,A Whistle,8,22,3,4,12,8,2,5,0,0,0,0"
)
_DATE_STRINGS = ("10/03/2024", "29/02/2024", "31/02/2024", "2021-08-13", "")
_MALFORMED_LINES = [
    "",
    " ",
    "a",
    '"open,1,b',
    'a,1,stray"quote',
    '"a"b,1,c',
    'a,1, "spaced"',
    ",,",
    ",,,",
    '"","",""',
]
CSV_PARTS = {
    "movies": (
        ["imdb_id,id,title", "title", ""],
        [
            'z1,1,"A, ""B"""',
            "z2,,NA",
            "z3,-7, \\N ",
            "z,9223372036854775808,big",
            "z,1.0,x",
            "z, 1,x",
            'z,"2",\\',
        ],
    ),
    "ratings": (
        ["movieId,rating,timestamp"],
        ["1,4.5,1710037800", '"2","-1","1"', "1,.5,2147483647"]
        + ["1,1,0", "1,1,1710037800000", "1,NaN,5", "1,1f,5", "1,2,3.5"],
    ),
    "matches": (
        ["Date,HomeTeam"],
        [
            *(_MATCH_CSV_LINE.replace("13/08/2021", day) for day in _DATE_STRINGS),
            *(
                _MATCH_CSV_LINE,
                _MATCH_CSV_LINE + ",1",
                _MATCH_CSV_LINE.replace(",22,", ",2147483648,"),
                "," * 21,
            ),
        ],
    ),
    "wildfires": (
        ["FOD_ID,COUNTY,FIRE_YEAR", '"FIRE_YEAR",REMARK,LATITUDE']
        + ["COUNTY,COUNTY,fod_id", "FOD_ID,,X", '"open,a,b', "X"],
        ["1,005,2005.0", "2.0,NA,2005.5", 'x,"a,b",-3', "99999999999,,1e3"],
    ),
    "cities": (
        [
            "city_ascii,lat,lng,country,iso2,iso3",
            "iso3,lng,lat,iso2,country,city_ascii,lat",
        ]
        + ["city_ascii,lat,lng", "LAT"],
        [
            "None,1.5,-2,NaN,NA,null",
            "A,NaN,2.25,,,",
            '"A, B",3,north,c,d,e',
            "X,1.25,2.5,NA,c,d,9",
        ],
    ),
}


def make_arrow_table(ddl, rows):
    """Build an Arrow table from tuples and a Spark DDL schema. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir, rows_by_table):
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, rows_by_table.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed=0):
    """Generate rows for all input tables from small sets of edge-case values, so duplicate keys and ties are common."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_unique_ids(count):
        return rng.sample(range(-count, 3 * count), count - 2) + [2**53 + 1, 2**63 - 1]

    def make_imdb_id():
        return pick([None, "", "z1", "Z1", "z2", f"z{rng.randrange(400)}"])

    def make_movie():
        return (
            (pick(IDS), make_imdb_id(), pick(TEXTS))
            if rng.random() < 0.8
            else (rng.randrange(10, 40), None, "Alone")
        )

    def make_timestamp():
        return pick(TIMESTAMPS + [at(12), at(13), at(16), at(17)]) + timedelta(
            seconds=pick([0, 119, 120, 299, 300, 3599.5])
        )

    def make_csv_text(dataset):
        headers, lines = CSV_PARTS[dataset]
        body = [
            pick(lines if rng.random() < 0.7 else _MALFORMED_LINES)
            for _ in range(pick([0, 2, 9]))
        ]
        return pick(["\n", "\r\n"]).join([pick(headers), *body]) + pick(
            ["", "\n", "\r\n", "\r"]
        )

    def make_landed_file(put_id):
        dataset = pick(list(CSV_PARTS))
        run_key = dataset, pick(["a", "a "]), pick([at(5), at(6)])
        text = make_csv_text(dataset) if rng.random() < 0.95 else ""
        return (
            put_id,
            *run_key,
            rng.randrange(-1, 3),
            pick([0, 1, 2, 3]),
            f"key {rng.randrange(90)}",
            make_timestamp(),
            text,
        )

    def make_consumer_run(run_id):
        start = make_timestamp()
        end = (
            start + timedelta(seconds=pick([-5, 0, 1, 119, 120, 180, 300, 7200]))
            if rng.random() < 0.97
            else None
        )
        return run_id, pick(list(CSV_PARTS)), pick(["a", "a ", "A"]), start, end

    def make_score():
        return (
            pick([None, 0, 1, 5]),
            pick([None, 0, 1, 2]),
            pick([None, "H", "H", "D", "A", "h"]),
        )

    def make_match(match_no):
        match_date = pick(
            [
                None,
                datetime(2021, 6, 30),
                datetime(2021, 7, 1),
                datetime(2022, 7, 1),
                datetime(2024, 3, 10),
            ]
        )
        teams = (pick([None, "A", "A ", "B", "C", "", "É"]) for _ in range(2))
        return (
            match_no,
            match_date,
            *teams,
            *make_score(),
            *make_score(),
            pick(TEXTS),
            *[pick([None, 3])] * 12,
        )

    def make_wildfire(fod_id):
        lat, lng = pick(COORDINATES)
        nearby = lat - rng.random() * 0.03, lng - rng.random() * 0.03
        location = pick([nearby, (lat, lng), (None, lng), (float("nan"), 0.0)])
        year_and_day = pick([None, 999, 2018, 2019]), pick(
            [None, 1, 2, 3, 5, 2**31 - 1]
        )
        cause = pick([None, 1.0]), pick(TEXTS[:5])
        return (
            fod_id,
            *year_and_day,
            *cause,
            *location,
            *(pick(TEXTS) for _ in range(3)),
            pick([None, 0.1, 1e9]),
        )

    def make_status_poll(poll_id):
        epoch = pick([1710047700.25] * 9 + [-700, 2147483647])
        epoch += pick([0, 0.0000004, 299.7499998, 299.75, 600, 600.000001])
        body = pick(
            [
                None,
                "",
                "200 OK",
                '{"code":200,"description":"Fine"}',
                '{"code":"200","description":1}',
                "[1]",
            ]
        )
        return poll_id, rng.randrange(40), epoch, pick(HTTP_STATUSES), body

    def make_rating():
        pre_epoch_timestamp = at(0) - timedelta(days=20000)
        return (
            pick(IDS + [99]),
            pick([None, -1.0, 0.5, 4.0, 10.0]),
            pick([None, make_timestamp(), make_timestamp(), pre_epoch_timestamp]),
        )

    def make_snapshot_row():
        movie_columns = pick(IDS[:4]), pick([None, "z1"]), pick([None, "T"])
        return (
            *movie_columns,
            pick([None, 3.5]),
            pick([None, 0, 2]),
            pick(TIMESTAMPS + [None]),
        )

    def make_nullable_array(values):
        return pick(
            [None, [pick(values) for _ in range(pick([0, 1, 3, 5, 6, 11]))]]
            + [[pick(values)] * 5]
        )

    polls = [make_status_poll(poll_id) for poll_id in make_unique_ids(150)]
    elements = [
        None,
        {"number": None},
        {"number": -50},
        {"number": 1},
        {"number": 2**53 + 1},
    ]
    return {
        "movies_source": [make_movie() for _ in range(90)] + [(None, None, None)] * 2,
        "movies_sink": [
            (imdb_id, movie_id, title)
            for movie_id, imdb_id, title in [make_movie() for _ in range(90)] * 2
        ][:130],
        "ratings": [make_rating() for _ in range(600)],
        "rating_history": [make_snapshot_row() for _ in range(120)],
        "match_scores": [make_match(match_no) for match_no in make_unique_ids(380)],
        "wildfires": [make_wildfire(fod_id) for fod_id in make_unique_ids(1100)],
        "api_pages": [
            (
                fetch_id,
                rng.randrange(12),
                at(5),
                pick([-1, 0, 8, 20]),
                pick([-2, 0, 3, 7, 19, 25]),
                pick([10, 20]),
            )
            + (pick([at(5), at(6)]), pick(HTTP_STATUSES), pick(PAGE_BODIES))
            for fetch_id in make_unique_ids(250)
        ],
        "landed_files": [make_landed_file(put_id) for put_id in make_unique_ids(400)],
        "world_cities": [
            (
                city_id,
                pick(TEXTS),
                pick(TEXTS),
                *pick(COORDINATES + [(None, None), (7.0, 7.0)]),
                pick(TEXTS),
                "NA",
            )
            + (pick([None, "", "X/A", "XNA"]), pick([None, 5]))
            for city_id in make_unique_ids(63)
        ],
        "weather_responses": [
            (
                response_id,
                pick([at(2), at(5), at(5, 30), at(9), at(12)]),
                *pick(COORDINATES + [(rng.random(), 0.0)]),
            )
            + (
                make_timestamp(),
                pick(HTTP_STATUSES),
                pick(WEATHER_BODIES[:6] + WEATHER_BODIES),
            )
            for response_id in make_unique_ids(250)
        ],
        "status_polls": polls + polls[:30],
        "task_lists": [
            (
                list_id,
                at(5),
                make_nullable_array(elements),
                make_nullable_array([None, "", "ok"]),
            )
            for list_id in make_unique_ids(60)
        ],
        "api_answers": [
            (answer_id, 1, 0, pick(HTTP_STATUSES), pick(PAGE_BODIES))
            for answer_id in make_unique_ids(80)
        ],
        "consumer_runs": [make_consumer_run(run_id) for run_id in make_unique_ids(300)],
    }
