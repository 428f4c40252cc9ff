"""Small site tables covering the edge cases jobs must handle. All data, including malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.functions.stars import STAR_SCALE
from halfstar.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

USERS = [None, 0, -7, 2**53, 2**53 + 1, 2**63 - 1, -(2**63), *range(1, 70)]
LISTED_MOVIES = [0, -3, 2**62, 2**62 + 1, *range(1, 90)]
MOVIES = [None, 500, 501, *LISTED_MOVIES[:-3]]
# These two characters sort in opposite order by code point and by UTF-16 code unit.
HIGH_CODE_POINT_CHARS = ["\U0001f3ac", "\uff5e"]
GENRES = [
    None,
    "",
    "|",
    "Noir",
    "noir",
    "Noir ",
    "Noir|Saga",
    "Saga|Noir",
    "Saga||Saga",
    "Épopée",
    *HIGH_CODE_POINT_CHARS,
]
INVALID_RATINGS = [None, float("nan"), float("inf"), -1.0, -0.0, 0.25, 2.25, 3.7, 5.5]
SECONDS_PER_YEAR = 365 * 86400
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -13,
    SECONDS_PER_YEAR - 1,
    SECONDS_PER_YEAR,
    2**31,
    4102444799,
    4102444800,
    2**63 - 1,
    -(2**63),
]

# Just before daylight saving time starts in New York.
START_TIME = datetime(2025, 3, 9, 1, 30)

MALFORMED_RATING_LINES = [
    "\ufeff1::2::3::4",
    "",
    " \t ",
    "user::movie::rating::time",
    "1::2",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "1,2,3,4",
    '"1"::"2"::3::4',
    " +01 ::\t2.9:: .5 ::1.2e+09 ",
    "1::2::5.::-4",
    "1::2::3,5::4",
    "1::2::4f::4",
    "1::2::NaN::4",
    "1::2::４::4",
    "1::2::1e999::4",
    "1::2::45e-1::soon",
    "9007199254740993::9223372036854775807::4::9223372036854775808",
    "-9223372036854775808::9007199254740993.9::4::1e30",
    "::::3::",
]
MALFORMED_MOVIE_LINES = [
    "",
    "\t",
    "id::title::genres",
    "7",
    "8::Short",
    "9::A::B::C",
    "10::A:::B",
    "m11::Prefixed::Noir",
    ' 12.7 :: "Quoted", The ::noir ',
    "13::::",
    "1::Again::Saga",
    "1::Again::Saga",
    *(f"1::{char}::Noir" for char in HIGH_CODE_POINT_CHARS),
    "900::New::Noir",
]


def write_site_table(
    data_dir: Path, table_name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write rows to a Parquet file using the schema of the site table ``table_name``."""
    schema = pa.schema(
        (column, ARROW_TYPES[sql_type])
        for column, sql_type in map(str.split, SCHEMAS[table_name].split(", "))
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / (file_name or f"{table_name}.parquet"))


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of each table. Ratings are skewed by a hot user, a hot movie and a heavily duplicated row."""
    rng = random.Random(7)

    def random_rating(users: list, movies: list) -> tuple:
        user_id = 5 if rng.random() < 0.3 else rng.choice(users)
        movie_id = 1 if rng.random() < 0.3 else rng.choice(movies)
        scale_index = (user_id or 0) % 3 + (movie_id or 0) % 4 * 2 + rng.randint(-2, 3)
        rating = (
            rng.choice(INVALID_RATINGS)
            if rng.random() < 0.05
            else STAR_SCALE[min(max(scale_index, 0), 9)]
        )
        rated_at = rng.choice(
            EDGE_CASE_TIMESTAMPS
            if rng.random() < 0.1
            else range(
                50 * SECONDS_PER_YEAR, 53 * SECONDS_PER_YEAR, SECONDS_PER_YEAR // 10 + 1
            )
        )
        return user_id, movie_id, rating, rated_at

    def random_timestamp() -> datetime:
        return START_TIME + timedelta(hours=12 * rng.randrange(40))

    def shuffled(rows: list) -> list:
        return rng.sample(rows, len(rows))

    ids_with_unseen = (USERS + [1000, 1001], MOVIES + LISTED_MOVIES[-2:] + [777])
    events = [
        (
            event_id,
            *random_rating(*ids_with_unseen),
            random_timestamp() + timedelta(microseconds=rng.randint(-1, 1)),
        )
        for event_id in range(300)
    ]
    rating_lines = [
        "::".join(
            "" if value is None else str(value)
            for value in random_rating(*ids_with_unseen)
        )
        for _ in range(700)
    ]
    movie_lines = [
        f"{movie_id}::Film {movie_id}::{rng.choice(GENRES) or ''}"
        for movie_id in LISTED_MOVIES[:60]
    ]
    train_ratings = [random_rating(USERS, MOVIES) for _ in range(1500)] + [
        random_rating(USERS[:20], MOVIES[:20]) for _ in range(900)
    ]
    return {
        "ratings": shuffled(
            train_ratings + [(9, 2, 4.0, 51 * SECONDS_PER_YEAR)] * 1200
        ),
        "test_ratings": [random_rating(*ids_with_unseen) for _ in range(400)]
        + [(9, 2, 3.5, None)] * 30,
        "holdout_ratings": [random_rating(*ids_with_unseen) for _ in range(400)]
        + [(1000, 777, None, None)] * 3,
        "movies": [
            (movie_id, rng.choice([None, "", f"Film {movie_id}"]), rng.choice(GENRES))
            for movie_id in LISTED_MOVIES
        ],
        "rating_lines": list(
            enumerate(
                MALFORMED_RATING_LINES + rating_lines + ["3::1::4::1600000000"] * 200
            )
        ),
        "movie_lines": shuffled(
            [
                (3 * i, line)
                for i, line in enumerate(movie_lines + MALFORMED_MOVIE_LINES)
            ]
        ),
        "rating_feed": shuffled(events + events[:40] + events[:1] * 100),
        "score_requests": [
            (request_id, *random_rating(*ids_with_unseen)[:2], random_timestamp())
            for request_id in range(300)
        ],
    }


def write_edge_case_site(data_dir: Path) -> None:
    """Write all edge-case tables to ``data_dir``."""
    for table_name, rows in build_edge_case_tables().items():
        write_site_table(data_dir, table_name, rows)
