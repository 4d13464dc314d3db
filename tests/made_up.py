"""Small synthetic test tables that include the edge cases found in real data."""

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cornerlot.sources.tables import SCHEMAS, table_path

NAN = float("nan")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
TOWN_CENTRE = (49.25, -123.1)
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)

EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.001, -0.0013),
    (10.0, 179.999),
    (10.0003, -179.9992),
    (10.0011, 180.0),
    (89.999, 0.0),
    (89.9992, 180.0),
    (89.9985, 77.0),
    (-89.99, 12.0),
    (49.25, 123.1),
    (None, None),
    (None, -123.1),
    (49.25, None),
    (NAN, -123.1),
    (49.25, NAN),
    (NAN, NAN),
]
NAMES = [
    "Bean There",
    " bean there ",
    "BEAN THERE",
    "Écluse",
    "écluse",
    "NA",
    "",
    "  ",
    None,
    'The "Q", Ltd.\n2nd',
]


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(arrow_table(schema, rows))


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def search_body(*businesses: tuple) -> str:
    """A search reply for businesses given as (name, latitude, longitude, rating)."""
    listings = [
        {
            "name": name,
            "rating": rating,
            "coordinates": {"latitude": latitude, "longitude": longitude},
        }
        for name, latitude, longitude, rating in businesses
    ]
    return json.dumps({"businesses": listings, "total": len(listings)})


def address_body(**address_fields: str | None) -> str:
    return json.dumps({"address": address_fields})


def create_zip_archive(files: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def rectangle(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multi_polygon(*polygons: list) -> str:
    return json.dumps({"coordinates": polygons, "type": "MultiPolygon"})


def haversine_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Metres between each row of ``a`` and each row of ``b``, both (latitude, longitude)."""
    haversines = np.sin(np.radians(b[None, :] - a[:, None]) / 2) ** 2
    cosines = np.outer(np.cos(np.radians(a[:, 0])), np.cos(np.radians(b[:, 0])))
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.sqrt(np.minimum(1, haversines[..., 0] + cosines * haversines[..., 1]))
        )
    )


def generate_points(rng: np.random.Generator, count: int) -> list[tuple]:
    """Generate ``count`` (latitude, longitude) points, followed by ``EDGE_CASE_POINTS``.

    The points form a town-wide cluster, a dense cluster, a line, a remote cluster and a repeated fallback location.
    """
    cluster_size = count // 5
    clusters = [
        rng.normal(0, 0.012, (count - 3 * cluster_size - 5, 2)),
        rng.normal(0.004, 0.0006, (cluster_size, 2)),
        np.column_stack(
            [np.arange(cluster_size) * 0.0004, rng.normal(0.05, 1e-5, cluster_size)]
        ),
        rng.normal(3, 0.002, (5, 2)),
        np.zeros((cluster_size, 2)),
    ]
    return [
        *map(tuple, (np.concatenate(clusters) + TOWN_CENTRE).round(7).tolist()),
        *EDGE_CASE_POINTS,
    ]


def write_town_tables(output_dir: str) -> None:
    """Write a small, deliberately dirty Parquet dataset for every table in ``SCHEMAS``."""
    rng = np.random.default_rng(11)
    points = generate_points(rng, 60)
    tables = {
        "stores": _stores(rng),
        "transit_stops": _stops(rng),
        "census_areas": _generate_areas(rng),
        "candidate_sites": _generate_candidates(rng),
        "site_profiles": _generate_profiles(rng),
        "listing_pages": _generate_pages(
            rng, [point for point in points if NAN not in point]
        ),
        "geocoder_responses": _generate_responses(rng, points),
        "store_files": [
            (n, content, _day(n % 3)) for n, content in enumerate(STORE_FILES)
        ],
        "census_files": list(enumerate(CENSUS_FILES)),
        "transit_feeds": [(n, *feed[:-1]) for n, feed in enumerate(FEEDS)],
    }
    tables["store_closures"] = _generate_removal_events(rng, tables["stores"])
    tables["stop_removals"] = _generate_removal_events(rng, tables["transit_stops"])
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), table_path(output_dir, name))


STORE_FILES = [
    None,
    "",
    BYTE_ORDER_MARK + "\r\n\n",
    "store_name,latitude,longitude",
    BYTE_ORDER_MARK
    + '"store_name",latitude,longitude\r\n"A, ""the""\r\nbest", 1.5 ,2e1\r\n\r\nNA,1.50,20\r\nshort',
    'longitude,note,latitude,target_is_successful,city\n20,,1.5,1.0, x\\ ,extra\n-0.0,"",0, +1 ,"None"\n1d,,inf,7,\n',
    "Latitude,longitude\n1,2",
    "latitude,city\n1,x",
    "latitude,longitude,median_income\n5,5,5",
    "latitude,longitude\nx,1\n,\n",
    "latitude,longitude,store_name\n0,0.0,first\n0,0,second\n.5,5.,third",
    'City,latitude,visit_note,,longitude,n\nX,49.25,"two\r\nlines",1,-123.1,02\nY,90,NA,2,0,2\nZ,49.25,NA,,-123.1, +3',
]

_CENSUS_VECTORS = "v_CA21_6,v_CA21_560,v_CA21_89,v_CA21_107,v_CA21_125,v_CA21_143"
CENSUS_FILES = [
    None,
    "",
    f"GeoUID,{_CENSUS_VECTORS}\n001,1,2,3,4,5,6",
    f'{_CENSUS_VECTORS},"v_CA21_1: all, 2021",x.v_CA21_1,GeoUID\n1,2,3,4,5,6,7,8,007\n\n x,..., 3 ,,5\n',
    f"v_CA21_1 (all),{_CENSUS_VECTORS},v_CA21_1\r\n9,1,2,3,4,5,6,7",
    f"v_ca21_1, v_CA21_1,v_CA21_10,xv_CA21_1,{_CENSUS_VECTORS}\n1,2,3,4",
]

_STOPS_CSV = 'stop_name,stop_lon,stop_lat\n"A, north",-123.1,49.251\nagain,-123.10, 49.2510\nnone,,49\n\nfar,-123.1,49.35'
_UNZIPPED_FEED_FILES = [
    {"file_name": "stops.txt", "content": "stop_lat,latitude,longitude\r\n0,7,0\r\n"}
]

# Each entry: feed name, directory flag, archive bytes, files, then the expected status and three row counts.
FEEDS = [
    (
        "a.zip",
        False,
        create_zip_archive({"stops.txt": _STOPS_CSV}),
        None,
        ("ok", 4, 3, 2),
    ),
    (
        "b.ZIP",
        False,
        create_zip_archive({"stops.txt": BYTE_ORDER_MARK + "latitude,stop_lon\n1,2"}),
        None,
        ("ok", 1, 1, 1),
    ),
    ("c.zip", True, None, _UNZIPPED_FEED_FILES, ("ok", 1, 1, 1)),
    (
        "d.zip.bak",
        False,
        create_zip_archive({"stops.txt": "stop_lat,stop_lon\n8,8"}),
        _UNZIPPED_FEED_FILES,
        ("not_zip", None, None, None),
    ),
    ("e.zip", False, None, None, ("unreadable", None, None, None)),
    (
        "f.zip",
        False,
        create_zip_archive({"stops.txt": _STOPS_CSV})[:-30],
        None,
        ("unreadable", None, None, None),
    ),
    (
        "g.zip",
        False,
        create_zip_archive({"gtfs/stops.txt": _STOPS_CSV, "Stops.txt": _STOPS_CSV}),
        None,
        ("no_stops_file", None, None, None),
    ),
    ("h", True, None, None, ("no_stops_file", None, None, None)),
    (
        "i",
        True,
        None,
        [{"file_name": "stops.txt", "content": None}],
        ("no_coordinate_columns", None, None, None),
    ),
    (
        "j.zip",
        False,
        create_zip_archive({"stops.txt": ""}),
        None,
        ("no_coordinate_columns", None, None, None),
    ),
    (
        "k.zip",
        False,
        create_zip_archive({"stops.txt": "stop_lat,lon\n9,9"}),
        None,
        ("no_coordinate_columns", None, None, None),
    ),
    (
        "l.zip",
        False,
        create_zip_archive({"stops.txt": "stop_lat,stop_lon\nNaN,1\n"}),
        None,
        ("no_located_rows", 1, 0, 0),
    ),
    (
        "m.zip",
        False,
        create_zip_archive({"stops.txt": "stop_lat,stop_lon"}),
        None,
        ("no_located_rows", 0, 0, 0),
    ),
]


def _day(offset_days: float) -> datetime:
    return NEW_YEAR + timedelta(days=float(offset_days))


def _random_choice(rng: np.random.Generator, options: Sequence):
    return options[rng.integers(len(options))]


def _maybe_missing(rng: np.random.Generator, value: float) -> float | None:
    return _random_choice(rng, [None, NAN, *[float(value)] * 12])


def _stores(rng: np.random.Generator) -> list[tuple]:
    # Include stores exactly on a vertex, an edge and a hole boundary of the census polygons.
    points = [
        *generate_points(rng, 260),
        (49.245, -123.105),
        (49.245, -123.1031),
        (49.2, -123.2),
        (49.19, -123.2),
    ]
    ids = rng.permutation(len(points)).tolist()
    return [
        (
            store_id,
            _random_choice(rng, NAMES),
            _random_choice(rng, ["Port", "Port", "Port", "port", "Hill"]),
            *point,
            _random_choice(
                rng, [None, NAN, 0.0, 3.5, 4.0, round(rng.uniform(0, 5), 3)]
            ),
            int(rng.integers(2)),
            _random_choice(rng, [None, "", "Unknown", "Docks", " "]),
            _day(_random_choice(rng, [3, 100, 359, 362, rng.uniform(0, 365)])),
        )
        for store_id, point in zip(ids, points)
    ]


def _stops(rng: np.random.Generator) -> list[tuple]:
    points = generate_points(rng, 110)
    rows = [
        (
            stop_id,
            _random_choice(rng, ["Bus", "bus", "Rail"]),
            None,
            *point,
            None,
            _day(_random_choice(rng, [50, 100, 200, 360])),
        )
        for stop_id, point in zip(rng.permutation(len(points)).tolist(), points)
        if point != (49.25, 123.1)
    ]
    return rows + rows[::7]


def _generate_areas(rng: np.random.Generator) -> list[tuple]:
    grid_offsets = np.round(np.arange(-5, 6) * 0.005, 3)
    longitudes, latitudes = (
        np.round(grid_offsets + origin, 3).tolist() for origin in TOWN_CENTRE[::-1]
    )
    cells = [(i, j) for i in range(10) for j in range(10)]
    grid = [
        rectangle(longitudes[i], latitudes[j], longitudes[i + 1], latitudes[j + 1])[
            :: _random_choice(rng, [1, -1])
        ]
        for i, j in cells
    ]
    angles = np.linspace(0, 2 * np.pi, 300, endpoint=False)
    star_vertices = (
        np.column_stack([np.cos(angles), np.sin(angles)])
        * (0.02 + 0.008 * np.sin(9 * angles))[:, None]
        + (-123.06, 49.26)
    ).tolist()
    geometries = [
        *map(polygon, grid),
        polygon([*star_vertices, star_vertices[0]]),
        polygon(
            rectangle(-126, 48, -119, 53), rectangle(-123.21, 49.19, -123.19, 49.21)
        ),
        multi_polygon(
            [rectangle(-123.14, 49.25, -123.13, 49.26)],
            [rectangle(-123.1, 49.28, -123.09, 49.29)[::-1]],
        ),
        *[polygon(grid[0])] * 25,
        *[
            polygon(
                [
                    [-123.075, 49.275],
                    [-123.07 + n / 1e3, 49.28],
                    [-123.07 + (n + 1) / 1e3, 49.28],
                    [-123.075, 49.275],
                ]
            )
            for n in range(20)
        ],
        polygon(rectangle(-100, 60, -99.9, 60.1)),
        polygon([[-123.1, 49.25], [-123.09, 49.25], [-123.1, 49.25], [-123.1, 49.25]]),
        polygon(),
        polygon([]),
        polygon(grid[5])[:-9],
        json.dumps({"type": "Point", "coordinates": [-123.1, 49.25]}),
        json.dumps({"type": "MultiLineString", "coordinates": [grid[7]]}),
        None,
    ]
    rows = []
    for index, (area_id, geometry) in enumerate(
        zip(rng.permutation(len(geometries)).tolist(), geometries)
    ):
        population, density, income, *age_counts = (
            _maybe_missing(rng, n) for n in rng.integers(0, 40, 7) ** 2
        )
        is_suppressed = 20 <= index < 100 or (index >= 100 and index % 2 == 0)
        region = "59933" if index % 3 else "other"
        rows.append(
            (
                area_id,
                "CA21",
                region,
                "DA",
                geometry,
                population,
                density,
                None if is_suppressed else income,
                *age_counts,
            )
        )
    out_of_scope_areas = [(1000, "CA16", "59933", "DA"), (1001, "CA21", "59933", "CT")]
    return rows + [
        (*keys, polygon(grid[55]), *[None, 9.0][n : n + 1] * 7)
        for n, keys in enumerate(out_of_scope_areas)
    ]


def _generate_candidates(rng: np.random.Generator) -> list[tuple]:
    points = generate_points(rng, 150)
    rows = [
        (
            candidate_id,
            _random_choice(rng, ["Port", "Port", "Hill", None]),
            *point,
            None,
            _day(rng.uniform(0, 365)),
        )
        for candidate_id, point in zip(rng.permutation(len(points)).tolist(), points)
    ]
    return [*rows, *rows[::9], (999, "Nowhere", 5.0, 5.0, None, _day(1))]


def _generate_profiles(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for site_id in range(400):
        has_duplicate_features = site_id % 4 == 0
        day = rng.uniform(0, 365)
        features = np.ones(5) if has_duplicate_features else rng.lognormal(0, 0.5, 5)
        rating = float(
            np.clip(
                3.9
                + np.log(features) @ [0.1, -0.3, 0.6, 0.2, 0.3]
                + rng.normal(0, 0.2),
                0,
                5,
            )
        )
        city = (
            "Latecomer"
            if day > 350
            else _random_choice(rng, ["Port", "Port", "Hill", "port", "Émile"])
        )
        scaled_features = (features[1:] * [300, 40_000, 3000, 30]).tolist()
        rows.append(
            (
                site_id,
                _random_choice(rng, NAMES),
                city,
                _maybe_missing(rng, rng.normal(50, 1)),
                0.1,
                _maybe_missing(rng, rating),
                int(rating >= 4),
                _random_choice(
                    rng,
                    [
                        None,
                        "",
                        "Unknown",
                        "Ward 10",
                        "Ward 2",
                        "centre",
                        "Écluse",
                        "🍜",
                        "ｚ",
                        f"N{site_id}",
                    ],
                ),
                (
                    3
                    if city == "Hill"
                    else _random_choice(rng, [None, *[int(features[0] * 9)] * 15])
                ),
                *[_maybe_missing(rng, value) for value in scaled_features],
                _day(day),
            )
        )
    return rows


def _generate_pages(rng: np.random.Generator, points: list[tuple]) -> list[tuple]:
    def generate_valid_body() -> str:
        return search_body(
            *[
                (
                    _random_choice(rng, NAMES),
                    *_random_choice(rng, points),
                    _random_choice(rng, [None, 3.9, 4, 4.5]),
                )
                for _ in range(4)
            ]
        )

    bad_responses = [
        (429, generate_valid_body()),
        (None, None),
        (200, None),
        (200, ""),
        (200, generate_valid_body()[:-20]),
        (200, generate_valid_body() + " trailing"),
        (200, generate_valid_body().replace('"', "'")),
        (200, search_body()),
        (200, "{}"),
        (200, '{"businesses": null}'),
        (200, '{"businesses": [{}, {"name": "x", "coordinates": null}]}'),
    ]
    rows = []
    for search_id in range(40):
        rank, city = _random_choice(rng, [(0, "Port"), (1, "Hill"), (2, "Bay")])
        for page in [page_number for page_number in range(4) if rng.random() < 0.9]:
            response = (
                _random_choice(rng, bad_responses)
                if rng.random() < 0.3
                else (200, generate_valid_body())
            )
            fetched_at = _day(430 + rng.integers(6) / 48)
            stored_at = fetched_at + timedelta(
                seconds=_random_choice(rng, [1, 3600, 3601, 90_000])
            )
            rows.append((search_id, city, rank, page, *response, fetched_at, stored_at))
    return rows + rows[::5]


def _generate_responses(rng: np.random.Generator, points: list[tuple]) -> list[tuple]:
    bodies = [
        address_body(neighbourhood="Docks", suburb="S"),
        address_body(neighbourhood="", suburb=None, quarter=" "),
        address_body(city_district="NA"),
        address_body(city_district=""),
        address_body(suburb="Cut off")[:-1],
        '{"address": null}',
        "{}",
        None,
    ]
    rows = []
    for response_id in range(160):
        fetched_at = _day(430 + rng.integers(8) / 48)
        stored_at = fetched_at + timedelta(
            seconds=_random_choice(rng, [1, 3600, 3601, 90_000])
        )
        status = _random_choice(rng, [200, 200, 200, 429, 503, None])
        rows.append(
            (
                response_id,
                *_random_choice(rng, points),
                status,
                _random_choice(rng, bodies),
                fetched_at,
                stored_at,
            )
        )
    return rows + rows[::5]


def _generate_removal_events(
    rng: np.random.Generator, entity_rows: list[tuple]
) -> list[tuple]:
    """Generate closure or removal events around year end, including duplicates, null timestamps and unknown IDs."""
    ids = [row[0] for row in entity_rows] + [-7] * 5
    event_times = [
        datetime(2024, 12, 25, tzinfo=UTC) + timedelta(days)
        for days in (-400, -100, -1, 0, 0.5, 3, 6.9, 7, 20)
    ]
    rows = [
        (
            n,
            _random_choice(rng, ids),
            _random_choice(rng, [None, *event_times]),
            _day(370),
        )
        for n in range(len(ids) // 2)
    ]
    return rows + rows[::5]
