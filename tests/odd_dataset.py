"""Generate a small edge-case dataset. All values, including the malformed strings, are synthetic."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")

PICKUPS = [
    None,
    datetime(2001, 5, 5, 5),
    datetime(2008, 12, 31, 23, 59, 59, 999999),
    datetime(2009, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 55),
    datetime(2025, 1, 6, 5, 59, 59),
    datetime(2025, 1, 6, 6),
    datetime(2025, 1, 6, 10, 0, 59),
    datetime(2025, 1, 6, 10, 0, 59, 500000),
    datetime(2025, 2, 1),
    datetime(2025, 2, 1, 0, 0, 0, 1),
    datetime(2025, 2, 20, 12),
    datetime(2025, 2, 28, 23, 59, 58, 250000),
    datetime(2025, 3, 9, 1, 50),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 10),
    datetime(2025, 4, 26, 18),
    datetime(2025, 5, 2),
    datetime(2099, 7, 1, 17),
]
DURATIONS = [None, -90, 0, 0, 2, 2, 58, 600, 600, 1200, 1200, 4000, 400 * 86400]
FARES = [
    None,
    math.nan,
    math.inf,
    -4.5,
    0.0,
    500.01,
    500.0,
    0.01,
    *[7.0, 13.25, 31.0] * 6,
]
MILES = [None, math.nan, 0.0, 100.01, 100.0, *[2.0, 3.7, 10.0] * 5]
TIPS = [None, -1.0, -0.0, 0.0, 0.0, 1.0, 2.35, 4.0, 900.0]
ZONES = [None, 1, 1, 2, 3, 4, -7, 999]
NAMES = [None, "", "Quay", "quay", "Quay ", "Høj", 'The "Row"']
TABLES = ["a.raw", "a.raw_old", "b.fct", "c.größe 1", "d.idle"]

TEXT_TIMES = [
    *[
        "2025-03-09 02:30:00",
        " 2024-02-29 23:59:59  ",
        "1900-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    * 4,
    *[
        None,
        "",
        "  ",
        "2025-02-29 10:00:00",
        "1899-12-31 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:60",
    ],
    *[
        "2025-01-01T10:00:00",
        "2025-01-01",
        "2025-1-1 10:00:00",
        "2025-01-01 10:00:00\n",
        "2025-13-01 10:00:00",
    ],
]
TEXT_NUMBERS = [
    *["1", " 007 ", "-0", "999999999", None, ""] * 8,
    *[
        "2.50",
        "-0.123456789",
        "1234567890",
        "1.",
        ".5",
        "+1",
        "1e3",
        "NaN",
        "N/A",
        "1,5",
        "$3",
        "１２",
        "\t1",
        "1\n",
    ],
    "9" * 5000,
]
MALFORMED_BODIES = [
    "",
    " ",
    "null",
    "{}",
    '"x"',
    "[1]",
    '["x",null]',
    '[["x"]]',
    '["x"',
    "['x']",
    '["x"] y',
    '["x",]',
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write every input table as Parquet, sampling values from the edge-case lists above."""
    for name, table in _make_tables(Random(seed)).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_dataset(output_dir: Path) -> str:
    """Write every input table as an empty Parquet file with its usual schema."""
    for name, table in _make_tables(Random(0)).items():
        pq.write_table(table.slice(0, 0), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_tables(rng: Random) -> dict[str, pa.Table]:
    trips = pa.concat_tables(
        [
            _trips(rng, 700, ["2025-01", "2025-03"]),
            _make_mostly_valid_trips(rng, "2025-02"),
        ]
    )
    trips = pa.concat_tables(
        [trips, trips.slice(0, 80), _redeliver_trips(trips.slice(40, 80), "2025-03")]
    )
    unchanged = _redeliver_trips(trips.slice(0, 12), "2025-03")
    reissued = pa.concat_tables([unchanged, _trips(rng, 9, ["2025-03", "2025-06"])])
    paths = _make_paths()
    snapshots = _make_snapshots(rng)
    return {
        "taxi_trips": trips,
        "reissued_trips": reissued,
        "archive_trips": _make_archive_trips(rng),
        "text_trips": _make_text_trips(rng),
        "trip_changes": _make_trip_changes(rng),
        "taxi_zones": _make_zone_rows(
            rng, {"location_id": pa.array([1, 2, 3, 5], LONG)}
        ),
        "zone_extracts": _make_zone_extracts(rng),
        "order_batches": _make_orders(),
        "table_snapshots": snapshots,
        "file_log": _make_file_log(rng, snapshots["snapshot_id"].to_pylist(), paths),
        "store_objects": _make_storage_objects(rng, paths),
        "file_registries": _make_registries(rng, paths),
    }


def _trips(rng: Random, num_rows: int, load_months: list[str]) -> pa.Table:
    def sample_column(values: list, dtype: pa.DataType) -> pa.Array:
        return pa.array(rng.choices(values, k=num_rows), dtype)

    pickups = rng.choices(PICKUPS, k=num_rows)
    dropoffs = [
        (
            None
            if seconds is None
            else (pickup or PICKUPS[-1]) + timedelta(seconds=seconds)
        )
        for pickup, seconds in zip(
            pickups, rng.choices(DURATIONS, k=num_rows), strict=True
        )
    ]
    # Limit non-finite tips to two pickup hours so the other hours have finite aggregates to compare.
    non_finite_tips_by_hour = {1: [math.nan], 17: [math.inf]}
    tips = [
        rng.choice(TIPS + non_finite_tips_by_hour.get(pickup and pickup.hour, []))
        for pickup in pickups
    ]
    return pa.table(
        {
            "load_month": sample_column(load_months, TEXT),
            "medallion_id": sample_column([None, -1, 1, 2, 3, 11, 2**40], LONG),
            "vendor_id": sample_column([None, 1, 2], LONG),
            "tpep_pickup_datetime": pa.array(pickups, TIME),
            "tpep_dropoff_datetime": pa.array(dropoffs, TIME),
            "passenger_count": sample_column([None, 0, 1], LONG),
            "trip_distance": sample_column(MILES, DOUBLE),
            "rate_code": sample_column([None, 1], LONG),
            "store_and_fwd_flag": sample_column([None, "N", "n", "Y ", ""], TEXT),
            "pu_location_id": sample_column(ZONES, LONG),
            "do_location_id": sample_column(ZONES, LONG),
            "payment_type": sample_column([None, 1, 1, 2], LONG),
            "fare_amount": sample_column(FARES, DOUBLE),
            "extra": sample_column([None, math.nan, 0.0, -0.0], DOUBLE),
            "tip_amount": pa.array(tips, DOUBLE),
            "tolls_amount": sample_column([None, 0.0], DOUBLE),
            "congestion_surcharge": sample_column([None, 2.25], DOUBLE),
            "total_amount": sample_column([None, 20.0], DOUBLE),
        }
    )


def _make_mostly_valid_trips(rng: Random, load_month: str) -> pa.Table:
    """Generate a monthly batch in which exactly 10% of the rows are invalid."""
    pickups = rng.choices(PICKUPS[8:], k=40)
    overrides = {
        "tpep_pickup_datetime": pa.array(pickups, TIME),
        "tpep_dropoff_datetime": pa.array(
            [pickup + timedelta(minutes=9) for pickup in pickups], TIME
        ),
        "trip_distance": pa.array([0.0] * 4 + [1.5] * 36),
        "fare_amount": pa.array([11.0] * 40),
        "tip_amount": pa.array([2.0] * 40),
    }
    return _with_columns(_trips(rng, 40, [load_month]), overrides)


def _redeliver_trips(trips: pa.Table, load_month: str) -> pa.Table:
    """Copy trips into the given load month, flipping the sign of each zero in the `extra` column."""
    extras = [-extra if extra == 0 else extra for extra in trips["extra"].to_pylist()]
    return _with_columns(
        trips,
        {
            "load_month": pa.array([load_month] * len(trips)),
            "extra": pa.array(extras, DOUBLE),
        },
    )


def _with_columns(table: pa.Table, columns: dict[str, pa.Array]) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def _make_archive_trips(rng: Random) -> pa.Table:
    trips = _trips(rng, 60, ["2024-04", "2024-06", "2024-07"])
    legacy_columns = {
        "passenger_count": trips["passenger_count"].cast(pa.int32()),
        "payment_type": trips["payment_type"].cast(pa.int32()),
        "trip_distance": pa.array(rng.choices([None, 0.1, 4.81], k=60), pa.float32()),
        "meter_note": pa.array(rng.choices([None, "one\ntwo" * 500], k=60), TEXT),
    }
    renames = {
        f"tpep_{event}_datetime": f"{event}_datetime" for event in ("pickup", "dropoff")
    } | {"extra": "surcharge"}
    projected = trips.drop_columns(
        ["rate_code", "store_and_fwd_flag", "congestion_surcharge"]
    )
    return _with_columns(projected, legacy_columns).rename_columns(renames)


def _make_text_trips(rng: Random, num_rows: int = 400) -> pa.Table:
    timestamps = {
        name: rng.choices(TEXT_TIMES, k=num_rows)
        for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    }
    numeric_columns = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "payment_type",
    )
    numbers = {name: rng.choices(TEXT_NUMBERS, k=num_rows) for name in numeric_columns}
    return pa.table(
        {
            "line_id": list(range(num_rows)),
            "load_month": ["2025-01"] * num_rows,
            **timestamps,
            **numbers,
        }
    )


def _make_trip_changes(rng: Random, num_rows: int = 150) -> pa.Table:
    trips = _trips(rng, num_rows, ["2025-01"])
    trip_columns = (
        "medallion_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
    )
    changes = pa.table(
        {
            "change_id": list(range(num_rows)),
            "changed_at": pa.array(
                [datetime(2025, 4, rng.randint(1, 3)) for _ in range(num_rows)], TIME
            ),
            "change_type": rng.choices(
                ["upsert", "upsert", "upsert", "upsert", "delete", "DELETE"], k=num_rows
            ),
            **{
                name: trips[name]
                for name in (*trip_columns, "fare_amount", "tip_amount", "payment_type")
            },
        }
    )
    return pa.concat_tables([changes, changes.slice(0, 30)])


def _make_zone_rows(rng: Random, keys: dict[str, pa.Array]) -> pa.Table:
    num_rows = len(keys["location_id"])
    weights = [2, 1, 20, 1, 1, 1, 1]
    attributes = ("borough", "zone_name", "service_zone")
    return pa.table(
        keys
        | {
            name: pa.array(rng.choices(NAMES, weights, k=num_rows), TEXT)
            for name in attributes
        }
    )


def _make_zone_extracts(rng: Random) -> pa.Table:
    timestamps = [
        datetime(2024, 12, 2, 6) + timedelta(weeks=week) for week in range(16)
    ] + [datetime(2025, 1, 1)]
    sampled_keys = [
        (zone_id, timestamp)
        for zone_id in (1, 2, 3, 5)
        for timestamp in timestamps
        if rng.random() < 0.8
    ]
    zone_ids, extracted_at = zip(*sampled_keys, strict=True)
    extracts = _make_zone_rows(
        rng,
        {
            "location_id": pa.array(zone_ids, LONG),
            "extracted_at": pa.array(extracted_at, TIME),
        },
    )
    null_attribute_rows = pa.Table.from_pylist(
        [{"location_id": 4, "extracted_at": timestamp} for timestamp in timestamps],
        extracts.schema,
    )
    return pa.concat_tables([extracts, extracts.slice(0, 9), null_attribute_rows])


def _make_orders() -> pa.Table:
    return pa.table(
        {
            "batch_no": [-1, -1, 2, 9, 9, 10, 10, 11],
            "id": [1, None, 2, 3, 3, None, 4, 5],
            "name": ["Ana", None, " Bo ", "Cy", "Cy", "Di", "", None],
            "category": ["a", "A", None, "b", "b", "c", "c", "c"],
            "amount": [1.0, 2.0, None, -3.5, -3.5, 4.0, 5.0, 6.25],
        }
    )


def _make_paths() -> list[str]:
    landing_files = [
        "year=2024/month=11/a.parquet",
        "year=2024/month=11/a (1).parquet",
        "year=2025/month=02/é\U0001f695.parquet",
        "year=2025/month=02/é￮.parquet",
        "year=2025/month=03/b.PARQUET",
        "year=2025/month=09/c.parquet",
        "year=2008/month=12/d.parquet",
        "year=2023/month=13/e.parquet",
        "year=2023/month=1/f.parquet",
        'g\n"h".parquet',
    ]
    warehouse_files = [f"data/{index}.parquet" for index in range(9)]
    warehouse_files += ["metadata/1.metadata.json", "metadata/s.avro", "metadata"]
    registered_tables = TABLES + [
        f"broken.t{index}" for index in range(len(MALFORMED_BODIES))
    ]
    return [
        *(f"landing/{table}/{name}" for table in TABLES for name in landing_files),
        *(f"warehouse/{table}/{name}" for table in TABLES for name in warehouse_files),
        *(
            f"landing/{table}/year=2026/month=01/z.parquet"
            for table in registered_tables
        ),
        *[
            "readme",
            "landing/stray.parquet",
            "warehouse/gone.t/data/_SUCCESS",
            "Warehouse/a.raw/data/1.parquet",
        ],
    ]


def _make_snapshots(rng: Random) -> pa.Table:
    commit_counts = [
        (table, count) for table, count in zip(TABLES, (150, 12, 25, 6, 1), strict=True)
    ]
    all_ids = rng.sample(range(1, 10**6), sum(count for _, count in commit_counts))
    rows = []
    for table, count in commit_counts:
        snapshot_ids = all_ids[len(rows) : len(rows) + count]
        for index, version in enumerate(sorted(rng.sample(range(-5, 400), count))):
            previous_id = snapshot_ids[index - 1] if index else None
            random_parent_id = rng.choice(
                [
                    *rng.choices(snapshot_ids, k=5),
                    rng.choice(all_ids),
                    snapshot_ids[index],
                    None,
                    -1,
                ]
            )
            rows.append(
                {
                    "snapshot_id": snapshot_ids[index],
                    "table_name": table,
                    "version_no": version,
                    "parent_id": (
                        previous_id if rng.random() < 0.85 else random_parent_id
                    ),
                    "committed_at": datetime(2025, 4, 1)
                    + timedelta(hours=12 * (index - count + rng.randint(0, 6))),
                    "operation": rng.choice(
                        ["append", "overwrite", "compact", "Compact", "rollback"]
                    ),
                    "tags": rng.choices([None, [], ["kept"], [None]], [30, 30, 1, 1])[
                        0
                    ],
                }
            )
    return pa.Table.from_pylist(rows).cast(
        pa.schema(
            zip(
                rows[0],
                [LONG, TEXT, LONG, LONG, TIME, TEXT, pa.list_(TEXT)],
                strict=True,
            )
        )
    )


def _make_file_log(rng: Random, snapshot_ids: list[int], paths: list[str]) -> pa.Table:
    pickup_bounds = [
        None,
        datetime(2025, 2, 1),
        datetime(2025, 3, 1),
        datetime(2025, 4, 1),
    ]
    logged_paths = rng.sample(paths, 70)
    rows = [
        {
            "snapshot_id": snapshot_id,
            "file_path": path,
            "file_action": rng.choice(["add", "add", "remove", "remove", "ADD"]),
            "partition_month": rng.choice([None, "2025-01"]),
            "record_count": rng.choice([0, 5, 2**33]),
            "file_size": rng.choice([0, 100, 2**25 - 1, 2**25 - 1, 2**25]),
            "min_pickup": rng.choice(pickup_bounds),
            "max_pickup": rng.choice(pickup_bounds),
        }
        for snapshot_id in [*snapshot_ids, -1, -2]
        for path in rng.sample(
            logged_paths if snapshot_id > 0 else paths, rng.randint(0, 6)
        )
    ]
    return pa.Table.from_pylist(rows)


def _make_storage_objects(rng: Random, paths: list[str]) -> pa.Table:
    rows = [
        {
            "object_path": path,
            "size_bytes": 0 if "d.idle" in path else rng.choice([0, 100]),
            "modified_at": rng.choice(
                [datetime(2025, 1, 1), datetime(2025, 4, 27), datetime(2025, 4, 28)]
            ),
            "etag": rng.choice([None, "aa", "AA"]),
        }
        for path in paths
        if rng.random() < 0.9
    ]
    return pa.Table.from_pylist(rows)


def _make_registries(rng: Random, paths: list[str]) -> pa.Table:
    bodies = {
        TABLES[0]: json.dumps(
            rng.choices(paths[:6], k=3000) + ["landing/a.raw/gone.parquet", paths[12]]
        ),
        TABLES[1]: " [\n] ",
        TABLES[3]: json.dumps(rng.sample(paths[:50], 25), ensure_ascii=False, indent=1),
        "e.unused": "[]",
        **{f"broken.t{index}": body for index, body in enumerate(MALFORMED_BODIES)},
        TABLES[2]: '["landing/b.fct/',
    }
    return pa.table({"table_name": list(bodies), "body": list(bodies.values())})
