"""Builders for small rental test tables. All locations, rents and requests are synthetic."""

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rentlens.settings import SCORES
from rentlens.sources.tables import LISTING_FIELDS, REQUEST_LABELS

_ARROW_TYPES = {
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}
LISTING_SCHEMA = pa.schema(
    {
        "listing_id": pa.int64(),
        **{name: _ARROW_TYPES[t] for name, t in LISTING_FIELDS.items()},
    }
)
REQUEST_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "session_id": pa.int64(),
        "requested_at": pa.timestamp("us", "UTC"),
        **dict.fromkeys(REQUEST_LABELS, pa.string()),
    }
)
SUBMISSION_SCHEMA = pa.schema(
    {
        "submission_id": pa.int64(),
        "study_id": pa.int64(),
        "submitted_at": pa.timestamp("us", "UTC"),
        **dict.fromkeys(["model_name", *SCORES], pa.string()),
    }
)
CSV_HEADER = (
    "Posted On,BHK,Rent,Size,Floor,Area Type,Area Locality,City,Furnishing Status,"
    "Tenant Preferred,Bathroom,Point of Contact"
)
NOON = dt.datetime(2024, 4, 1, 12, tzinfo=dt.UTC)

DEFAULT_HOME = {
    "posted_on": dt.date(2024, 4, 1),
    "bhk": 2,
    "rent": 20_000,
    "size_sqft": 900.0,
    "floor_text": "1 out of 3",
    "area_type": "Super Area",
    "area_locality": "Mill Road",
    "city": "Ashpur",
    "furnishing_status": "Semi-Furnished",
    "tenant_preferred": "Bachelors/Family",
    "bathroom": 2,
    "point_of_contact": "Contact Owner",
}
CITY_RATES = {"Ashpur": 14, "Birnagar": 24, "Coldabad": 55}


def listing_table(overrides: list[dict]) -> pa.Table:
    """Build one listing per dict of ``DEFAULT_HOME`` overrides, with IDs starting at 1."""
    rows = [
        {"listing_id": i, **DEFAULT_HOME, **override}
        for i, override in enumerate(overrides, 1)
    ]
    return pa.Table.from_pylist(rows, LISTING_SCHEMA)


def listings(spark: SparkSession, *overrides: dict) -> DataFrame:
    return spark.createDataFrame(listing_table(list(overrides)))


def request_table(overrides: list[dict]) -> pa.Table:
    """Build one request per dict of overrides, defaulting to ``DEFAULT_HOME`` values as strings."""
    defaults = {
        "session_id": 1,
        "requested_at": NOON,
        **{f: str(DEFAULT_HOME[f]) for f in REQUEST_LABELS},
    }
    rows = [
        {"request_id": i, **defaults, **override}
        for i, override in enumerate(overrides, 1)
    ]
    return pa.Table.from_pylist(rows, REQUEST_SCHEMA)


def csv_line(**overrides) -> str:
    """Format ``DEFAULT_HOME`` as a CSV feed line, writing overrides verbatim."""
    return ",".join(str(value) for value in (DEFAULT_HOME | overrides).values())


def submission_table(overrides: list[dict]) -> pa.Table:
    """Build one submission per dict of overrides, timestamped ``minute`` minutes after noon."""
    defaults = {"study_id": 1, "model_name": "Ridge", **dict.fromkeys(SCORES, "1 ± 0")}
    rows = [
        {
            "submission_id": i,
            "submitted_at": NOON + dt.timedelta(minutes=override.get("minute", 0)),
        }
        | defaults
        | override
        for i, override in enumerate(overrides, 1)
    ]
    return pa.Table.from_pylist(rows, SUBMISSION_SCHEMA)


def generate_homes(count: int, seed: int) -> list[dict]:
    """Generate homes with noisy rents based on city, locality, size, furnishing and contact."""
    rng = np.random.default_rng(seed)
    furnishing_factors = {"Furnished": 1.5, "Semi-Furnished": 1.0, "Unfurnished": 0.7}
    contact_factors = {
        "Contact Owner": 1.0,
        "Contact Agent": 1.4,
        "Contact Builder": 1.1,
    }

    def sample(options, probabilities=None) -> str:
        return str(rng.choice(list(options), p=probabilities))

    homes = []
    for _ in range(count):
        city = sample(CITY_RATES)
        ward = int(rng.zipf(1.4)) % 40
        bhk = int(rng.integers(1, 5))
        furnishing = sample(furnishing_factors)
        contact = sample(contact_factors, [0.6, 0.36, 0.04])
        size = float(round(400 * bhk * rng.lognormal(0, 0.25)))
        local_rate = CITY_RATES[city] * (0.8 + ward % 5 / 10)
        rent_per_sqft = (
            local_rate * furnishing_factors[furnishing] * contact_factors[contact]
        )
        homes.append(
            {
                "city": city,
                "area_locality": f"Ward {ward}",
                "bhk": bhk,
                "bathroom": max(bhk - int(rng.integers(2)), 1),
                "size_sqft": size,
                "rent": int(round(rent_per_sqft * size * rng.lognormal(0, 0.1), -2)),
                "furnishing_status": furnishing,
                "point_of_contact": contact,
                "area_type": sample(["Super Area", "Carpet Area"]),
                "tenant_preferred": sample(["Bachelors/Family", "Family"]),
            }
        )
    return homes


EDGE_CASE_HOMES = [
    {"city": None},
    {"city": "Lone Town", "size_sqft": 700.0},
    {"city": "\tAshpur\N{NO-BREAK SPACE}", "area_locality": "  WARD-1!"},
    {"area_locality": None},
    {"area_locality": "\N{DEVANAGARI LETTER KA}"},
    {"furnishing_status": None, "posted_on": None},
    *[{"area_type": "Plot Area", "rent": 15_000 + 100 * i} for i in range(5)],
    *[{"size_sqft": 45.0 + i, "rent": 21_000} for i in range(4)],
    *[{"size_sqft": 9_000.0 + i, "rent": 100} for i in range(4)],
    {"size_sqft": float("nan")},
    {"size_sqft": float("inf")},
    {"size_sqft": -5.0},
    {"bhk": None},
    {"bathroom": -1},
    {"bhk": 0},
    {"rent": 9_000_000},
    *[{}] * 30,
]

EDGE_CASE_REQUESTS = [
    {"city": " birNAGAR ", "size_sqft": "1,250", "area_locality": "ward_1"},
    {"area_locality": None, "furnishing_status": ""},
    {"bhk": "4", "bathroom": "1", "size_sqft": "9000"},
    {"city": "Nowhere", "bhk": "two"},
    {"size_sqft": "1e999"},
    {},
    {},
    {"request_id": 1_000},
    {"request_id": 1_000},
]


def write_tables(output_dir: Path) -> str:
    """Write listings, unpriced listings and requests, each with typical and edge-case rows."""
    pq.write_table(
        listing_table(generate_homes(1_200, 1) + EDGE_CASE_HOMES),
        output_dir / "listings.parquet",
    )
    unpriced = listing_table(
        generate_homes(40, 2) + EDGE_CASE_HOMES + [{"city": "New Town"}]
    )
    unpriced = unpriced.drop_columns("rent").rename_columns({"listing_id": "home_id"})
    pq.write_table(unpriced, output_dir / "unpriced_listings.parquet")
    requests = [
        {field: str(home[field]) for field in REQUEST_LABELS}
        for home in generate_homes(40, 3)
    ]
    pq.write_table(
        request_table(requests + EDGE_CASE_REQUESTS),
        output_dir / "estimate_requests.parquet",
    )
    payloads = {"message_id": [1], "payload": ["{}"]}
    pq.write_table(pa.table(payloads), output_dir / "request_payloads.parquet")
    return str(output_dir)
