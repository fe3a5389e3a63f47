"""Test request validation and serving. All requests and malformed payloads are synthetic."""

import json
from dataclasses import replace

import pytest
from pytest import approx
from rentlens.functions.literals import create_literal_df
from rentlens.input_schema import Fields
from rentlens.models.averaged import AveragedModel
from rentlens.models.baselines import ConstantRegressor
from rentlens.models.registry import MODELS
from rentlens.operators import cleaning, markets, validation
from rentlens.sources.payloads import decode_payloads
from rentlens.sources.scratch import stage
from tests import made_up


@pytest.fixture(scope="module")
def listings(spark):
    return made_up.listings(
        spark,
        {"bhk": 1, "bathroom": 1, "size_sqft": 300.0},
        {"bhk": 4, "bathroom": 5, "size_sqft": 2000.0},
        {"furnishing_status": "Furnished"},
        {"city": "ASHPUR", "area_locality": "Quay"},
    )


@pytest.fixture(scope="module")
def fields(listings):
    return Fields.of(cleaning.clean(listings))


@pytest.fixture(scope="module")
def validated(spark, fields):
    def validate(*overrides):
        requests_df = spark.createDataFrame(made_up.request_table(list(overrides)))
        return validation.validate(requests_df, fields)

    return validate


def collect_column(df, column):
    return [row[column] for row in df.orderBy("request_id").collect()]


def constant_model(*rents):
    regressor = ConstantRegressor([[rent] for rent in rents])
    return AveragedModel(MODELS["baseline_mean"], [42, 43, 44], regressor, None)


def test_reports_all_validation_errors(validated):
    cases = [
        ({}, []),
        ({"city": "Nowhere"}, ["city:unknown"]),
        ({"city": None}, ["city:required"]),
        ({"bhk": "\N{NO-BREAK SPACE}"}, ["bhk:required"]),
        ({"bhk": "0"}, ["bhk:too_small"]),
        ({"bhk": "0.5"}, ["bhk:not_whole"]),
        ({"bhk": "2d"}, ["bhk:not_number"]),
        ({"bhk": "\N{DEVANAGARI DIGIT TWO}"}, ["bhk:not_number"]),
        ({"size_sqft": "-10"}, ["size_sqft:too_small"]),
        ({"size_sqft": ","}, ["size_sqft:not_number"]),
        ({"size_sqft": "-NaN"}, ["size_sqft:not_finite"]),
        ({"size_sqft": "1e999"}, ["size_sqft:not_finite"]),
        ({"bathroom": "true"}, ["bathroom:not_number"]),
        ({"furnishing_status": "Luxury"}, ["furnishing_status:unknown"]),
        (
            {"city": "Nowhere", "bhk": "0", "size_sqft": "-50", "bathroom": "two"},
            [
                "bathroom:not_number",
                "bhk:too_small",
                "city:unknown",
                "size_sqft:too_small",
            ],
        ),
    ]
    rows = (
        validated(*[overrides for overrides, _ in cases])
        .orderBy("request_id")
        .collect()
    )
    assert [row.errors for row in rows] == [errors for _, errors in cases]
    assert {row.area_locality for row in rows[1:]} == {None}


def test_normalizes_loosely_formatted_input(validated):
    raw_input = {
        "city": " ashPUR ",
        "bhk": "+2.0",
        "size_sqft": "1,2e2",
        "furnishing_status": None,
    }
    row = validated(raw_input).first()
    assert [row[name] for name in raw_input] == ["Ashpur", 2, 1200, "Semi-Furnished"]


def test_warnings_do_not_invalidate_request(validated, fields, listings):
    cases = [
        ({"area_locality": "MILL-ROAD", "size_sqft": "2000"}, []),
        ({"area_locality": "Quay"}, ["area_locality:unknown"]),
        (
            {"area_locality": "", "area_type": " "},
            ["area_locality:missing", "area_type:defaulted"],
        ),
        ({"bathroom": "5"}, ["bathroom:many"]),
        ({"size_sqft": "199"}, ["size_sqft:cramped", "size_sqft:out_of_range"]),
        ({"bhk": "0"}, None),
    ]
    requests_df = validated(*[overrides for overrides, _ in cases])
    warnings_df = validation.with_warnings(
        requests_df, fields, markets.locality_directory(listings)
    )
    assert collect_column(warnings_df, "warnings") == [
        warnings for _, warnings in cases
    ]


def test_non_string_json_values_preserve_raw_text(spark):
    values = ["1.50", "1e2", "1e999", "-0", "7", "true", '[1.0, {"a" : "},:"}]']
    prefix = '{"Area Locality": 3.0, "x": [":"], "Area\\u0020Locality" : '
    payloads = [prefix + value + " }" for value in values]
    payloads += ['{"Area Locality": "1.5\\u0030"}', '{"Area Locality": null}']
    decoded_df = decode_payloads(
        create_literal_df(spark, zip(payloads), "payload string")
    )
    assert [row.area_locality for row in decoded_df.collect()] == [
        *values,
        "1.50",
        None,
    ]
