"""Tests for fitting, saving and applying feature encoding plans."""

import numpy as np
import pytest

from cornerlot.operators.cleaning import InputError
from cornerlot.operators.encoding import (
    CURVE,
    DROP,
    ONE_HOT,
    STANDARD,
    Encoder,
    fit_vocabulary,
)
from tests.comparing import assert_same_rows
from tests.limits import limits_tightened
from tests.made_up import NAN, frame


def encode_dense(encoder, df):
    rows = encoder.with_vector(encoder.encode(df)).select("id", "features").collect()
    return np.array(
        [vector.toArray() for _, vector in sorted(rows, key=lambda row: row.id)]
    )


def test_loaded_encoder_applies_saved_plan_and_parameters(spark, tmp_path, any_limits):
    schema = "id INT, `the size` DOUBLE, kind STRING, flat DOUBLE, blank DOUBLE"
    train_rows = [
        (0, 1, "b", 0.1, None),
        (1, 2, "a", 0.1, NAN),
        (2, 3, None, 0.1, None),
        (3, NAN, "a", None, None),
    ]
    plan = {
        "flat": STANDARD,
        "absent": DROP,
        "kind": ONE_HOT,
        "the size": STANDARD,
        "blank": STANDARD,
    }
    Encoder.fit(frame(spark, schema, train_rows), plan).save(spark, str(tmp_path))

    test_df = frame(
        spark,
        schema,
        [
            (0, 1, "a", 0.1, 5),
            (1, None, "b", 2.1, 5),
            (2, 2, "new", NAN, 5),
            (3, 3, None, 0.1, 5),
        ],
    )
    expected = [
        [0, 1, 0, -1.224745, NAN],
        [2, 0, 1, NAN, NAN],
        [NAN, 0, 0, 0, NAN],
        [0, 0, 0, 1.224745, NAN],
    ]
    np.testing.assert_allclose(
        encode_dense(Encoder.load(spark, str(tmp_path)), test_df), expected, atol=1e-6
    )


def test_vocabulary_sorts_strings_by_code_point_and_numbers_by_value(spark):
    df = frame(
        spark,
        "name STRING, number DOUBLE",
        zip(["b", "Z", "É", "Unknown", "N_10", "N_2"], [10, 9, NAN, None, 9, -1]),
    )
    name_vocab, number_vocab = (
        fit_vocabulary(df, column).frame.select("slot", "category")
        for column in df.columns
    )
    assert_same_rows(name_vocab, enumerate(["N_10", "N_2", "Unknown", "Z", "b", "É"]))
    assert_same_rows(number_vocab, enumerate([-1, 9, 10]))


def test_curve_encoding_clips_outliers_and_preserves_missing_values(spark):
    encoder = Encoder.fit(
        frame(spark, "id INT, v DOUBLE", [(0, 0), (1, np.expm1(2))]), {"v": CURVE}
    )
    test_df = frame(spark, "id INT, v DOUBLE", [(0, np.expm1(1)), (1, 1e30), (2, None)])
    np.testing.assert_allclose(
        encode_dense(encoder, test_df), [[0, -0.5], [4, 7.5], [NAN, NAN]], atol=1e-9
    )


@pytest.mark.parametrize(
    ("plan", "message"),
    [
        ({"id": "onehot"}, "unknown action onehot"),
        ({"other": STANDARD}, "no column other"),
        ({"id": DROP}, "no column"),
    ],
)
def test_invalid_plan_raises_input_error(spark, plan, message):
    with pytest.raises(InputError, match=message):
        Encoder.fit(spark.range(3), plan)


@pytest.mark.parametrize("kinds", [2, 30])
def test_narrow_and_wide_plans_produce_same_vector_column(spark, kinds):
    columns = (
        f"nullif(id % {kinds}, 1) AS kind",
        "nullif(id % 3, 2) AS size",
        "7 AS flat",
    )
    df = spark.range(30).selectExpr("id", *columns)
    encoder = Encoder.fit(
        df, {"size": STANDARD, "kind": ONE_HOT, "flat": STANDARD, "id": CURVE}
    )
    narrow_df = encoder.with_vector(encoder.encode(df))
    with limits_tightened(spark):
        wide_df = encoder.with_vector(encoder.encode(df))
    assert wide_df.schema["features"].metadata == narrow_df.schema["features"].metadata
    assert sorted(map(repr, wide_df.collect())) == sorted(
        map(repr, narrow_df.collect())
    )
