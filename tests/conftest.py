import math
import os
from decimal import Decimal
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("gridcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridcast-tests-"))
    yield session


@pytest.fixture
def rng():
    return np.random.default_rng(3)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_root):
    return os.path.join(data_root, "odd")


def normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        sample = out[c].dropna()
        if out[c].dtype == object and len(sample) and type(sample.iloc[0]).__name__ == "date":
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys, atol=1e-6, rtol=1e-9):
    """Rows match by key; numbers within tolerance, everything else exactly."""
    actual, expected = normalise(actual), normalise(expected)
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual.sort_values(list(keys), na_position="first").reset_index(drop=True)
    e = expected[list(actual.columns)].sort_values(list(keys), na_position="first").reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if x is None or (isinstance(x, float) and math.isnan(x)):
                assert y is None or (isinstance(y, float) and math.isnan(y)) or pd.isna(y), (c, i, x, y)
                continue
            number = (float, int, Decimal)
            if isinstance(x, number) and not isinstance(x, bool) and isinstance(y, number):
                assert abs(float(x) - float(y)) <= atol + rtol * abs(float(y)), (c, i, x, y, a.iloc[i].to_dict())
            else:
                assert pd.isna(y) is False and x == y, (c, i, x, y)
