import os

import duckdb
import pandas as pd
import pytest

from edumetry.session import build_session

PROJECT_TABLES = (
    "responses", "test_responses", "answer_meta", "student_meta", "question_meta", "subject_meta",
    "questions", "interactions", "submissions", "actions",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="edumetry-tests")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            series = out[col]
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
        elif pd.api.types.infer_dtype(out[col], skipna=True) == "date":
            out[col] = pd.to_datetime(out[col]).astype("datetime64[us]")
        elif out[col].dtype == object:
            out[col] = out[col].where(out[col].notna(), None)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, rtol=1e-9, ordered=False):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual)
    e = _normalise(expected)
    if not ordered:
        sort_cols = list(keys) if keys else list(a.columns)
        a = a.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
        e = e.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
    for col in a.columns:
        left, right = a[col], e[col]
        if pd.api.types.is_float_dtype(left) or pd.api.types.is_float_dtype(right):
            lv = pd.to_numeric(left, errors="coerce").astype(float)
            rv = pd.to_numeric(right, errors="coerce").astype(float)
            both_null = lv.isna() & rv.isna()
            close = (lv - rv).abs() <= rtol * (1 + rv.abs())
            bad = ~(both_null | close)
            assert not bad.any(), f"column {col} differs:\n{pd.concat([a[bad], e[bad]], axis=1).head()}"
        else:
            lv = left.astype(object).where(left.notna(), None).tolist()
            rv = right.astype(object).where(right.notna(), None).tolist()
            lv = [x.item() if hasattr(x, "item") else x for x in lv]
            rv = [x.item() if hasattr(x, "item") else x for x in rv]
            diff = [i for i, (x, y) in enumerate(zip(lv, rv)) if x != y]
            assert not diff, f"column {col} differs at rows {diff[:5]}: {[lv[i] for i in diff[:5]]} vs {[rv[i] for i in diff[:5]]}"


def check_against_sql(df, sql: str, source_dir: str, keys=None, ordered=False, rtol=1e-9):
    actual = df.toPandas()
    expected = duck(source_dir).execute(sql).df()
    assert_frames_match(actual, expected, keys=keys, ordered=ordered, rtol=rtol)
    return actual
