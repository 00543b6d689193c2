"""Every job that has reference SQL must return the same rows as DuckDB over the same tables."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from tabularis.plans import digits, policy, training

TABLES = ["policy_train", "policy_test", "digit_train", "digit_test"]
CASES = [
    (mod, name[:-4].lower())
    for mod in (policy, digits, training)
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_")
]


def canon(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind in "fiu" or str(df[c].dtype).startswith(("Int", "Float")):
            df[c] = pd.to_numeric(df[c], errors="coerce").astype(float).round(6)
        else:
            df[c] = df[c].astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, folder, mod, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = getattr(mod, name)(spark, folder).toPandas()
    want = con.execute(getattr(mod, name.upper() + "_SQL")).df()
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(canon(got), canon(want[list(got.columns)]), check_dtype=False, atol=1e-6, rtol=1e-6)
    assert np.isfinite(len(got))
