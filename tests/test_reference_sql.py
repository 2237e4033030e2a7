"""Every query with reference SQL returns exactly the reference's rows and
column names, on regular data and on the odd copy (NULLs, repeats, repeated
keys)."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans import sql as reference
from support import assert_same_rows, duck_columns, duck_over, duck_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = data_dir / request.param
    return path, duck_over(path)


@pytest.mark.parametrize("name", reference.names())
def test_matches_reference(spark, folder, name):
    path, con = folder
    text = reference.reference_sql(name)
    df = getattr(jobs, name)(spark, str(path))
    assert df.columns == duck_columns(con, text)
    assert_same_rows(spark_rows(df), duck_rows(con, text), name)
