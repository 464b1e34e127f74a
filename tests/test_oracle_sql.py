"""Every analysis with oracle SQL beside its code equals that SQL's result."""

from pathlib import Path

import pytest

from taxogap import jobs
from tests.conftest import assert_same_rows, duck, scale_dir

SQL_FILES = sorted((Path(jobs.__file__).parent / "plans").glob("*.sql"))
SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_sql(spark, sql_file, scale):
    d = scale_dir(scale)
    job = getattr(jobs, sql_file.stem)
    assert_same_rows(job(spark, d), duck(d), sql_file.read_text())
