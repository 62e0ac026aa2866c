"""Each report with reference SQL returns the same rows as DuckDB.

Checked on the sf0.01 tables and on the odd tables, whose nulls, repeated
rows and repeated keys exercise the null and tie rules.
"""

import pytest

from tripsight.plans import jobs, oracle
from compare import same_rows

SQL = oracle.all_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(name, folder, spark, duck_for, data_root):
    df = getattr(jobs, name)(spark, str(data_root / folder))
    got = [tuple(r) for r in df.collect()]
    res = duck_for(folder).execute(SQL[name])
    cols = [c[0] for c in res.description]
    assert cols == df.columns
    same_rows(got, res.fetchall())
