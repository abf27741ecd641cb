"""Every job with a DuckDB statement returns exactly that statement's rows.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys, defective documents).
"""

import os

import pytest

from linewise.plans import behaviour, behaviour_sql, chat, chat_sql, fragments, fragments_sql
from linewise.plans import leaderboards, leaderboards_sql, lookups, lookups_sql, report, report_sql
from oracle import assert_same

PAIRS = [
    (lookups, lookups_sql), (chat, chat_sql), (leaderboards, leaderboards_sql), (fragments, fragments_sql),
    (behaviour, behaviour_sql), (report, report_sql),
]


def _jobs():
    for mod, sqlmod in PAIRS:
        for name in sorted(dir(sqlmod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    yield pytest.param(getattr(mod, job), getattr(sqlmod, name), id=job)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", list(_jobs()))
def test_job_matches_statement(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same(job(spark, folder), folder, sql)
