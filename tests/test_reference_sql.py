"""Every job with reference SQL returns the same rows as its DuckDB statement.

Checked on the regular sample and on the odd sample, whose tables carry NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from haulstar import runs
from haulstar.oracles import oracle_queries
from tests.compare import diff_rows, duckdb_with_sources

CHECKED_HERE = sorted(name for name in oracle_queries() if hasattr(runs, name))
FOLDERS = ("sf0.01", "odd")

_ducks: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _ducks:
        _ducks[folder] = duckdb_with_sources(folder)
    return _ducks[folder]


@pytest.mark.parametrize("sample", FOLDERS)
@pytest.mark.parametrize("job", CHECKED_HERE)
def test_matches_reference(spark, data_dir, sample, job):
    folder = os.path.join(data_dir, sample)
    result = getattr(runs, job)(spark, folder)
    reference = _duck(folder).execute(oracle_queries()[job])
    ref_columns = [d[0] for d in reference.description]
    assert result.columns == ref_columns
    problems = diff_rows(result.collect(), reference.fetchall())
    assert not problems, "\n".join(problems)
