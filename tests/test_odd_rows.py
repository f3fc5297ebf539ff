"""Jobs run on the small table copy with nulls, repeated rows and repeated keys."""
import inspect

import pytest

from jobs import MODULES, job


def _table_jobs():
    names = []
    for m in MODULES:
        if m.__name__.endswith(("detection", "streams")):
            continue  # model and stream jobs are covered by their own tests
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == m.__name__ and params[:2] == ["spark", "data_dir"]:
                names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", _table_jobs())
def test_job_runs_on_odd_rows(spark, data_root, name):
    job(name)(spark, f"{data_root}/odd").collect()
