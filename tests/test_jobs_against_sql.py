"""Compare every job that has an exact result with its reference SQL query in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import cardmart
from cardmart.plans.loading.sql import FACT_NATURAL_APPEND
from cardmart.plans.marts.sketches import approx_hot_keys
from cardmart.plans.marts.sql import HOT_KEYS
from cardmart.streaming.ingest import stream_fact_append
from tests.support import LARGE_SCALE_CONF, assert_same_rows, collect_dicts, run_sql


def pair_jobs_with_sql() -> dict:
    """Pair each job with the constant of the same name in its package's `sql` module."""
    pairs = [(approx_hot_keys, HOT_KEYS), (stream_fact_append, FACT_NATURAL_APPEND)]
    modules = {
        m.name: importlib.import_module(m.name)
        for m in pkgutil.walk_packages(cardmart.__path__, "cardmart.")
    }
    for module in modules.values():
        sql_module = modules.get(f"{module.__package__}.sql")
        for name, job in vars(module).items():
            if getattr(job, "__module__", None) == module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                pairs.append((job, getattr(sql_module, name.upper())))
    return {job.__name__: (job, sql) for job, sql in pairs}


JOBS = pair_jobs_with_sql()


@pytest.fixture(scope="module")
def runs(request, spark, data_root, awkward_bank, empty_bank):
    """Provide a (location, rows) future per selected case. Small jobs leave cores idle, so four run concurrently."""
    large_scale_session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(name, value)
    setups = {
        "sample": (spark, str(data_root / "sf0.01")),
        "awkward_as_if_large": (large_scale_session, awkward_bank),
        "empty": (spark, empty_bank),
    }

    def run_job(name, tables):
        session, location = setups[tables]
        return location, collect_dicts(JOBS[name][0](session, location))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward_as_if_large", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(runs, name, tables):
    location, rows = runs[name, tables].result()
    expected = run_sql(location, JOBS[name][1])
    assert expected or tables == "empty", "the data do not exercise this job"
    assert_same_rows(rows, expected)
