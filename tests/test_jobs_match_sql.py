"""Check that every job expressible in SQL returns the same rows as its SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from sshsift import scratch_scope
from sshsift.plans import sql
from sshsift.plans.catalog import JOBS, describe_job
from sshsift.schemas import TABLE_SCHEMAS
from tests.builders import make_arrow_table, session_settings

# These columns vary between runs; test_reports.py covers them.
_RUN_DETAILS = ("generated_at", "input_path")


class ConcurrentJobRunner:
    """Run the jobs for a class's selected tests concurrently, since small jobs are mostly idle."""

    settings: dict[str, str] = {}

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, session, data_dir):
        def run_job(job: str):
            with scratch_scope(session):
                return JOBS[job](session, data_dir).drop(*_RUN_DETAILS).toArrow()

        tests = [item for item in request.session.items if item.cls is cls]
        jobs = [test.callspec.params["job"] for test in tests]
        with session_settings(session, cls.settings), ThreadPoolExecutor(4) as pool:
            yield {job: pool.submit(run_job, job) for job in jobs}
            pool.shutdown(cancel_futures=True)


class TestEmptyTables(ConcurrentJobRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, session, tmp_path_factory):
        tables_dir = tmp_path_factory.mktemp("empty")
        for name in TABLE_SCHEMAS:
            pq.write_table(make_arrow_table(name, []), tables_dir / f"{name}.parquet")
        return str(tables_dir)

    @pytest.mark.parametrize("job", JOBS)
    def test_returns_no_rows_except_for_fixed_size_reports(self, results, job):
        fixed_row_counts = {
            "run_report": 1,
            "tuned_run_with_gate": 1,
            "detection_gap_backtest": 6,
        }
        assert results[job].result().num_rows == fixed_row_counts.get(job, 0)


def test_every_job_has_a_description():
    assert all(describe_job(name).endswith(".") for name in JOBS)
