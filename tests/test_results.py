"""Compare every job that has an exact result with its brute-force and SQL implementations on fuzzed tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderwire.cli import JOBS
from orderwire.statements import get_duckdb_statements
from tests.brute_force import EXPECTED, World
from tests.compare import (
    UNCHECKED_COLUMNS,
    assert_same_rows,
    strip_timezone,
    collect_rows,
    run_duckdb,
)


@pytest.fixture(scope="module")
def results(request, spark, unruly_dir):
    """Yield a future for each selected job's rows. Jobs run concurrently because each mostly waits on small tables."""

    def run_job(job):
        return collect_rows(
            JOBS[job](spark, unruly_dir).drop(*UNCHECKED_COLUMNS.get(job, []))
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run_job, job) for job in dict.fromkeys(selected_jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_brute_force(job, results, unruly_dir):
    expected = list(EXPECTED[job](World(unruly_dir)))
    assert expected
    assert_same_rows(results[job].result(), expected)


@pytest.mark.parametrize("job", get_duckdb_statements())
def test_job_matches_duckdb_sql(job, results, unruly_dir):
    utc_rows = [
        [strip_timezone(value) for value in row] for row in results[job].result()
    ]
    assert_same_rows(
        utc_rows, run_duckdb(get_duckdb_statements()[job], unruly_dir).fetchall()
    )


def test_large_table_code_paths_match_brute_force(spark, unruly_dir, as_if_large):
    jobs = """apply_order_status apply_line_changes detach_registry mark_processed match_outbox_events
        rewind_mailboxes run_exchange_cycle stream_process_events""".split()

    def assert_job_result(job):
        result_df = JOBS[job](spark, unruly_dir).drop(*UNCHECKED_COLUMNS.get(job, []))
        assert_same_rows(result_df, EXPECTED[job](World(unruly_dir)))

    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(assert_job_result, jobs))


@pytest.mark.parametrize(
    "job", ["supplier_line_changes", "order_response_lines", "ingest_and_process"]
)
def test_job_matches_brute_force_on_sample_data(job, spark, sample_data):
    input_dir = sample_data / "sf0.01"
    assert_same_rows(JOBS[job](spark, input_dir), EXPECTED[job](World(input_dir)))


def test_fuzzed_tables_cover_all_outcomes_and_body_states(unruly_dir):
    assert (
        len(
            {
                outcome
                for _, outcome, _, _ in EXPECTED["process_events"](World(unruly_dir))
            }
        )
        == 15
    )
    assert (
        len(
            {
                state
                for _, _, state, _ in EXPECTED["decode_message_bodies"](
                    World(unruly_dir)
                )
            }
        )
        == 6
    )
