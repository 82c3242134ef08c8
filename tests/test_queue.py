"""All jobs agree on what is pending, and find it without reading or parsing what is not."""

from concurrent.futures import ThreadPoolExecutor

from orderwire import plans, reports
from orderwire.plans import upkeep
from orderwire.sources.warehouse import Warehouse
from tests.brute_force import EXPECTED, World
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import (
    entry,
    make_inbox_content,
    land_file,
    make_outbox_content,
    make_order_response,
    corrupt_file,
)


def test_a_finished_event_never_acts_again_and_no_finished_row_is_read_to_know_it(
    spark, tables, tmp_path
):
    tables.order("PO-1")
    finished = [
        tables.message("archived", make_order_response("Accepted"), time="2023-01-01"),
        tables.event(
            entry(
                "archived notice",
                "NewOutboxMessage",
                "2023-01-01",
                content=make_outbox_content("unknown"),
            )
        ),
        tables.event(
            entry(
                "no body",
                "NewInboxMessage",
                "2023-01-01",
                content=make_inbox_content("x", "Ordrsp"),
            ),
            True,
        ),
        tables.message("recent", make_order_response("Accepted")),
    ]
    failing = tables.event(
        entry(
            "failing",
            "NewInboxMessage",
            content=make_inbox_content("missing", "Ordrsp"),
        )
    )
    folders = (
        tables.write(tmp_path / "in", *set(tables.rows) - {"inbox"}),
        tmp_path / "out",
    )
    land_file(folders[0], "inbox", 0, [*finished, failing])
    plans.process_events(spark, *folders)
    assert collect_rows(
        plans.compact_inbox(spark, *folders).filter("tier = 'archive'"), "count(*)"
    ) == [(3,)]

    land_file(
        folders[0],
        "inbox",
        1,
        [copy | {"is_processed": False, "page_seq": -1} for copy in finished],
    )
    for table in "finished_events", "inbox_archive":
        for file in (folders[1] / table).rglob("*.parquet"):
            corrupt_file(file)
    corrupt_file(tmp_path / "in/inbox.parquet/part-0.parquet")
    assert collect_rows(
        plans.list_fetch_requests(spark, *folders).filter("kind = 'BODY'"), "message_id"
    ) == [("missing",)]
    assert collect_rows(plans.match_outbox_events(spark, *folders)) == []
    for job in (
        plans.route_inbox_events,
        plans.decode_message_bodies,
        plans.process_events,
    ):
        assert collect_rows(job(spark, *folders), "event_id") == [("failing",)]


def test_compaction_changes_no_other_result(spark, unruly_dir, tmp_path):
    assert ("archive",) in collect_rows(
        plans.compact_inbox(spark, unruly_dir, tmp_path), "tier"
    )
    jobs = [
        plans.route_inbox_events,
        plans.record_provider_ids,
        reports.event_schema_profile,
        reports.late_event_report,
        reports.reconcile_events_and_bodies,
        reports.pending_backlog_aging,
    ]

    def check(job):
        assert_same_rows(
            job(spark, unruly_dir, tmp_path), EXPECTED[job.__name__](World(unruly_dir))
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(check, jobs))


def test_loaded_events_are_routed_without_python_and_files_without_metadata_still_are(
    spark, tables, tmp_path, capsys
):
    tables.page(
        1,
        entry(
            "loaded", "NewInboxMessage", content=make_inbox_content("in-1", "Desadv")
        ),
    )
    folders = (
        tables.write(tmp_path / "in", *set(tables.rows) - {"inbox"}),
        tmp_path / "out",
    )
    (tmp_path / "in/inbox.parquet").mkdir()
    plans.ingest_events(spark, *folders)
    routed = plans.route_inbox_events(spark, *folders)
    routed.explain()
    assert "Python" not in capsys.readouterr().out
    assert collect_rows(routed, "message_id", "route") == [("in-1", "DESADV")]

    land_file(
        folders[0],
        "inbox",
        0,
        [
            tables.event(
                entry(
                    "older",
                    "NewInboxMessage",
                    content=make_inbox_content("in-2", "Ordrsp"),
                )
            )
        ],
    )
    routed = plans.route_inbox_events(spark, *folders)
    assert_same_rows(
        collect_rows(routed, "message_id", "route"),
        [("in-1", "DESADV"), ("in-2", "ORDRSP")],
    )


def test_merging_flags_reopens_one_event_and_gives_up_another(spark, tables, tmp_path):
    done = tables.event(entry("done"))
    hopeless = tables.event(entry("hopeless", "MessageCheckingOk"))
    folders = tables.write(tmp_path / "in"), tmp_path / "out"
    plans.process_events(spark, *folders)
    hopeless["is_processed"] = True
    upkeep.merge_into_table(
        spark,
        *folders,
        table="inbox",
        changes_dir=tables.write(tmp_path / "new", "inbox")
    )
    assert collect_rows(plans.route_inbox_events(spark, *folders), "event_id") == [
        (done["event_id"],)
    ]
    assert Warehouse(spark, *folders).read("inbox").count() == 2
