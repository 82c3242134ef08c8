"""Tables that jobs write besides the rows they return."""

import pytest

from orderwire import plans
from orderwire.plans import upkeep
from orderwire.sources.schemas import RUN_COLUMNS
from orderwire.sources.warehouse import Warehouse
from tests.brute_force import EXPECTED, World
from tests.brute_force.world import normalize_code
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def after(spark, unruly_dir, tmp_path):
    """Run a job; gives its expected rows and a way to read the tables that it left."""

    def run(job):
        job(spark, unruly_dir, tmp_path)
        return (
            list(EXPECTED[job.__name__](World(unruly_dir))),
            Warehouse(spark, unruly_dir, tmp_path).read,
        )

    return run


@pytest.fixture(scope="module")
def payloads(unruly_dir):
    world = World(unruly_dir)
    return {str(page.page_seq): page.payload for page in world.pages} | {
        b.message_id: b.payload for b in world.bodies
    }


def test_invalid_payloads_are_quarantined_whole(after, payloads):
    rows, read = after(plans.validate_payloads)
    refused = [
        (source, key, verdict, payloads[key])
        for source, key, verdict, _ in rows
        if verdict != "VALID"
    ]
    assert_same_rows(read("payload_quarantine"), refused)


def test_unconvertible_pages_are_quarantined_whole(after, payloads):
    rows, read = after(plans.convert_json_to_xml)
    refused = [
        ("event_pages", str(key), "UNCONVERTIBLE", payloads[str(key)])
        for key, xml in rows
        if xml is None
    ]
    assert_same_rows(read("conversion_quarantine"), refused)


def test_unreadable_bodies_are_quarantined_once(after, payloads):
    rows, read = after(plans.decode_message_bodies)
    refused = {
        ("bodies", key, state, payloads[key])
        for _, key, state, _ in rows
        if state.startswith("BAD")
    }
    assert_same_rows(read("body_quarantine"), refused)


def test_notices_of_sending_go_to_the_history_or_the_error_log(after):
    rows, read = after(plans.match_outbox_events)
    matches = [
        (event_id, doc_id, normalize_code(doc_type), text)
        for event_id, _, doc_id, doc_type, text, _ in rows
        if doc_id
    ]
    misses = [(event_id, number) for event_id, *_, number in rows if number]
    assert matches and misses
    assert_same_rows(
        collect_rows(
            read("status_history"), "event_id", "doc_id", "doc_type", "status_text"
        ),
        matches,
    )
    assert_same_rows(collect_rows(read("errors"), "event_id", "error_number"), misses)


def test_live_inbox_and_archive_together_hold_every_event_whole(
    spark, after, unruly_dir, tmp_path
):
    rows, read = after(plans.compact_inbox)
    tiers = {row[0]: row[-1] for row in rows}
    columns = read("inbox").drop(*RUN_COLUMNS).columns
    archive = upkeep.rewrite_table(spark, unruly_dir, tmp_path, table="inbox_archive")
    for tier, stored in [
        ("live", read("inbox")),
        ("archive", read("inbox_archive")),
        ("archive", archive),
    ]:
        events = [
            event for event in World(unruly_dir).events if tiers[event.event_id] == tier
        ]
        assert events
        assert_same_rows(
            collect_rows(stored, *columns),
            [[getattr(event, name) for name in columns] for event in events],
        )


def test_ambiguous_changes_are_not_merged(spark, tables, tmp_path):
    tables.add("boxes", box_id="box-1")
    folder = tables.write(tmp_path / "in")
    with pytest.raises(ValueError, match="several rows"):
        upkeep.merge_into_table(
            spark, folder, tmp_path / "out", table="boxes", changes_dir=folder
        )
    with pytest.raises(ValueError, match="with a key"):
        upkeep.merge_into_table(
            spark, folder, tmp_path / "out", table="bodies", changes_dir=folder
        )
