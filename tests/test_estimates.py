"""Compare approximate aggregates with exact results, and models with simple baselines on held-out orders."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest

from orderwire import models, reports
from orderwire.sources.warehouse import Warehouse
from tests.brute_force import World
from tests.brute_force.analysis import (
    get_first_exchange_times,
    first_day,
    get_order_documents,
)
from tests.brute_force.world import (
    day,
    days_between,
    get_nested,
    normalize_code,
    group_by,
    drop_nulls,
)
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_despatch_advice, make_line_item, make_order_response
from tests.unruly import generate_fuzzed_tables

CUTOFF_DATE = datetime(2024, 4, 1)


@pytest.fixture(scope="module", params=["made up", "sample"])
def folder(request, sample_data, tmp_path_factory, spark):
    if request.param == "sample":
        return sample_data / "sf0.1"
    return add_supplier_patterns(generate_fuzzed_tables(seed=3)).write(
        tmp_path_factory.mktemp("habits")
    )


@pytest.fixture(scope="module")
def world(folder):
    return World(folder)


def add_supplier_patterns(tables):
    """Add orders with learnable patterns: short-notice orders change more often and Friday orders ship later."""
    rng = random.Random(0)
    for i in range(2600):
        supplier = rng.randrange(40)
        notice_days = rng.choice([1, 3, 7])
        order_id = f"habit-{i}"
        placed_at = CUTOFF_DATE + timedelta(hours=rng.randrange(-1000, 1000))
        shipped_at = placed_at + timedelta(
            days=supplier % 4 + 2 * (placed_at.weekday() == 4) + rng.randrange(2)
        )
        status = (
            "Changed"
            if rng.random() < supplier / 80 + 0.4 * (notice_days == 1)
            else "Accepted"
        )
        origin = {"order": order_id, "order_date": f"{placed_at:%Y-%m-%d}"}
        item = make_line_item(gtin=str(int(rng.paretovariate(0.2))))
        tables.order(
            order_id,
            date=placed_at,
            due_date=placed_at + timedelta(days=notice_days),
            partner_id=f"habit-{supplier}",
        )
        tables.message(
            order_id,
            make_order_response(
                status,
                item,
                date=f"{shipped_at:%Y-%m-%d}",
                sender=str(supplier),
                **origin,
            ),
        )
        tables.message(
            f"{order_id} advice",
            make_despatch_advice(date=f"{shipped_at:%Y-%m-%d}", **origin),
            "Desadv",
        )
    return tables


def test_approx_distinct_circulations_are_within_five_percent(spark, folder, world):
    groups = defaultdict(list)
    for event in world.events:
        ids = drop_nulls(
            get_nested(meta, "DocumentCirculationId")
            for meta in (event.inbox_meta, event.outbox_meta)
        )
        if ids and event.time and event.box_id is not None:
            box_id = event.box_id
            week = day(event.time) - timedelta(days=event.time.weekday())
            for key in (
                ("box_week", box_id, week),
                ("box", box_id, None),
                ("week", None, week),
                ("total", None, None),
            ):
                groups[key].append(ids[0])
    rows = collect_rows(reports.approx_distinct_circulations(spark, folder))
    assert_same_rows(
        [row[:4] for row in rows], [(*key, len(ids)) for key, ids in groups.items()]
    )
    for row in rows:
        exact_count = len(set(groups[row[:3]]))
        assert abs(row[4] - exact_count) <= max(2, 0.05 * exact_count)


def test_latency_quantiles_are_within_one_percent_rank_error(spark, folder, world):
    (sent_at, answered_at), latencies = get_first_exchange_times(world), defaultdict(
        list
    )
    for circulation_id, rows in group_by(
        world.order_rows, lambda row: row.circulation_id
    ).items():
        order = world.orders.get(
            max(
                drop_nulls(row.doc_id or row.doc_id_original for row in rows),
                default=None,
            )
        )
        if (
            order
            and order.partner_id
            and circulation_id in sent_at
            and circulation_id in answered_at
        ):
            if (
                seconds := (
                    answered_at[circulation_id] - sent_at[circulation_id]
                ).total_seconds()
            ) >= 0:
                latencies[order.partner_id].append(seconds)
    rows = collect_rows(reports.approx_response_latency(spark, folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(partner, len(values)) for partner, values in latencies.items()],
    )
    for partner, count, *estimates in rows:
        values = sorted(latencies[partner])
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_frequent_gtins_have_no_false_negatives_even_with_small_sketch(
    spark, folder, world, share
):
    lines = [
        line
        for document in world.responses
        if document.status == "changed"
        for line in document.lines
    ]
    counts = Counter(
        drop_nulls(
            normalize_code(line.gtin)
            for line in lines
            if line.status in ("changed", "rejected")
        )
    )
    rows = collect_rows(
        reports.approx_frequent_changed_gtins(spark, folder, min_share=share)
    )
    threshold = share * counts.total()
    assert (
        {row[0] for row in rows}
        >= {gtin for gtin in counts if counts[gtin] >= threshold}
        != set()
    )
    for gtin, estimate, total in rows:
        assert total == counts.total()
        assert counts[gtin] >= threshold / 2 >= abs(estimate - counts[gtin])


def _was_changed(order, responses, advices):
    return (
        int(any(document.status in ("changed", "rejected") for document in responses))
        if responses
        else None
    )


def _lead_days(order, responses, advices):
    return days_between(first_day(advices), day(order.order_date))


@pytest.mark.parametrize(
    ("job", "target_of"),
    [
        (models.predict_order_change, _was_changed),
        (models.predict_despatch_lead_time, _lead_days),
    ],
)
def test_predictions_beat_supplier_mean_baseline_on_holdout_orders(
    spark, folder, world, job, target_of
):
    orders = [
        (record[0], target_of(*record))
        for record in get_order_documents(world)
        if record[0].order_date
    ]
    train_rows = [
        (order.partner_id, target)
        for order, target in orders
        if order.order_date < CUTOFF_DATE and target is not None
    ]
    global_mean = fmean(target for _, target in train_rows)
    supplier_means = {
        partner: fmean(t for _, t in group)
        for partner, group in group_by(train_rows, lambda p: p[0]).items()
        if partner
    }

    rows = collect_rows(job(spark, folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(o.order_id, target) for o, target in orders if o.order_date >= CUTOFF_DATE],
    )
    assert all(0 <= prediction < math.inf for _, _, prediction in rows)
    labeled_rows = [
        (t, p, supplier_means.get(world.orders[order_id].partner_id, global_mean))
        for order_id, t, p in rows
        if t is not None
    ]
    assert len(labeled_rows) > 1000
    assert fmean((t - p) ** 2 for t, p, _ in labeled_rows) < fmean(
        (t - baseline) ** 2 for t, _, baseline in labeled_rows
    )


def test_retraining_on_fuzzed_data_is_deterministic(spark, unruly_dir, tmp_path):
    first_run, second_run = (
        sorted(collect_rows(models.predict_order_change(spark, unruly_dir, tmp_path)))
        for _ in range(2)
    )
    saved_model_run = sorted(
        collect_rows(
            models.predict_order_change(spark, unruly_dir, tmp_path, retrain=False)
        )
    )
    assert Warehouse(spark, unruly_dir, tmp_path).commit == 2
    assert first_run == second_run == saved_model_run and all(
        0 <= probability <= 1 for _, _, probability in first_run
    )


def test_orders_are_scored_without_training_data(spark, tables, tmp_path):
    tables.order("PO-1", date=CUTOFF_DATE)
    assert collect_rows(models.predict_order_change(spark, tables.write(tmp_path))) == [
        ("PO-1", None, 0.5)
    ]


def _compute_inertia(points, segments):
    return sum(
        ((points[segments == s] - points[segments == s].mean(axis=0)) ** 2).sum()
        for s in set(segments)
    )


def _find_min_inertia(points, num_restarts=300):
    rng = np.random.default_rng(0)
    min_inertia = math.inf
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[segments == s].mean(axis=0) for s in set(segments)]
            )
        min_inertia = min(min_inertia, _compute_inertia(points, segments))
    return min_inertia


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, folder, world):
    valid_responses = [
        document
        for document in world.responses
        if None not in (document.sender, document.day, document.origin_day)
    ]
    expected_features = [
        (
            sender,
            len(group),
            *map(
                fmean,
                zip(
                    *(
                        (
                            d.status == "changed",
                            d.status == "rejected",
                            (d.day - d.origin_day).days,
                        )
                        for d in group
                    )
                ),
            ),
        )
        for sender, group in group_by(
            valid_responses, lambda document: document.sender
        ).items()
        if len(group) >= 3
    ]
    rows = collect_rows(models.segment_suppliers(spark, folder))
    assert_same_rows([row[:5] for row in rows], expected_features)
    assert_same_rows(models.segment_suppliers(spark, folder), rows)
    points = np.array([row[2:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    assert _compute_inertia(points, segments) <= 1.1 * _find_min_inertia(points)


def test_suppliers_with_identical_features_share_a_segment(spark, tables, tmp_path):
    for i in range(9):
        tables.message(
            f"answer-{i}",
            make_order_response("Changed" if i < 3 else "Accepted", sender=str(i % 3)),
        )
    assert (
        collect_rows(models.segment_suppliers(spark, tables.write(tmp_path)), "segment")
        == [(0,)] * 3
    )
