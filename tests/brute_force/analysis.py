"""Expected report rows, and ground truth for the estimates and models."""

from collections import Counter, defaultdict
from copy import copy
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, groupby, pairwise
from statistics import fmean, median_low

from tests.brute_force.batch import group_applied_by_order, filter_by_outcome
from tests.brute_force.run import run
from tests.brute_force.world import (
    day,
    days_between,
    get_nested,
    normalize_code,
    group_by,
    parse_json_object,
    parse_local_time,
    nulls_first,
    number,
    drop_nulls,
    round_decimal,
)


def _get_response_lines(world):
    return [(response, line) for response in world.responses for line in response.lines]


def get_quote_history(world):
    """Map each (sender, GTIN) to its quotes as (day, message id, position, line), oldest first."""
    quotes = defaultdict(list)
    for response, line in _get_response_lines(world):
        if line.status in ("accepted", "changed") and None not in (
            line.gtin,
            line.price,
            response.sender,
            response.day,
        ):
            quotes[response.sender, normalize_code(line.gtin)].append(
                (response.day, response.message_id, line.pos, line)
            )
    return {key: sorted(history) for key, history in quotes.items()}


def get_first_exchange_times(world):
    """Return the earliest send times and earliest response times, each keyed by circulation id."""
    sent_at, answered_at = {}, {}
    for event in sorted(
        (event for event in world.events if event.time), key=lambda event: event.time
    ):
        if event.type == "newoutboxmessage":
            sent_at.setdefault(
                get_nested(event.outbox_meta, "DocumentCirculationId"), event.time
            )
        elif normalize_code(event.document_type) == "ordrsp":
            answered_at.setdefault(event.circulation_id, event.time)
    sent_at.pop(None, None)
    return sent_at, answered_at


def get_order_documents(world):
    """Return (order, responses, despatch advices) for every order."""
    responses, advices = (
        group_by(documents, world.historic_order_of)
        for documents in (world.responses, world.advices)
    )
    return [
        (order, responses[order.order_id], advices[order.order_id])
        for order in world.purchase_orders
    ]


def first_day(documents):
    return min(drop_nulls(document.day for document in documents), default=None)


def expect_feed_page_audit(world):
    for box_id, pages in group_by(world.pages, lambda page: page.box_id).items():
        event_ids = [
            get_nested(entry, "EventId") for page in pages for entry in page.entries
        ]
        failed_count = sum(page.content is None for page in pages)
        empty_count = sum(
            page.content is not None and page.content.get("Events") in (None, [])
            for page in pages
        )
        distinct_count = len(set(drop_nulls(event_ids)))
        is_known_box = any(box.box_id == box_id for box in world.boxes)
        yield (
            box_id,
            is_known_box,
            len(pages),
            failed_count,
            empty_count,
            len(event_ids),
            event_ids.count(None),
            distinct_count,
            len(drop_nulls(event_ids)) - distinct_count,
        )


def _flatten_json_types(path, value):
    if value and isinstance(value, tuple):
        return [
            leaf
            for key, member in value
            for leaf in _flatten_json_types(f"{path}.{key}", member)
        ]
    if value and isinstance(value, list):
        return [
            leaf for item in value for leaf in _flatten_json_types(f"{path}[]", item)
        ]
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        tuple: "object",
        list: "array",
    }
    return [(path[1:], json_types.get(type(value), "number"))]


def expect_event_schema_profile(world):
    events_by_field = defaultdict(list)
    for event in world.events:
        if members := parse_json_object(event.event_raw, object_pairs_hook=tuple):
            for leaf in _flatten_json_types("", members):
                events_by_field[event.type, *leaf].append(event)
    for key, events in events_by_field.items():
        days = drop_nulls(day(event.time) for event in events)
        yield *key, len(events), len({e.event_id for e in events}), min(
            days, default=None
        ), max(days, default=None)


def expect_reconcile_events_and_bodies(world):
    event_ids_by_message = defaultdict(set)
    for event in world.events:
        event_ids_by_message[event.box_id, event.message_id].add(event.event_id)
    for entry in (entry for page in world.pages for entry in page.entries):
        if (
            get_nested(entry, "EventId") is not None
            and normalize_code(entry.get("EventType")) == "newinboxmessage"
        ):
            message_id = get_nested(
                entry, "EventContent", "InboxMessageMeta", "MessageId"
            )
            event_ids_by_message[entry.get("BoxId"), message_id].add(entry["EventId"])
    payloads = {(body.box_id, body.message_id): body.payload for body in world.bodies}
    for key in {*event_ids_by_message, *payloads}:
        if None not in key and (
            not event_ids_by_message[key] or payloads.get(key) is None
        ):
            problem = (
                "NO_EVENT"
                if not event_ids_by_message[key]
                else "EMPTY_BODY" if key in payloads else "NO_BODY"
            )
            yield *key, problem, len(event_ids_by_message[key])


def expect_late_event_report(world):
    for box_id, events in group_by(world.events, lambda event: event.box_id).items():
        times = drop_nulls(event.time for event in events)
        delays = [
            running_max - time
            for time, running_max in zip(times, accumulate(times, max))
            if time < running_max
        ]
        over_hour_count = sum(delay > timedelta(hours=1) for delay in delays)
        max_delay_seconds = max(delays, default=timedelta()) // timedelta(seconds=1)
        yield box_id, len(events), len(events) - len(times), len(
            delays
        ), over_hour_count, max_delay_seconds


def expect_pending_backlog_aging(world):
    latest_day = day(
        max(drop_nulls(event.time for event in world.events), default=None)
    )

    def get_age_bucket(event):
        age = days_between(latest_day, day(event.time))
        return (
            "unknown"
            if age is None
            else (
                "0-1"
                if age < 2
                else "2-7" if age < 8 else "8-30" if age < 31 else "31+"
            )
        )

    backlog = group_by(
        (r for r in run(world) if not r.processed),
        lambda r: (r.event.box_id, r.outcome, get_age_bucket(r.event)),
    )
    return [
        (*key, len(results), results[0].event.event_id, results[0].event.time)
        for key, results in backlog.items()
    ]


def expect_outcome_rollup(world):
    groups = defaultdict(list)
    for result in run(world):
        event_day = day(result.event.time)
        outcome = result.outcome
        for key in (
            ("day_outcome", event_day, outcome),
            ("day", event_day, None),
            ("outcome", None, outcome),
            ("total", None, None),
        ):
            groups[key].append(result)
    for key, results in groups.items():
        failed_count = sum(not result.processed for result in results)
        yield *key, len(results), failed_count, len(
            set(drop_nulls(r.event.box_id for r in results))
        ), failed_count / len(results)


def expect_conflicting_order_events(world):
    conflicts = {
        ("REJECTED", "DESPATCHED"): "DESPATCH_AFTER_REJECTION",
        ("DESPATCHED", "DESPATCHED"): "REPEATED_DESPATCH",
        ("DESPATCHED", "CHANGED"): "ANSWER_AFTER_DESPATCH",
        ("DESPATCHED", "REJECTED"): "ANSWER_AFTER_DESPATCH",
        ("ACCEPTED", "REJECTED"): "REVERSED_ANSWER",
        ("REJECTED", "ACCEPTED"): "REVERSED_ANSWER",
        ("REJECTED", "CHANGED"): "REVERSED_ANSWER",
    }
    for order_id, results in group_applied_by_order(run(world)).items():
        for previous, current in pairwise(results):
            if conflict := conflicts.get((previous.outcome, current.outcome)):
                yield current.event.event_id, order_id, current.outcome, previous.event.event_id, previous.outcome, conflict


def expect_order_value_impact(world):
    snapshot = {line.line_id: copy(line) for line in world.order_lines}
    for result in filter_by_outcome(run(world), "CHANGED"):
        new_lines = world.lines_of[result.doc_id]
        old_lines = [snapshot[line.line_id] for line in new_lines]
        yield (
            result.doc_id,
            len(new_lines),
            sum(
                (old.volume, old.price) != (new.volume, new.price)
                for old, new in zip(old_lines, new_lines)
            ),
            *(
                sum(round_decimal(line.volume * (line.price or 0), 6) for line in lines)
                for lines in (old_lines, new_lines)
            ),
            *(
                sum(line.net_sum or 0 for line in lines)
                for lines in (old_lines, new_lines)
            ),
            sum(line.net_sum or 0 for line in new_lines if line.volume == 0),
        )


def expect_stockout_risk(world):
    old_volumes = [line.volume for line in world.order_lines]
    run(world)
    for line, old_volume in zip(world.order_lines, old_volumes):
        if (
            line.volume < old_volume
            and line.remains is not None
            and (line.consumption_per_day or 0) > 0
        ):
            days_of_supply = [
                (max(line.remains, 0) + volume) / line.consumption_per_day
                for volume in (old_volume, line.volume)
            ]
            store_id = (
                world.orders[line.order_id].store_id
                if line.order_id in world.orders
                else None
            )
            if days_of_supply[1] < 5:
                yield line.line_id, line.order_id, store_id, line.product_id, old_volume - line.volume, *map(
                    float, days_of_supply
                )


def expect_registry_conflicts(world):
    rows = [
        row
        for row in world.order_rows
        if None not in (row.doc_id, row.doc_name, row.doc_date)
    ]
    for key, group in group_by(
        rows, lambda row: (normalize_code(row.doc_name), day(row.doc_date))
    ).items():
        *shadowed_ids, selected_id = sorted({row.doc_id for row in group})
        if shadowed_ids:
            yield *key, len(shadowed_ids) + 1, len(group), selected_id, shadowed_ids


def expect_order_line_readiness(world):
    for line in world.order_lines:
        gtin = world.gtin_of(line)
        problems = {
            "UNKNOWN_ORDER": line.order_id not in world.orders,
            "UNKNOWN_PRODUCT": line.product_id not in world.product_ids,
            "UNKNOWN_UNIT": line.unit_id not in world.units,
            "BAD_RATE": line.unit_id in world.units and not world.rate_of(line),
            "NO_GTIN": gtin is None,
            "SHADOWED": gtin is not None
            and world.order_line(line.order_id, gtin) is not line,
        }
        yield from (
            (line.line_id, problem, line.order_id)
            for problem in problems
            if problems[problem]
        )


def expect_gtin_check_digits(world):
    counts = [
        Counter(map(world.gtin_of, world.order_lines)),
        Counter(gtin for item in world.partner_items for gtin in world.gtins_of(item)),
        Counter(normalize_code(line.gtin) for _, line in _get_response_lines(world)),
    ]
    for gtin in drop_nulls(set().union(*counts)):
        if not (gtin.isascii() and gtin.isdigit()):
            status = "NOT_DIGITS"
        elif len(gtin) not in (8, 12, 13, 14):
            status = "BAD_LENGTH"
        else:
            status = (
                "BAD_CHECK"
                if (sum(map(int, gtin[::-2])) + 3 * sum(map(int, gtin[-2::-2]))) % 10
                else "VALID"
            )
        yield gtin, *(count[gtin] for count in counts), status


def expect_order_revision_lineage(world):
    lineage = {}
    for order_id, order in world.orders.items():
        visited = set()
        while order.previous_order_id in world.orders and order.order_id not in visited:
            visited.add(order.order_id)
            order = world.orders[order.previous_order_id]
        lineage[order_id] = (
            (None, None)
            if order.order_id in visited
            else (order.order_id, len(visited))
        )
    counts_by_root = Counter(drop_nulls(root for root, _ in lineage.values()))
    superseded_ids = {order.previous_order_id for order in world.purchase_orders}
    return [
        (
            order_id,
            root,
            depth,
            counts_by_root.get(root),
            order_id not in superseded_ids,
        )
        for order_id, (root, depth) in lineage.items()
    ]


def expect_product_identity_clusters(world):
    product_gtins = {
        (line.product_id, world.gtin_of(line)) for line in world.order_lines
    }
    product_gtins |= {
        (item.product_id, gtin)
        for item in world.partner_items
        for gtin in world.gtins_of(item)
    }
    product_gtins = [
        (product_id, gtin)
        for product_id, gtin in product_gtins
        if gtin and product_id in world.product_ids
    ]
    clusters = {product_id: {product_id} for product_id in world.product_ids}
    for gtin_group in group_by(product_gtins, lambda pair: pair[1]).values():
        merged = set().union(*(clusters[product_id] for product_id, _ in gtin_group))
        clusters.update(dict.fromkeys(merged, merged))
    gtin_counts = Counter(
        cluster_id
        for cluster_id, _ in {
            (min(clusters[product_id]), gtin) for product_id, gtin in product_gtins
        }
    )
    return [
        (product_id, min(cluster), len(cluster), gtin_counts[min(cluster)])
        for product_id, cluster in clusters.items()
    ]


def expect_order_lifecycle(world):
    sent_ids = {
        order_id
        for row in world.order_rows
        for order_id in (row.doc_id, row.doc_id_original)
    }
    for order, responses, advices in get_order_documents(world):
        latest_response = max(
            responses,
            key=lambda response: (nulls_first(response.day), response.message_id),
            default=None,
        )
        stage_flags = {
            "DESPATCHED": advices,
            "ANSWERED": responses,
            "SENT": order.order_id in sent_ids,
            "NOT_SENT": True,
        }
        stage = next(filter(stage_flags.get, stage_flags))
        dates = first_day(responses), first_day(advices)
        days_late = days_between(first_day(advices), day(order.due_date))
        yield order.order_id, len(responses), len(
            advices
        ), *dates, latest_response and latest_response.status, days_late, stage


def expect_supplier_scorecard(world):
    order_metrics = defaultdict(list)
    for order, responses, advices in get_order_documents(world):
        statuses = {r.status for r in responses}
        days_late = days_between(first_day(advices), day(order.due_date))
        flags = (
            True,
            responses,
            "changed" in statuses,
            "rejected" in statuses,
            advices,
            days_late is not None and days_late <= 0,
        )
        month = order.order_date and day(order.order_date).replace(day=1)
        order_metrics[order.partner_id, month].append(
            (*map(bool, flags), days_between(first_day(advices), day(order.order_date)))
        )
    for (partner_id, month), orders in order_metrics.items():
        *flags, lead_times = zip(*orders)
        name = world.partner[partner_id].name if partner_id in world.partner else None
        yield partner_id, month, name, *map(sum, flags), (
            fmean(drop_nulls(lead_times)) if drop_nulls(lead_times) else None
        )


def expect_open_orders_by_day(world):
    last_day = day(
        max(
            drop_nulls(order.order_date for order in world.purchase_orders),
            default=None,
        )
    )
    open_orders = defaultdict(list)
    for order, responses, advices in get_order_documents(world):
        close_day = first_day(
            advices
            + [response for response in responses if response.status == "rejected"]
        )
        value, current_day = sum(
            line.net_sum or 0 for line in world.lines_of[order.order_id]
        ), day(order.order_date)
        while (
            current_day
            and current_day <= last_day
            and (close_day is None or current_day < close_day)
        ):
            open_orders[order.partner_id, current_day].append(
                (value, (current_day - day(order.order_date)).days)
            )
            current_day += timedelta(days=1)
    return [
        (*key, len(rows), sum(value for value, _ in rows), max(age for _, age in rows))
        for key, rows in open_orders.items()
    ]


def expect_confirmed_price_history(world):
    for key, history in get_quote_history(world).items():
        daily_prices = {quote_day: line.price for quote_day, _, _, line in history}
        periods = [
            (price, list(days))
            for price, days in groupby(daily_prices, daily_prices.get)
        ]
        for (price, days), next_period in zip(periods, [*periods[1:], None]):
            yield *key, days[0], next_period and next_period[1][0], price, len(days)


def expect_order_price_vs_last_confirmed(world):
    history = get_quote_history(world)
    for line in world.order_lines:
        order, rate, prior_quotes = (
            world.orders.get(line.order_id),
            world.rate_of(line),
            [(None, None)],
        )
        price = (
            None
            if None in (line.price, rate)
            else round_decimal(line.price * rate, 6, 18)
        )
        if order and order.order_date and order.partner_id in world.partner:
            quotes = history.get(
                (
                    normalize_code(world.partner[order.partner_id].gln),
                    world.gtin_of(line),
                ),
                [],
            )
            prior_quotes += [
                (quote_day, quote.price)
                for quote_day, _, _, quote in quotes
                if quote_day < day(order.order_date)
            ]
        quote_day, quoted_price = prior_quotes[-1]
        yield line.line_id, price, quote_day, quoted_price, (
            None if None in (price, quoted_price) else price - quoted_price
        )


def expect_price_outliers(world):
    priced_lines = [
        (response, line)
        for response, line in _get_response_lines(world)
        if line.gtin is not None and (line.price or 0) > 0
    ]
    for gtin, lines in group_by(
        priced_lines, lambda pair: normalize_code(pair[1].gtin)
    ).items():
        median = median_low(line.price for _, line in lines)
        for response, line in lines:
            if len(lines) >= 3 and (
                line.price >= 3 * median or 3 * line.price <= median
            ):
                direction = "HIGH" if line.price > median else "LOW"
                yield response.message_id, line.pos, gtin, line.price, median, len(
                    lines
                ), direction


def expect_product_fill_rate(world):
    sorted_responses = sorted(
        (response for response in world.responses if response.day),
        key=lambda r: (r.day, r.message_id),
    )
    latest_by_order = {
        world.historic_order_of(response): response for response in sorted_responses
    }
    fill_rates = defaultdict(list)
    latest_by_order.pop(None, None)
    for response in latest_by_order.values():
        for line in response.lines:
            if line.gtin is not None and (line.ordered or 0) > 0:
                confirmed_qty = (
                    line.ordered if line.confirmed is None else line.confirmed
                )
                fill_rate = (
                    0
                    if "rejected" in (line.status, response.status)
                    else min(max(confirmed_qty / line.ordered, 0), 1)
                )
                fill_rates[
                    normalize_code(line.gtin), response.day.replace(day=1)
                ].append(fill_rate)
    return [
        (*key, len(rates), len(rates) - rates.count(1), rates.count(0), fmean(rates))
        for key, rates in fill_rates.items()
    ]


def expect_top_shorted_products(world):
    losses = defaultdict(lambda: defaultdict(list))
    for response, line in _get_response_lines(world):
        confirmed_qty = {"rejected": 0, "changed": line.confirmed}.get(line.status)
        has_required_fields = None not in (
            response.sender,
            line.gtin,
            line.ordered,
            line.price,
            confirmed_qty,
        )
        if has_required_fields and line.price > 0 and line.ordered > confirmed_qty:
            losses[response.sender][normalize_code(line.gtin)].append(
                round_decimal((line.ordered - confirmed_qty) * line.price, 2)
            )
    for sender, losses_by_gtin in losses.items():
        for rank, (gtin, amounts) in enumerate(
            sorted(losses_by_gtin.items(), key=lambda item: (-sum(item[1]), item[0]))[
                :5
            ],
            1,
        ):
            yield sender, rank, gtin, len(amounts), sum(amounts)


def expect_check_recipient(world):
    mailbox_glns = drop_nulls(normalize_code(box.gln) for box in world.boxes)
    for body in world.body.values():
        header = body.document["eDIMessage"]["interchangeHeader"]
        sender = header["sender"].text
        recipient = header["recipient"].text
        if (
            body.document["eDIMessage"]
            and normalize_code(recipient) not in mailbox_glns
        ):
            yield body.message_id, body.box_id, sender, recipient, (
                "FOREIGN" if normalize_code(recipient) else "MISSING"
            )


def expect_check_sender(world):
    for order, responses, advices in get_order_documents(world):
        gln = (
            world.partner[order.partner_id].gln
            if order.partner_id in world.partner
            else None
        )
        for document in responses + advices:
            if gln is not None and document.sender != normalize_code(gln):
                reason = "FOREIGN" if document.sender else "MISSING"
                yield document.message_id, document.kind, order.order_id, order.partner_id, gln, document.envelope[
                    1
                ], reason


def expect_line_amount_audit(world):
    for response, line in _get_response_lines(world):
        rules = [
            ("NET", line.net, line.confirmed, line.price, lambda a, b: a * b),
            ("VAT", line.vat, line.net, line.vat_rate, lambda a, b: a * b / 100),
            (
                "GROSS",
                number(line.node["amount"].text),
                line.net,
                line.vat,
                lambda a, b: a + b,
            ),
        ]
        for rule, stated_amount, a, b, formula in rules:
            if None not in (stated_amount, a, b) and abs(
                stated_amount - round_decimal(formula(a, b), 2)
            ) > Decimal("0.01"):
                yield response.message_id, line.pos, rule, stated_amount, round_decimal(
                    formula(a, b), 2
                )


def expect_unit_and_pack_audit(world):
    for response, order_id in world.changes:
        for line in response.lines:
            if line.status == "changed" and (
                order_line := world.order_line(order_id, line.gtin)
            ):
                response_unit = line.node["confirmedQuantity"].attribute(
                    "unitOfMeasure"
                )
                pack_size = number(line.node["onePlaceQuantity"].text)
                order_unit = (
                    world.units[order_line.unit_id].code
                    if order_line.unit_id in world.units
                    else None
                )
                details = (
                    order_line.line_id,
                    response_unit,
                    order_unit,
                    line.confirmed,
                    pack_size,
                )
                if None not in (response_unit, order_unit) and normalize_code(
                    response_unit
                ) != normalize_code(order_unit):
                    yield response.message_id, line.pos, "UNIT", *details
                if (
                    line.confirmed
                    and (pack_size or 0) > 0
                    and line.confirmed % pack_size
                ):
                    yield response.message_id, line.pos, "PACK", *details


def expect_shelf_life_check(world):
    for response, line in _get_response_lines(world):
        expiry_date, manufacture_date = (
            day(parse_local_time(line.node[name].text))
            for name in ("expireDate", "manufactoringDate")
        )
        if line.status in ("accepted", "changed") and expiry_date and response.day:
            remaining_days = days_between(expiry_date, response.day)
            shelf_life_days = days_between(expiry_date, manufacture_date)
            problems = {
                "INCONSISTENT": manufacture_date
                and (manufacture_date > response.day or manufacture_date > expiry_date),
                "EXPIRED": remaining_days <= 0,
                "SHORT": manufacture_date and 3 * remaining_days < 2 * shelf_life_days,
            }
            if problem := next(filter(problems.get, problems), None):
                yield response.message_id, line.pos, line.gtin, remaining_days, shelf_life_days, problem


def expect_duplicate_documents(world):
    documents = sorted(
        world.responses + world.advices, key=lambda document: document.message_id
    )
    for key, group in group_by(
        documents, lambda d: (d.kind, d.sender, normalize_code(d.number), d.day)
    ).items():
        if None not in key and len(group) > 1:
            yield from (
                (
                    d.message_id,
                    d.kind,
                    group[0].message_id,
                    len(group),
                    d.text == group[0].text,
                )
                for d in group
            )
