"""Hand-computed results for the golden dataset and for small inputs with ties and boundary values.

Each example returns its overrides of the golden tables and the expected rows. All phone numbers
are synthetic.
"""

from datetime import date, timedelta

import pytest

from tests import golden_data as gold
from tests.golden_data import (
    AUGUST_END,
    DAY_AFTER,
    DAY_END,
    DAY_MS,
    MONTH_END,
    NOON,
    NOON_MS,
    OCTOBER_END,
)
from tests.support import rows
from tillbook.cli import JOBS
from tillbook.plans import reports

DAY = date(2019, 9, 23)
AUG = date(2019, 8, 1)
SEP = date(2019, 9, 1)
OCT = date(2019, 10, 1)
# 2019-11-03 lasts 25 hours in New York because DST ends.
LONG_DAY_FROM = 1572753600
LONG_DAY_END = 1572843599
EXAMPLES = {}


def example(case):
    EXAMPLES[case.__name__] = case
    return case


def deal(at=NOON_MS, key=1, business=1, place=10, offer=100, user=1, status="pending"):
    return key, business, place, offer, user, status, at


def visit(at=NOON, code="K", business=1, place=10, user=1, status="pending"):
    return business, place, 500, user, code, status, at


def bookings(deals=(), visits=()):
    return {"deal_bookings": list(deals), "reservation_bookings": list(visits)}


def date_at_offset(days):
    return DAY + timedelta(days)


@example
def report_coverage():
    excluded = {
        "null_key": 1,
        "last_second": 1,
        "no_province": 1,
        "gated": 2,
        "unknown_offer": 1,
    }
    return {"businesses": [(1, "Alpha")]}, [
        ("deal", date_at_offset(-1), "reported", 1),
        ("deal", DAY, "reported", 6),
        *(("deal", DAY, outcome, count) for outcome, count in excluded.items()),
        ("deal", date_at_offset(7), "last_second", 1),
        ("reservation", SEP, "unknown_business", 1),
        ("reservation", DAY, "reported", 8),
        ("reservation", date_at_offset(1), "reported", 1),
    ]


@example
def daily_monthly_reconciliation():
    return {}, [
        (1, 10, 1, 100, MONTH_END, 5, 4, 3, 2, 4, 3, 3, 2, False),
        (1, 10, 1, 101, MONTH_END, 1, 0, 1, 1, 1, 0, 1, 1, True),
        (1, 10, 1, 999, MONTH_END, 1, 1, 1, 1, 1, 1, 1, 1, True),
        (1, 11, 2, 100, MONTH_END, 2, 1, 1, 1, 2, 1, 1, 1, True),
        (2, 20, 2, 200, MONTH_END, 1, 1, 1, 1, 1, 1, 1, 1, True),
        (2, 20, 2, 201, MONTH_END, 1, 0, 1, 1, 1, 0, 1, 1, True),
    ]


@example
def stale_slice_audit():
    requests = [
        *[(1, "daily_deal", 1, 1569220000)] * 2,
        (
            2,
            "daily_deal",
            2,
            1569230000,
        ),  # same millisecond as both of this business's bookings
        (3, "daily_reservation", 1, DAY_END - 1),
        (4, "monthly_deal", 1, DAY_END),
        (5, "daily_deal", None, DAY_END),
    ]
    return {"report_requests": requests}, [
        ("deal", 1, date_at_offset(-1), "missing", None, 1, 1),
        ("deal", 1, DAY, "stale", 1569220000, 9, 2),
        ("reservation", 1, DAY, "stale", DAY_END - 1, 8, 1),
        ("reservation", 1, date_at_offset(1), "missing", None, 1, 1),
        ("reservation", 2, SEP, "missing", None, 1, 1),
    ]


@example
def dimension_audit():
    return {"businesses": [(1, "Alpha"), (1, None), (None, "Nobody")]}, [
        ("businesses", 1, "conflicting", 2, 2, 21),
        ("businesses", 2, "missing", 0, 0, 3),
        ("deals", 999, "missing", 0, 0, 1),
        ("places", 10, "repeated", 2, 1, 17),
        ("provinces", 9, "missing", 0, 0, 1),
    ]


@example
def repeated_booking_audit():
    deals = [
        *[deal(status="completed")] * 2,
        deal(business=None),
        *[deal(key=None)] * 2,
    ]
    visits = [
        visit(code=""),
        visit(code="", business=2),
        visit(code="K"),
        visit(code="k"),
    ]
    return bookings(deals, visits), [
        ("deal", "1", 3, 2, 1, 2),
        ("reservation", "", 2, 2, 2, 0),
    ]


@example
def change_log_audit():
    changes = [
        ("update", 1),
        ("delete", 1),
        ("insert", 2),
        ("update", 50),
        ("delete", 51),
    ]
    changes += [("UPDATE", 2), (None, 3), ("update", None)]
    change_log = [
        (seq, op, *deal(key=key), None) for seq, (op, key) in enumerate(changes)
    ]
    single_effects = ["deletes", "deletes_nothing", "inserts", "null_id", "updates"]
    expected = [
        *((effect, 1, 1) for effect in single_effects),
        ("superseded", 1, 2),
        ("unknown_op", 2, 2),
    ]
    return {"deal_booking_changes": change_log + change_log[:1]}, expected


@example
def time_unit_audit():
    deals = map(deal, [NOON, NOON + 5, 946_684_800_000, 946_684_799_999, None])
    return bookings(deals, map(visit, [NOON_MS, 0, 4_102_444_799])), [
        (
            "deal_bookings",
            "created_at",
            "implausible",
            1,
            946_684_799_999,
            946_684_799_999,
        ),
        ("deal_bookings", "created_at", "in_seconds", 2, NOON, NOON + 5),
        ("reservation_bookings", "created_at", "implausible", 1, 0, 0),
        ("reservation_bookings", "created_at", "in_milliseconds", 1, NOON_MS, NOON_MS),
    ]


@example
def merchant_month_summary():
    guest_visit = visit(MONTH_END + 1, code=None, user=None)
    return {"reservation_bookings": [*gold.RESERVATIONS, guest_visit]}, [
        (1, SEP, 12, 9, 5, 2, 7, 5, 11 / 17),
        (1, OCT, 0, 0, 0, 0, 0, 0, None),
        (2, SEP, 2, 1, 1, 0, 2, 0, 1 / 3),
    ]


@example
def province_rollup():
    return {}, [
        *[(SEP, "deal", 1, 9, 7, 1, 5), (SEP, "deal", 2, 4, 2, 2, 2)],
        *[(SEP, "reservation", 1, 5, 2, 1, 5), (SEP, "reservation", 2, 1, 0, 2, 2)],
        *[(SEP, "all", 1, 14, 9, 1, 6), (SEP, "all", 2, 5, 2, 2, 3)],
        (SEP, "deal", None, 13, 9, 2, 7),
        (SEP, "reservation", None, 6, 2, 2, 7),
        (SEP, "all", None, 19, 11, 2, 7),
    ]


@example
def reservation_status_rates():
    return {}, [
        (1, 10, SEP, 8, 1 / 8, 1 / 8, 1 / 8, 1 / 8, 3 / 8, 1 / 8, 5 / 8),
        (1, 11, SEP, 1, 0, 0, 0, 0, 1, 0, 0),
        (2, 20, SEP, 1, 1, 0, 0, 0, 0, 0, 1),
    ]


@example
def month_to_date_facts():
    guest_visit = visit(MONTH_END + 1, user=None, status="completed")
    return {"reservation_bookings": [*gold.RESERVATIONS, guest_visit]}, [
        (1, 10, 500, 1, DAY_END, 4, 1, 5, 1),
        (1, 10, 500, 1, DAY_AFTER, 5, 2, 5, 1),
        (1, 10, 500, 1, MONTH_END + 86400, 1, 1, 0, 1),
        (1, 11, 500, 2, DAY_END, 0, 0, 1, 1),
        (2, 20, 501, 2, AUGUST_END + 86400, 1, 0, 1, 0),
    ]


@example
def month_over_month():
    august_end_ms = AUGUST_END * 1000
    september_end_ms = MONTH_END * 1000 + 999
    deals = [
        deal(august_end_ms),
        deal(august_end_ms, status="completed"),
        deal(september_end_ms),
    ]
    return bookings(
        [*deals, deal(august_end_ms, key=None, offer=101)], [visit(MONTH_END + 1)]
    ), [
        ("deal", 1, 10, 100, AUG, 2, 1, 0, 0, None),
        ("deal", 1, 10, 100, SEP, 1, 0, 2, 1, -0.5),
        ("deal", 1, 10, 100, OCT, 0, 0, 1, 0, -1.0),
        ("deal", 1, 10, 101, AUG, 0, 0, 0, 0, None),
        ("deal", 1, 10, 101, SEP, 0, 0, 0, 0, None),
        ("reservation", 1, 10, 500, OCT, 1, 0, 0, 0, None),
    ]


@example
def booking_spikes():
    # Booking counts keyed by (business, days ago). Business 4 has exactly three times its baseline.
    counts = {(1, 29): 1, (1, 28): 1, (1, 0): 9, (2, 0): 10, (3, 1): 1, (3, 0): 9}
    counts |= {(4, 5): 112, (4, 0): 12}
    deals = [
        deal(NOON_MS - days_ago * DAY_MS, business=business)
        for (business, days_ago), count in counts.items()
        for _ in range(count)
    ]
    return bookings(deals, [visit()]), [(1, DAY, 10, 1, 280.0)]


@example
def top_offers_per_merchant():
    deals = [
        deal(status="completed"),
        *(deal(offer=offer) for offer in (101, 101, 200, 7, None)),
    ]
    titles = [
        (100, "b", None),
        (100, "B", None),
        (100, None, None),
        (101, "Lunch", None),
    ]
    return {**bookings(deals), "deals": titles}, [
        ("deal", 1, SEP, 1, 100, "B", 1, 1),
        ("deal", 1, SEP, 2, 101, "Lunch", 2, 0),
        ("deal", 1, SEP, 3, 7, None, 1, 0),
    ]


@example
def merchant_peer_rank():
    completed = [
        deal(business=business, status="completed") for business in (1, 1, 2, 2, 3)
    ]
    return bookings([*completed, deal(business=4), deal(place=11)]), [
        (MONTH_END, 1, 1, 2, 4, 1, 0.4, 1.5),
        (MONTH_END, 1, 2, 2, 4, 1, 0.4, 1.5),
        (MONTH_END, 1, 3, 1, 4, 3, 0.2, 1.5),
        (MONTH_END, 1, 4, 0, 4, 4, 0.0, 1.5),
        (MONTH_END, 2, 1, 0, 1, 1, None, 0.0),
    ]


@example
def rolling_active_users():
    user_by_offset = {-28: 1, -27: 2, -7: 3, 0: 4, 1: None}
    deals = [
        deal(NOON_MS + offset * DAY_MS, user=user)
        for offset, user in user_by_offset.items()
    ]
    return bookings(deals, [visit(NOON - 6 * 86400, user=4)]), [
        *[
            (1, date_at_offset(-28), 1, 1, 1),
            (1, date_at_offset(-27), 1, 2, 2),
            (1, date_at_offset(-7), 1, 1, 3),
        ],
        *[
            (1, date_at_offset(-6), 1, 2, 4),
            (1, DAY, 1, 1, 3),
            (1, date_at_offset(1), 0, 1, 2),
        ],
    ]


@example
def customer_cohorts():
    deals = [
        deal(AUGUST_END * 1000 + 999),
        deal(),
        deal(),
        deal(user=3),
        deal(user=None),
    ]
    return bookings(deals, [visit(AUGUST_END, user=2), visit(MONTH_END + 1, user=2)]), [
        *[(1, AUG, AUG, 2, 2, 1.0), (1, AUG, SEP, 1, 2, 0.5), (1, AUG, OCT, 1, 2, 0.5)],
        (1, SEP, SEP, 1, 1, 1.0),
    ]


@example
def deal_to_reservation():
    tied_deals = [deal(offer=offer, status="completed") for offer in (101, 100)]
    attributed = [
        *[visit(NOON + 7200, status="completed")] * 2,
        visit(NOON + 30 * 86400),
    ]
    unattributed = [
        visit(NOON),
        visit(NOON + 30 * 86400 + 1),
        visit(NOON + 1, user=None),
    ]
    tables = bookings(
        [*tied_deals, deal(NOON_MS + 1, offer=200)], attributed + unattributed
    )
    return tables, [(1, 100, 3, 2, 1, (2 + 2 + 720) / 3)]


@example
def repeat_booking_bursts():
    gap_ms = 1_800_000
    burst = [
        deal(0),
        deal(gap_ms, place=None),
        deal(2 * gap_ms, place=11, status="completed"),
    ]
    below_threshold = [
        deal(3 * gap_ms + 1),
        deal(3 * gap_ms + 1),
        deal(3 * gap_ms + 1, key=2),
    ]
    return bookings(burst + below_threshold), [(1, 100, 1, 0, 2 * gap_ms, 3, 1, 2)]


@example
def shared_customers():
    extra_deals = [deal(None, business=3, user=user) for user in (6, 7, 7, None)]
    return {"deal_bookings": gold.DEAL_BOOKINGS + extra_deals}, [
        *[(1, 1, 2, 2, 2 / 7), (1, 2, 3, 2, 2 / 7)],
        *[(2, 1, 1, 2, 2 / 7), (2, 2, 3, 2, 1.0)],
        *[(3, 1, 1, 2, 2 / 7), (3, 2, 2, 2, 1.0)],
    ]


@example
def reachable_customers():
    valid = [
        (1, "0123456789"),
        (1, "0123456789"),
        (6, "01234567890"),
        (None, "0123456789"),
    ]
    invalid = [(1, "x"), (2, "123456789"), (3, None), (7, "0123456789\n")]
    return {"user_phones": valid + invalid}, [(1, 7, 2, 3, 2), (2, 2, 1, 1, 0)]


@example
def linked_accounts():
    linked = [
        (9, "1" * 10),
        (5, "1" * 10),
        (5, "2" * 10),
        (7, "2" * 10),
        (None, "2" * 10),
    ]
    unlinked = [(1, "0" + "1" * 10), (2, "short"), (3, "short"), (4, None)]
    expected = [
        *((user, user, 1) for user in (1, 2, 3, 4)),
        (5, 5, 3),
        (7, 5, 3),
        (9, 5, 3),
    ]
    return {"user_phones": linked + unlinked}, expected


@example
def unified_bookings():
    deals = [deal(-1, key=None, status="completed"), deal(None, status=None)]
    visits = [
        visit(DAY_END, code=None, status="completed"),
        visit(MONTH_END + 1, code=""),
    ]
    ids = (1, 10, 500, 1)
    october_times = (MONTH_END * 1000 + 1000, MONTH_END + 86400, OCTOBER_END)
    return bookings(deals, visits), [
        ("deal", None, None, 1, 10, 100, 1, "completed", -1, -1, -1, 0, 1),
        ("deal", 1, None, 1, 10, 100, 1, None, None, None, None, 1, 0),
        (
            "reservation",
            None,
            None,
            *ids,
            "completed",
            DAY_END * 1000,
            DAY_END,
            MONTH_END,
            0,
            0,
        ),
        ("reservation", None, "", *ids, "pending", *october_times, 1, 0),
    ]


@example
def period_calendar():
    def build_expected_row(zone, start_offset_hours, end_offset_hours):
        start_offset = start_offset_hours * 3600
        end_offset = end_offset_hours * 3600
        start = 1572739200 - start_offset
        end = 1572825599 - end_offset
        local_fields = date(2019, 11, 3), "2019-11-03 00:00:00", "2019-11-03 23:59:59"
        month_bounds = OCTOBER_END + 1 - start_offset, 1575158399 - end_offset
        return (
            zone,
            *local_fields,
            start,
            end,
            start * 1000,
            end * 1000,
            *month_bounds,
            2,
        )

    tables = bookings([deal(LONG_DAY_FROM * 1000), deal(None)], [visit(LONG_DAY_FROM)])
    offsets = [("UTC", 0, 0), ("Asia/Ho_Chi_Minh", 7, 7), ("America/New_York", -4, -5)]
    return tables, [build_expected_row(*zone_offsets) for zone_offsets in offsets]


@example
def place_province_lookup():
    duplicate_places = [(10, 1, "A"), (10, 1, "B"), (10, 2, "A")]
    places = [*duplicate_places, (11, None, "C"), (12, 9, "D"), (None, 1, "E")]
    tables = {"places": places, "provinces": [(1, "North"), (2, None)]}
    return tables, [(10, 1, "North"), (10, 2, None)]


@example
def local_zone_deal_facts():
    start_ms = LONG_DAY_FROM * 1000
    end_ms = LONG_DAY_END * 1000 + 999
    return bookings(map(deal, [start_ms - 1, start_ms, end_ms, end_ms + 1])), [
        (1, 10, 1, 100, 1, 0, 1, 0, LONG_DAY_FROM - 1),
        (1, 10, 1, 100, 2, 0, 1, 0, LONG_DAY_END),
        (1, 10, 1, 100, 1, 0, 1, 0, LONG_DAY_END + 86400),
    ]


@example
def reservation_place_history():
    visits = [visit(), visit(MONTH_END + 1, code=None), visit(AUGUST_END, place=11)]
    names = "North", "Table for two", "Harbour", "Alpha"
    return bookings(visits=[*visits, visit(business=3)]), [
        (1, 10, 500, 1, 1, 0, 1, 0, 0, 0, 0, 1, 0, MONTH_END, *names),
        (1, 10, 500, 1, 0, 0, 1, 0, 0, 0, 0, 1, 0, OCTOBER_END, *names),
    ]


@example
def expiry_gate():
    extra_deals = [deal(business=3, offer=200), deal(DAY_END * 1000 + 1, offer=200)]
    return {"deal_bookings": gold.DEAL_BOOKINGS + extra_deals}, [
        (1, 3, 0, None, False, False),
        (2, 2, 1, NOON, True, False),
        (3, 1, 1, NOON, True, True),
    ]


@example
def expiry_block_dates():
    extra_deals = [
        deal(NOON_MS + 7 * DAY_MS, business=3, offer=200),
        deal(business=4, offer=201),
    ]
    expected = [(1, DAY_AFTER), (2, DAY_END), (3, MONTH_END)]
    return {"deal_bookings": gold.DEAL_BOOKINGS + extra_deals}, expected


@example
def expired_deal_facts():
    deals = [*gold.TABLES["deals"], (200, "Brunch", 0), (200, "Brunch", None)]
    return {"deals": deals}, [(2, 20, 2, 200, 1, 1, 1, 1, DAY_END, 0)]


@example
def expiring_deals():
    expiries = {100: MONTH_END - 1, 101: DAY_END, 200: DAY_END - 1, 201: MONTH_END}
    deals = [(offer, None, expiry) for offer, expiry in expiries.items()]
    return {"deals": deals}, [
        (1, 100, MONTH_END - 1, 7, 5, 1, 1),
        (1, 101, DAY_END, 1, 0, 0, 0),
    ]


@example
def stream_daily_reservation_facts():
    return {}, [
        *gold.DAILY_RESERVATION_FACTS,
        (1, 10, 500, 1, 1, 1, 0, 0, 0, 0, 1, 1, 1, DAY_AFTER),
        (2, 20, 501, 2, 1, 0, 1, 0, 0, 0, 0, 1, 0, AUGUST_END + 86400),
    ]


@example
def stream_monthly_deal_report():
    harbour = (10, 5, 4, 3, 2, "North", "Coffee", "Harbour", "Alpha")
    return {}, [
        (
            1,
            MONTH_END,
            100,
            [harbour, (11, 2, 1, 1, 1, "South", "Coffee", "Market", "Alpha")],
        ),
        (1, MONTH_END, 101, [(10, 1, 0, 1, 0, "North", "Lunch", "Harbour", "Alpha")]),
        (
            2,
            MONTH_END,
            200,
            [(20, 1, 1, 1, 1, "South", "Breakfast", "Station", "Beta")],
        ),
        (2, MONTH_END, 201, [(20, 1, 0, 1, 0, "South", "Dessert", "Station", "Beta")]),
    ]


@example
def stream_hourly_activity():
    deals = [
        deal(NOON_MS - 1, key=None, status="completed"),
        deal(),
        deal(place=None),
        deal(None),
    ]
    visits = [
        visit(NOON + 3599, status="completed"),
        visit(NOON + 3600, None, status="completed"),
    ]
    expected = [
        (1, NOON - 3600, 0, 1, 0, 0),
        (1, NOON, 2, 0, 1, 1),
        (1, NOON + 3600, 0, 0, 0, 0),
    ]
    return bookings(deals, visits), expected


@example
def stream_expired_bookings():
    after_expiry = deal(NOON_MS + 1000, offer=200)
    others = [
        deal(NOON_MS + 999, offer=200),
        deal(None, offer=200),
        deal(2 * NOON_MS, offer=201),
    ]
    return (
        bookings([after_expiry, *others, after_expiry]),
        [(*after_expiry, NOON, 1)] * 2,
    )


@example
def deal_booking_history():
    completed = deal(status="completed")
    change_log = [
        *[(1, "update", *completed, 50)] * 2,
        (
            2,
            "delete",
            1,
            *[None] * 6,
            40,
        ),  # clock skew: timestamp precedes the previous change
        (3, "UPDATE", *completed, 60),
        (4, "insert", *deal(), None),
        (5, "delete", 9, *[None] * 6, 70),
    ]
    return {
        **bookings([deal(), deal(), deal(key=None)]),
        "deal_booking_changes": change_log,
    }, [
        (*deal(key=None), None, None, None, None, None, True),
        *[(*deal(), None, None, 1, 50, "update", False)] * 2,
        (*completed, 1, 50, 2, 40, "delete", False),
        (*deal(), 4, None, None, None, None, True),
    ]


@example
def monthly_facts_as_of():
    midnight_ms = (DAY_END + 1) * 1000
    change_log = [
        (1, "update", *deal(status="completed"), None),
        (2, "insert", *deal(AUGUST_END * 1000, key=4), midnight_ms - 1),
        (3, "delete", 2, *[None] * 6, midnight_ms),
    ]
    tables = bookings([deal(), deal(key=2), deal(midnight_ms, key=3)])
    expected = [
        (1, 10, 1, 100, 1, 0, 1, 0, AUGUST_END),
        (1, 10, 1, 100, 2, 1, 1, 1, MONTH_END),
    ]
    return {**tables, "deal_booking_changes": change_log}, expected


@example
def concurrent_merchant_refresh():
    requests = [
        (1, "daily_deal", 1, NOON - 1),
        (2, "daily_deal", 1, NOON),
        (3, "daily_deal", 2, NOON - 1),
        (4, "daily_reservation", -1, DAY_END),
        (5, "monthly_deal", 3, DAY_END),
    ]
    deals = [deal(), deal(NOON_MS + 1), deal(business=2), deal(business=3)]
    return {
        **bookings(deals, [visit(business=-1), visit()]),
        "report_requests": requests,
    }, [
        ("deal", 1, 10, 100, 1, 1, 0, *[None] * 5, 1, 0, DAY_END),
        ("reservation", -1, 10, 500, 1, 1, 0, 1, 0, 0, 0, 0, 1, 0, DAY_END),
    ]


@example
def database_fact_reports():
    later_blocking_insert = (
        1,
        "insert",
        *deal(NOON_MS + 30 * DAY_MS, key=2, offer=200),
        None,
    )
    change_log = [later_blocking_insert, (2, "update", *deal(status="completed"), None)]
    deal_names, visit_names = (
        ("North", title, "Harbour", "Alpha") for title in ("Coffee", "Table for two")
    )
    reservation_fields = (500, 0, 10, 1, 0, 1, 0, 0, 0, 0, 1, 0, *visit_names)
    return {**bookings([deal()], [visit()]), "deal_booking_changes": change_log}, [
        ("daily_reservation", 1, DAY_END, *reservation_fields),
        (
            "monthly_deal",
            1,
            MONTH_END,
            100,
            0,
            10,
            1,
            1,
            *[None] * 5,
            1,
            1,
            *deal_names,
        ),
        ("monthly_reservation", 1, MONTH_END, *reservation_fields),
    ]


def normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return [
            tuple(item.values()) if isinstance(item, dict) else item for item in value
        ]
    return value


@pytest.mark.parametrize(
    "report, expected",
    [
        ("daily_reservation", [(10, DAY_END, 4), (10, DAY_AFTER, 1), (11, DAY_END, 0)]),
        ("monthly_deal", [(10, AUGUST_END, 1), (10, MONTH_END, 2)]),
    ],
)
def test_offer_place_history_supports_other_fact_tables(
    spark, source_with, report, expected
):
    august_end_ms = AUGUST_END * 1000
    source = source_with(
        deal_bookings=[
            deal(),
            deal(),
            deal(august_end_ms),
            deal(august_end_ms, place=11),
        ]
    )
    history_df = reports.offer_place_history(spark, source, report=report)
    assert rows(history_df, "place_id", "created_at", "booked") == expected
