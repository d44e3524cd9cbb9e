"""Randomized edge-case tables with duplicate ids, frequent nulls and boundary timestamps.

All names and phone numbers are synthetic test data.
"""

import random
from datetime import UTC, datetime

from tests.golden_data import DAY_END, MONTH_END, NOON
from tests.support import Tables

DAYS = [
    int(datetime.fromisoformat(day).replace(tzinfo=UTC).timestamp())
    for day in (
        "1969-12-31",
        "2019-08-24",
        "2019-08-26",
        "2019-08-31",
        "2019-09-16",
        "2019-09-22",
        *["2019-09-23"] * 4,
        "2019-09-30",
        "2019-10-31",
        "2019-11-03",
        "2019-12-01",
    )
]
SECONDS = [
    0,
    1,
    1800,
    3600,
    3601,
    14400,
    18000,
    43200,
    61199,
    61200,
    84600,
    86398,
    86399,
    86399,
]
MILLIS = [0, 0, 1, 999]

BUSINESS_IDS = [-3, 0, 1, 1, 1, 2, 3, 4, 5, 6, 2**40]
PLACE_IDS = [-1, 0, 1, 2, 3, 4, 5]
USER_IDS = [-2, 0, 1, 1, 1, 2, 3, 4, 5, 2**35]
STATUSES = ["completed"] * 4 + [
    "pending",
    "canceled",
    "rejected",
    "accepted",
    "Completed",
    "",
]
# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = ["", " a ", "B", "b", 'say "hi"\\\n', "Phở", "～", "\U0001f35c"]
PHONES = [
    *(f"09000000{number:02}" for number in range(40)),
    *(
        "00000000000",
        "٠١٢٣٤٥٦٧٨٩",
        "𝟘" * 11,
        "½²Ⅷ0000000",
        "0900000001\n",
        "+900000001",
        "",
        "1",
    ),
]


def generate_tables(seed: int) -> Tables:
    rng = random.Random(seed)

    def sample(values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def random_epoch_seconds():
        day = sample(DAYS)
        return None if day is None else day + rng.choice(SECONDS)

    def random_epoch_millis():
        seconds = random_epoch_seconds()
        return None if seconds is None else seconds * 1000 + rng.choice(MILLIS)

    def random_ids():
        business_id = sample(BUSINESS_IDS)
        offer_id = sample([(business_id or 0) % 7 * 2, (business_id or 0) % 7 * 2 + 1])
        return business_id, sample(PLACE_IDS), offer_id, sample(USER_IDS)

    def random_booking():
        return (
            sample(range(2**33, 2**33 + 900)),
            *random_ids(),
            sample(STATUSES),
            random_epoch_millis(),
        )

    def with_duplicates(values):
        values = [*values, *rng.choices(values, k=len(values) // 5)]
        rng.shuffle(values)
        return values

    codes = ["", " ", "null", "a", "A", None, *(f"R{number}" for number in range(60))]
    operations = ["update", "update", "update", "insert", "delete", "UPDATE"]
    report_types = [
        "daily_deal",
        "daily_deal",
        "daily_reservation",
        "monthly_deal",
        "Daily_Deal",
    ]
    expiries = [
        None,
        0,
        NOON,
        DAY_END - 1,
        DAY_END,
        MONTH_END - 1,
        MONTH_END,
        MONTH_END * 1000,
    ]
    tables = {
        "deal_bookings": [random_booking() for _ in range(1200)],
        "reservation_bookings": [
            (*random_ids(), sample(codes), sample(STATUSES), random_epoch_seconds())
            for _ in range(600)
        ],
        "businesses": [(sample(BUSINESS_IDS), sample(TEXTS)) for _ in range(16)],
        "places": [
            (sample(PLACE_IDS), sample([1, 2, 3, 9]), sample(TEXTS)) for _ in range(12)
        ],
        "provinces": [(sample([1, 2, 3]), sample(TEXTS)) for _ in range(5)],
        "deals": [(2, "live", None), (2, None, DAY_END), (3, "live", MONTH_END)]
        + [(sample(range(4, 14)), sample(TEXTS), sample(expiries)) for _ in range(10)],
        "reservation_offers": [(sample(range(14)), sample(TEXTS)) for _ in range(20)],
        "deal_booking_changes": [
            (change_id, sample(operations), *random_booking(), random_epoch_millis())
            for change_id in range(900)
        ],
        "report_requests": [
            (
                request_id,
                sample(report_types),
                sample(BUSINESS_IDS),
                random_epoch_seconds(),
            )
            for request_id in range(250)
        ],
        "user_phones": [
            (sample([*USER_IDS, *range(60)]), sample(PHONES)) for _ in range(70)
        ],
    }
    return {name: with_duplicates(values) for name, values in tables.items()}
