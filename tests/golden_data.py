"""Golden marketplace data around 2019-09-23, small enough to compute expected results by hand."""

DAY_FROM, DAY_END = 1569196800, 1569283199
DAY_BEFORE = DAY_END - 86400
DAY_AFTER = DAY_END + 86400
AUGUST_END = 1567295999
MONTH_END = 1569887999
OCTOBER_END = 1572566399
NOON = 1569240000
NOON_MS = NOON * 1000
DAY_MS = 86_400_000

DEAL_BOOKINGS = [
    (
        1,
        1,
        10,
        100,
        1,
        "completed",
        1569196800000,
    ),  # first millisecond of the daily window
    (2, 1, 10, 100, 1, "completed", 1569200000000),  # repeat user
    (
        3,
        1,
        10,
        100,
        2,
        "pending",
        1569283199000,
    ),  # last millisecond of the daily window
    (
        4,
        1,
        10,
        100,
        3,
        "completed",
        1569283199500,
    ),  # in the month, but between daily windows
    (5, 1, 10, 100, 1, "completed", 1569196799000),  # previous day
    (6, 1, 11, 100, None, "completed", 1569210000000),  # guest booking (null user id)
    (
        7,
        1,
        11,
        100,
        4,
        "Completed",
        1569210000000,
    ),  # status case mismatch: not counted as used
    (8, 1, 10, 101, 2, None, 1569220000000),
    (
        9,
        1,
        30,
        100,
        5,
        "completed",
        1569220000000,
    ),  # no matching province, so no fact row
    (
        10,
        1,
        10,
        999,
        5,
        "completed",
        1569220000000,
    ),  # unknown deal: in facts, but not in reports
    (
        11,
        2,
        20,
        200,
        6,
        "completed",
        1569230000000,
    ),  # expired deal, which blocks business 2
    (12, 2, 20, 201, 6, "pending", 1569230000000),
    (
        13,
        1,
        10,
        100,
        7,
        "completed",
        1569887999500,
    ),  # outside all daily and monthly windows
    (14, 1, 10, None, 7, "completed", 1569230000000),
]
RESERVATIONS = [
    (1, 10, 500, 1, "K1", "completed", 1569196800),
    (
        1,
        10,
        500,
        1,
        None,
        "completed",
        1569200000,
    ),  # completed, but not counted as booked or used
    (1, 10, 500, 2, "K2", "accepted", 1569283199),
    (1, 10, 500, 3, None, "pending", 1569210000),
    (1, 10, 500, 4, None, "rejected", 1569210000),
    (1, 10, 500, 5, "K3", "canceled", 1569210000),
    (
        1,
        10,
        500,
        5,
        "K4",
        "cancelled",
        1569210000,
    ),  # booked, but excluded from status counts
    (1, 11, 500, 6, None, "completed", 1569210000),
    (1, 10, 500, 1, "K5", "completed", 1569283200),  # next day
    (2, 20, 501, 7, "K6", "pending", 1567296000),  # first second of the monthly window
]
TABLES = {
    "deal_bookings": DEAL_BOOKINGS,
    "reservation_bookings": RESERVATIONS,
    "businesses": [(1, "Alpha"), (2, "Beta")],
    "provinces": [(1, "North"), (2, "South")],
    "places": [
        (10, 1, "Harbour"),
        (10, 1, "Harbour"),
        (11, 2, "Market"),
        (20, 2, "Station"),
        (30, 9, "Island"),
    ],
    "deals": [
        (100, "Coffee", 1600000000),
        (
            101,
            "Lunch",
            DAY_END,
        ),  # expires exactly at the end of the day, so still active
        (200, "Breakfast", NOON),
        (201, "Dessert", None),
    ],
    "reservation_offers": [(500, "Table for two"), (501, "Party room")],
}

DAILY_DEAL_FACTS = [
    (1, 10, 1, 100, 3, 2, 2, 1, DAY_END),
    (1, 10, 1, 101, 1, 0, 1, 0, DAY_END),
    (1, 10, 1, 999, 1, 1, 1, 1, DAY_END),
    (1, 11, 2, 100, 2, 1, 1, 1, DAY_END),
    (2, 20, 2, 200, 1, 1, 1, 1, DAY_END),
    (2, 20, 2, 201, 1, 0, 1, 0, DAY_END),
]
MONTHLY_DEAL_FACTS = [
    (1, 10, 1, 100, 5, 4, 3, 2, MONTH_END),
    (1, 10, 1, 101, 1, 0, 1, 0, MONTH_END),
    (1, 10, 1, 999, 1, 1, 1, 1, MONTH_END),
    (1, 11, 2, 100, 2, 1, 1, 1, MONTH_END),
    (2, 20, 2, 200, 1, 1, 1, 1, MONTH_END),
    (2, 20, 2, 201, 1, 0, 1, 0, MONTH_END),
]
DAILY_RESERVATION_FACTS = [
    (1, 10, 500, 1, 4, 1, 1, 1, 1, 1, 2, 5, 1, DAY_END),
    (1, 11, 500, 2, 0, 0, 0, 0, 0, 0, 1, 1, 1, DAY_END),
]
MONTHLY_RESERVATION_FACTS = [
    (1, 10, 500, 1, 5, 2, 1, 1, 1, 1, 3, 5, 1, MONTH_END),
    (1, 11, 500, 2, 0, 0, 0, 0, 0, 0, 1, 1, 1, MONTH_END),
    (2, 20, 501, 2, 1, 0, 1, 0, 0, 0, 0, 1, 0, MONTH_END),
]
