"""Synthetic, deliberately corrupted exports with ties, duplicates, nulls and malformed values."""

import random
from datetime import datetime, timedelta

from tests.support import checkout, make_fee_row, leaver

STAFF_NAMES = [
    *["Shared Till"] * 10,
    *(f"Person {letter * 3}" for letter in "abcdefghijkl"),
    *[
        "Ada Lane",
        "ADA  LANE",
        "Ada Lane.",
        "Ada Lane .",
        "Ada Lanes",
        'Bo "B" <new>, & Co',
    ],
    *["Zoë Quill", "Zoë Quill", "Зоя Перо", "\U0001d400 Wide", "Ａ Wide", "Gone Away"],
    *["Two\nLines\\", "???", " ", "", "N/A", "nan", None],
]
MINUTES_VALUES = [
    "0",
    "-0",
    "-0.4",
    "1.5",
    "2",
    " .75 ",
    "+5E-1",
    "30",
    "30.01",
    "4000",
    "0.025",
    "1.",
]
INVALID_NUMBERS = [None, "", "NULL", "1,5", "2d", "NaN", "Infinity", "1e999", "١"]
EDGE_CASE_TIMESTAMPS = [
    *[None, "NA", "soon", "2024-02-30 10:00:00"],
    *["2024-03-10 02:30:00", "2000-01-01 00:00:00", "1899-12-30 00:00:00"],
]
ORDER_TYPES = ["Pickup", "In Store", "Home DELIVERY", "In-Store NonStop", None, "N/A"]
ORDER_SOURCES = [*["Walk In"] * 12, "Non-Stop", "non stop", 'Fair, "pop-up"', None]
FEE_NAMES = [
    *["Frequent Flyer Fee"] * 3,
    "INFREQUENT FLYERS",
    "Frequent  Flyer",
    "Bag Fee",
    None,
]


def generate_edge_case_tables(seed=1, num_checkouts=5000):
    """Generate rows for the three raw tables, skewed towards one login and one receipt ID."""
    rng = random.Random(seed)

    def random_timestamp():
        if rng.random() < 0.05:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        day = datetime(2024, 2, 25) + timedelta(
            days=rng.choice([0, 1, 7, 8, 9, 14, 15, 29])
        )
        timestamp = day + timedelta(
            seconds=1800 * rng.randrange(48) + rng.choice([0, 0, 1, 90])
        )
        us_timestamp = f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp:%I:%M:%S %p}"
        return rng.choice([str(timestamp), f" {timestamp.isoformat()} ", us_timestamp])

    def random_receipt_id():
        return rng.choice(
            [None, "NA", "MANUAL", *(str(rng.randrange(400)) for _ in range(5))]
        )

    def random_arrival_time():
        return datetime(2024, 2, 26) + timedelta(hours=12 * rng.randrange(60))

    def random_minutes(staff_name):
        if rng.random() < 0.1:
            return rng.choice(MINUTES_VALUES + INVALID_NUMBERS)
        return f"{rng.uniform(0.5, 1.5 + STAFF_NAMES.index(staff_name) % 4 * 1.2):.1f}"

    def generate_checkout_row():
        staff_name = rng.choice(STAFF_NAMES)
        store_id = rng.choice([1, 1, 1, 1, 2, 3])
        is_in_store = store_id != 3 and rng.random() < 0.9
        return checkout(
            staff_name,
            random_minutes(staff_name),
            random_timestamp(),
            receipt_id=random_receipt_id(),
            store_id=store_id,
            order_type="in-STORE" if is_in_store else rng.choice(ORDER_TYPES),
            order_source=rng.choice(ORDER_SOURCES),
            arrived_at=random_arrival_time(),
        )

    def generate_fee_row():
        export_index = rng.randrange(6)
        return make_fee_row(
            rng.choice(
                [
                    *STAFF_NAMES[: rng.randrange(12, len(STAFF_NAMES) + 1)],
                    "Fees Only",
                    "person aaa",
                ]
            ),
            random_receipt_id(),
            random_timestamp(),
            store_id=rng.choice([1, 1, 2, 4]),
            fee_donation_name=rng.choice(FEE_NAMES),
            cash_value=rng.choice(["5", "-5", "0.1", *INVALID_NUMBERS[:4]]),
            source_file=f"export {export_index}",
            arrived_at=datetime(2024, 3, 1 + export_index // 2 * 7),
        )

    checkouts = [generate_checkout_row() for _ in range(num_checkouts)]
    fee_lines = [generate_fee_row() for _ in range(num_checkouts // 3)]
    resent_fee_lines = [
        {**line, "source_file": "resent"} for line in fee_lines if line["store_id"] == 2
    ]
    incomplete_checkouts = [checkout("No Durations", None)] * 30 + [
        checkout("No Times", at=None)
    ] * 2
    former_staff_names = [
        "gone away.",
        "GONE AWAY",
        "Ada Lane .",
        "Person abb",
        "Nobody",
        None,
    ]
    return {
        "checkouts": checkouts + checkouts[::9] + incomplete_checkouts,
        "fee_lines": fee_lines + fee_lines[::7] + resent_fee_lines,
        "former_staff": [
            leaver(name, random_arrival_time()) for name in former_staff_names
        ],
    }
