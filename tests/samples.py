"""Small test datasets covering edge cases. All people and malformed values are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

LOAN_BADGE = "BADGE000001"
ASSISTANT_BADGE = "BADGE000007"
STUDENT_BADGES = [f"BADGE{number:06}" for number in (*range(1, 15), 123)]
TEACHER_BADGES = [
    ASSISTANT_BADGE,
    *(f"TEACHER{number:05}" for number in (*range(1, 12), 69)),
]
UNMATCHED_BADGES = [
    "",
    "badge000002",
    "BADGE000002 ",
    "BADGE000002\n",
    "BADGE2",
    "BADGE٣",
    "BADGE" + "9" * 18,
    "BADGE" + "9" * 19,
    "NO_ATTENDANCE",
    "X" * 300,
]
# Sampling pool for swipes. The loan badge is the hot key, and two students have no swipes.
BADGES = (
    [LOAN_BADGE] * 15
    + STUDENT_BADGES[:-3]
    + ["BADGE000123"]
    + TEACHER_BADGES
    + UNMATCHED_BADGES
)
# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [None, "", "Ana", "Ana", "ana", "Ana ", "Zoé", "Zoé", 'O"Neil, J', "～", "😀"]
DEPARTMENTS = [None, "", "Arts", "arts", " Law", "Engineering", "Engineering"]
STORED_EVENT_TYPES = ["IN"] * 5 + ["OUT"] * 5 + [None]
UNVALIDATED_EVENT_TYPES = STORED_EVENT_TYPES * 3 + ["in", "OUT ", "DENIED", ""]
PERSON_TYPES = ["student"] * 5 + ["teacher"] * 5 + ["Student", None]
# Synthetic values that are intentionally malformed.
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2024-09-02",
    "2024-09-02 08:00:00",
    "2024-09-02T08:00",
    "2024-09-02T08:00:00Z",
    "2024-09-02T08:00:00.5",
    "2024-09-02T08:00:00\n",
    " 2024-09-02T08:00:00",
    "2024-9-02T08:00:00 ",
    "2024-09-02t08:00:00",
    "2024-09-02T24:00:00",
    "2024-09-02T08:00:60",
    "2025-02-29T08:00:00",
    "2024-13-01T08:00:00",
    "02-09-2024T08:00:00",
    "２０２４-09-02T08:00:00",
    "junk" * 500,
]
# Times of day chosen to produce frequent ties and to cover day boundaries and the DST gap.
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=2, minutes=30),
    timedelta(hours=8),
    timedelta(hours=8, seconds=18),
    timedelta(hours=9, microseconds=999_999),
    timedelta(hours=12, minutes=20),
    timedelta(hours=17),
    timedelta(days=1, microseconds=-1),
]


def parse_time(text, year=2026):
    """Parse an ``MM-dd HH:mm`` string into a datetime in the given year."""
    return datetime.fromisoformat(f"{year}-{text}")


def days(start_date, count):
    return [start_date + timedelta(days=offset) for offset in range(count)]


def swipes(first_id=1, **histories):
    """Event rows from one text per badge, such as ``A="01-05 09:00 IN, 01-05 17:00 OUT"``."""
    entries = [
        (badge, parse_time(entry[:11]), entry[12:] or None)
        for badge, history in histories.items()
        for entry in history.split(", ")
    ]
    return [(first_id + offset, *entry) for offset, entry in enumerate(entries)]


def random_time(rng, dates):
    return datetime.combine(rng.choice(dates), datetime.min.time()) + rng.choice(
        TIME_OFFSETS
    )


def random_swipes(seed, count, dates, badges=BADGES):
    """Generate swipes whose IDs are not in event-time order and exceed double precision."""
    rng = random.Random(seed)
    ids = rng.sample(range(2**60, 2**60 + 2 * count), count)
    return [
        (
            event_id,
            rng.choice(badges),
            random_time(rng, dates),
            rng.choice(STORED_EVENT_TYPES),
        )
        for event_id in ids
    ]


def _inject_nulls(rng, row):
    return tuple(None if rng.random() < 0.05 else value for value in row)


def _random_raw_swipe(rng):
    dates = (
        days(date(2024, 9, 27), 6) + days(date(2024, 12, 30), 4) + [date(2025, 3, 9)]
    )
    dates += [
        date(2019, 5, 1),
        date(2023, 12, 31),
        date(2025, 12, 31),
        date(2026, 1, 1),
    ]
    event_time = random_time(rng, dates).isoformat(timespec="seconds")
    if rng.random() < 0.1:
        event_time = rng.choice(MALFORMED_TIMESTAMPS)
    badge = rng.choice([*BADGES, None])
    return (
        badge,
        rng.choice(PERSON_TYPES),
        event_time,
        rng.choice(UNVALIDATED_EVENT_TYPES),
    )


def _random_input_line(rng):
    fields = list(
        zip(
            ("badge_id", "person_type", "event_time", "event_type"),
            _random_raw_swipe(rng),
        )
    )
    fields.append(("reader", {"badge_id": "nested", "log": ["}"] * 20}))
    line = json.dumps(dict(rng.sample(fields, rng.choice([4, 5, 5]))))
    # Synthetic truncated and malformed lines.
    malformed = [
        None,
        "",
        "  ",
        "null",
        "7",
        '"text"',
        '""',
        "{}",
        "[]",
        line.replace('"', "'"),
    ]
    malformed += [line[:-1], line[1:], f"[{line}]", f"{line}]", f"{line} x", line * 2]
    malformed += [f"{line},{line}", f"{line},{line}]", f" \t{line} "]
    return rng.choice(malformed) if rng.random() < 0.5 else line


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table by sampling the edge-case values above."""
    rng = random.Random(seed)
    dates = (
        days(date(2025, 12, 31), 5) + [date(2026, 3, 8)] + days(date(2026, 3, 14), 6)
    )
    dates += days(date(2026, 3, 23), 2)
    stored_events = random_swipes(seed, 700, dates)
    ids = [row[0] for row in stored_events[:20]] + list(range(-20, 40))
    inbox = [
        _inject_nulls(
            rng,
            (rng.choice(ids), badge, event_time, rng.choice(UNVALIDATED_EVENT_TYPES)),
        )
        for _, badge, event_time, _ in random_swipes(
            seed + 1, 120, dates[5:] + [date(2026, 3, 26)]
        )
    ]
    visit_dates = days(date(2026, 6, 3), 3)
    visits = [
        _inject_nulls(
            rng,
            (
                rng.choice(BADGES),
                random_time(rng, visit_dates),
                random_time(rng, visit_dates),
            ),
        )
        for _ in range(200)
    ]

    def make_person(badge):
        return badge, rng.choice(NAMES), rng.choice(DEPARTMENTS)

    roster_badges = [*BADGES[14:], "NEW1", "NEW1", "NEW2", None]
    return {
        "badge_events": stored_events,
        "event_inbox": inbox + inbox[:10],
        "swipe_log": [
            (number, *_random_raw_swipe(rng))
            for number in rng.sample(range(9999), 1200)
        ],
        "swipe_lines": [
            (number, f"door-{number % 3}.jsonl", _random_input_line(rng))
            for number in range(400)
        ],
        "visits": visits + visits[:30],
        "students": [
            (n, *make_person(badge), "1st Year")
            for n, badge in enumerate(STUDENT_BADGES)
        ],
        "teachers": [
            (2**40 + n, *make_person(badge)) for n, badge in enumerate(TEACHER_BADGES)
        ],
        "roster_feed": [
            (
                number,
                rng.choice(PERSON_TYPES),
                *make_person(rng.choice(roster_badges)),
                "2",
            )
            for number in rng.sample(range(500), 90)
        ],
        "holidays": [(date(2026, 1, 1), "New Year"), (date(2026, 3, 18), None)],
    }
