"""Tests for reports against manually calculated results. All people are fictional."""

from datetime import date

import pytest

from gatebook.catalog import get_jobs
from tests.samples import parse_time, swipes
from tests.support import assert_same_rows, write_inputs

STUDENTS = [
    (1, "ana_1", "Ana", "Law", "1"),
    (2, "ana_2", "Ana", "Arts", "2"),
    (3, "ben", "Ben", "Law", "1"),
    (4, "nameless", None, "Law", "3"),
    (5, "cy", "Cy", None, "4"),
    (6, "absent", "Dee", "Science", "1"),
]
TEACHERS = [(1, "tom", "Tom", "Law"), (2, "una", "Una", "Arts")]
# Expected span hours. Ana: 3 and 2. Ben: 5, including a break. Nameless: 5. Cy: no IN and OUT on
# the same date. Tom: 6 in September and 2 in January. Una: -1 in November. Guest: 1.
SWIPE_LOG = {
    "ana_1": "2024-09-02T08:00 IN, 2024-09-02T11:00 OUT",
    "ana_2": "2024-11-04T00:00 IN, 2024-11-04T02:00 OUT",
    "ben": "2024-09-02T08:00 IN, 2024-09-02T09:00 OUT, 2024-09-02T12:00 IN, 2024-09-02T13:00 OUT",
    "nameless": "2025-01-06T08:00 IN, 2025-01-06T13:00 OUT",
    "cy": "2024-09-30T22:00 IN, 2024-10-01T00:00 OUT",
    "tom": "2024-09-02T08:00 IN, 2024-09-02T14:00 OUT, 2025-01-06T08:00 IN, 2025-01-06T10:00 OUT",
    "una": "2024-11-04T08:00 OUT, 2024-11-04T09:00 IN",
    "guest": "2024-09-02T08:00 IN, 2024-09-02T09:00 OUT, 2024-09-31T08:00 IN",
}
# Expected session hours. First Ana: 2 in January and 2 in February. Second Ana: 4, until midnight.
# Ben: 4, after an unmatched IN. Cy: an unmatched OUT and a zero-duration session. Tom: 1.
EVENTS = swipes(
    ana_1="01-31 22:00 IN, 02-01 02:00 OUT",
    ana_2="01-31 20:00 IN, 02-01 00:00 OUT",
    ben="02-01 00:00 IN, 02-01 02:00 IN, 02-01 06:00 OUT",
    cy="01-31 08:00 OUT, 01-31 22:00 IN, 01-31 22:00 OUT",
    tom="02-01 05:00 IN, 02-01 06:00 OUT",
)
EXPECTED_UNORDERED_REPORTS = {
    "student_vs_teacher": [("Student", 16.0), ("Teacher", 7.0)],
    "subject_distribution": [("Law", 8.0, 8 / 7), ("Arts", -1.0, -1 / 7)],
    "department_engagement": [
        ("Law", 3, 2, 8.0, 8 / 3),
        ("Arts", 1, 1, 4.0, 4.0),
        ("Science", 1, 0, 0.0, 0.0),
        (None, 1, 0, 0.0, 0.0),
    ],
    "department_month_change": [
        ("Arts", 2026, 1, 4.0, None, None),
        ("Law", 2026, 1, 2.0, None, None),
        ("Law", 2026, 2, 6.0, 2.0, 3.0),
    ],
    "daily_peak_occupancy": [
        (date(2026, 1, 31), 2, parse_time("01-31 22:00")),
        (date(2026, 2, 1), 2, parse_time("02-01 05:00")),
    ],
    "pairing_quality": [
        ("ana_1", 2, 1, 0, 0, 0, 0, 1, 0),
        ("ana_2", 2, 1, 0, 0, 0, 0, 1, 0),
        ("ben", 3, 1, 1, 0, 0, 0, 0, 0),
        ("cy", 3, 1, 0, 1, 0, 1, 0, 0),
        ("tom", 2, 1, 0, 0, 0, 0, 0, 0),
    ],
    "hours_policy_comparison": [
        ("ana_1", 4.0, 4.0, 4.0, 0.0),
        ("ana_2", 4.0, 4.0, 4.0, 0.0),
        ("ben", 4.0, 28.0, 6.0, 6.0),
        ("cy", 0.0, 0.0, 0.0, 0.0),
        ("tom", 1.0, 1.0, 1.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    entries = [
        (badge, *entry.split())
        for badge, text in SWIPE_LOG.items()
        for entry in text.split(", ")
    ]
    log = [
        (n, badge, None, f"{time}:00", event_type)
        for n, (badge, time, event_type) in enumerate(entries)
    ]
    tables = {
        "students": STUDENTS,
        "teachers": TEACHERS,
        "swipe_log": log,
        "badge_events": EVENTS,
    }
    data_dir = write_inputs(tmp_path_factory.mktemp("worked"), **tables)
    return lambda name: get_jobs()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED_UNORDERED_REPORTS)
def test_report_matches_expected_rows(report, name):
    assert_same_rows(report(name), EXPECTED_UNORDERED_REPORTS[name])


def test_hourly_occupancy_includes_entry_time_and_excludes_exit_time(report):
    rows = sorted(report("hourly_occupancy").collect())
    assert [row.students_inside for row in rows] == [0] * 20 + [1, 1, 2, 2] + [
        1
    ] * 6 + [0] * 18
    assert [row.instant for row in rows if row.teachers_inside] == [
        parse_time("02-01 05:00")
    ]
