"""Test point-in-time URL filtering with hand-written cases and replays of random changelogs."""

import random
from datetime import date, timedelta

from faultcast.llm.url_filter import build_validity_intervals, with_url_decisions
from tests.llm.corpus import collected, with_conflicting_columns
from tests.support import frame, collect_sorted_tuples

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at date, expires_at date"


def day_to_date(day):
    return day and date(2024, 1, 1) + timedelta(day - 1)


def make_entries_df(spark, rows):
    return frame(
        spark,
        [(*row[:3], day_to_date(row[3]), day_to_date(row[4])) for row in rows],
        ENTRIES_SCHEMA,
    )


def make_captures_df(spark, rows):
    rows_with_ids = [
        (i, url, day_to_date(fetch_day)) for i, (url, fetch_day, *_) in enumerate(rows)
    ]
    return frame(spark, rows_with_ids, "doc_id long, url string, fetched_at date")


BLOCKLIST_CHANGELOG = [
    ("spam", "Bad.example", "block", 2, None),
    ("spam", "http://bad.example./", "remove", 5, None),
    ("spam", "bad.example", "remove", 8, None),
    ("spam", "bad.example", " BLOCK ", 8, 9),
    ("spam", "bad.example", "block", 8, 10),
    ("spam", "bad.example", "block", 8, 10),
    (None, "bad.example/ok", "allow", 3, None),
    ("spam", "/only/a/path", "block", 1, None),
    ("spam", None, "block", 1, None),
    ("spam", "good.example", "block", None, None),
    ("spam", "good.example", "ponder", 1, None),
    ("spam", "good.example", None, 1, None),
]


def test_builds_validity_intervals_from_changelog(spark):
    intervals = build_validity_intervals(make_entries_df(spark, BLOCKLIST_CHANGELOG))
    day_intervals = intervals.selectExpr(
        "pattern", "day(valid_from)", "day(valid_to)", "action"
    )
    assert collect_sorted_tuples(day_intervals) == [
        ("bad.example", 2, 5, "block"),
        ("bad.example", 5, 8, "remove"),
        ("bad.example", 8, 10, "block"),
        ("bad.example/ok", 3, None, "allow"),
    ]


def test_applies_rules_as_of_fetch_date(spark):
    cases = [
        *[("https://bad.example/", n, n in (2, 3, 4, 8, 9)) for n in range(1, 12)],
        # These are dummy credentials.
        (" HTTP://user:secret@WWW.Bad.Example.:8080/x?to=a@good.example#top", 3, True),
        ("bad.example/ok/page", 2, True),
        ("bad.example/ok/page", 3, False),
        ("bad.example/okay", 3, True),
        ("bad.example/okay", 3, True),
        ("//" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 3, True),
        ("http://notbad.example/", 3, False),
        ("http://bad.example@good.example/bad.example", 3, False),
        ("http://[::1]:80/", 3, False),
        ("bad.example", None, False),
        (None, 3, False),
        ("", 3, False),
    ]
    captures = with_conflicting_columns(make_captures_df(spark, cases)).selectExpr(
        "*", "0 moment", "0 blocked"
    )
    rows = collected(
        with_url_decisions(captures, make_entries_df(spark, BLOCKLIST_CHANGELOG))
    )
    assert [row.blocked for row in rows] == [blocked for *_, blocked in cases]
    assert (rows[13].matched_list, rows[13].matched_pattern) == (None, "bad.example/ok")


def test_decisions_match_replay_of_random_changelog(cramped):
    rng = random.Random(0)
    patterns = ["x.example", "x.example/p", "m.x.example", "m.x.example/p"]
    changelog = [
        (
            name,
            pattern,
            rng.choice(["block", "allow", "remove"]),
            n,
            rng.choice([None, n + 2]),
        )
        for name in "ab"
        for pattern in patterns
        for n in sorted(rng.sample(range(1, 99), 12))
    ]
    cases = [(rng.choice(patterns), rng.randrange(1, 110)) for _ in range(400)]

    def is_blocked_as_of(url, fetch_day):
        latest_entries = {
            (name, pattern): rest
            for name, pattern, *rest in changelog
            if rest[1] <= fetch_day
        }
        active_matches = [
            (patterns.index(pattern), action == "block")
            for (_, pattern), (action, _, expiry_day) in latest_entries.items()
            if pattern in url and action != "remove" and fetch_day < (expiry_day or 999)
        ]
        return max(active_matches, default=(0, False))[1]

    rows = collected(
        with_url_decisions(
            make_captures_df(cramped, cases), make_entries_df(cramped, changelog)
        )
    )
    assert [row.blocked for row in rows] == [is_blocked_as_of(*case) for case in cases]


def test_empty_entries_and_empty_captures(spark):
    captures = make_captures_df(spark, [("bad.example", 3)])
    entries = make_entries_df(spark, BLOCKLIST_CHANGELOG)
    assert (
        not with_url_decisions(captures, entries.drop("expires_at").limit(0))
        .first()
        .blocked
    )
    assert with_url_decisions(captures.limit(0), entries).collect() == []
