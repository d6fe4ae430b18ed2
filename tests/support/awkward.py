"""Generate ten days of edge-case data that violates the assumptions the schemas do not enforce.

Updates change a bet's timestamp, game or casino; duplicates of one bet make up a third of a feed; IDs collide
across feeds; amounts are null or negative; ingestion time precedes event time; evaluations cross
midnight at irregular intervals. All data, including the invalid values, is synthetic.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support.tables import (
    Row,
    at,
    bet,
    ledger_row,
    reference_row,
    on,
    rule,
    sample,
    tick,
    ticket,
    updated,
    write_tables,
)

START, END = at("00:00", day=0), at("17:00")

# (bets per hour, launch day) for each feed and game.
BET_RATES = {
    "slot": {
        "reels": (170, 6),
        "twin": (14, 0),
        "dice": (16, 0),
        "fresh": (6, 6),
        "ageing": (15, 1),
        "studio_a": (14, 0),
        "ALL_GAMES": (2, 0),
        "dropped": (12, 0),
    },
    "live": {"wheel": (190, 7), "twin": (1, 5), "cards": (15, 0)},
}
OUTAGES = [
    (
        {"reels", "twin", "dice", "fresh", "cards", "studio_a", "dropped"},
        at("08:30"),
        at("14:10"),
    ),
    ({"reels", "wheel", "dice", "ageing"}, at("22:20", day=8), at("02:10")),
    ({"twin", "ageing"}, at("03:00", day=6), at("07:00", day=6)),
]
INVALID_VALUES = {
    "game_id": [None, "", "Reels", "reels "],
    "wl_id": [None, "", "closed", "nowhere"],
    "wl_user_id": [None, "", " ", "\U0001f3b2", "￮"],
    "country": [None, "", "de", "DEU", "DE\n", "ÄÖ"],
    "currency": [None, "", "OLD", "eur"],
    "bet_size": [None, 0, -3],
    "converted_bet": [None, 0, -7],
    "converted_win": [None, -2],
    "status": [None, "OPEN", "completed"],
    "free_spins": ["", "0", "promo"],
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    slot_rows = _generate_feed(rng, "slot")
    live_rows = _generate_feed(rng, "live")
    slot_rows += [bet(at("11:50"), game_id="ageing", mongo_id="")] * (
        len(slot_rows) // 2
    )
    return write_tables(
        folder,
        slot_actions=rng.sample(slot_rows, len(slot_rows)),
        live_bets=live_rows,
        slot_ggr=_generate_slot_ggr(rng),
        daily_bets=_generate_ledger(rng),
        **_build_reference_tables(),
        **_generate_evaluation_log(rng),
        known_incidents=_generate_tickets(rng),
    )


def _random_timestamp(rng: Random, start: datetime, end: datetime) -> datetime:
    timestamp = start + rng.random() * (end - start)
    return (
        timestamp.replace(second=0, microsecond=0) if rng.random() < 0.2 else timestamp
    )


def _generate_feed(rng: Random, feed: str) -> list[Row]:
    rows: list[Row] = []
    for game_id, (bets_per_hour, launch_day) in BET_RATES[feed].items():
        launched_at = at("00:00", launch_day)
        for _ in range(bets_per_hour * ((END - launched_at) // timedelta(hours=1))):
            created_at = _random_timestamp(rng, launched_at, END)
            if not any(
                game_id in game_ids and start <= created_at < end
                for game_ids, start, end in OUTAGES
            ):
                rows += _generate_bet_versions(
                    rng, f"{len(rows):024x}", game_id, created_at
                )
    return rows


def _generate_bet_versions(
    rng: Random, mongo_id: str, game_id: str, created_at: datetime
) -> list[Row]:
    is_high_rtp = game_id == "wheel" and at("04:00") <= created_at < at("13:00")
    original = bet(
        created_at,
        mongo_id=mongo_id,
        game_id=game_id,
        wl_id=rng.choices(["casino", "other", "reformed", "sandbox"], [10, 6, 3, 1])[0],
        wl_user_id=f"user{rng.randrange(30)}",
        currency=rng.choices(["EUR", "FUN"], [30, 1])[0],
        converted_bet=20,
        converted_win=rng.choice([0, 0, 20, 90 if is_high_rtp else 55]),
        row_version=rng.choice([1, 1, 5, 2**40]),
    )
    versions = [original]
    while rng.random() < 0.2:
        shifted_ts = created_at + timedelta(minutes=rng.randint(-50, 50))
        changes = rng.choice(
            [
                {"status": "FINALIZED"},
                {"status": "CANCELLED"},
                {"created_at": shifted_ts},
            ]
        )
        versions.append(updated(versions[-1], **changes))
    rows = []
    for version in versions:
        delay_s = rng.choices(
            [60, 120, 180, 181, 1020, 5_000, 200_000, -400], [30, 6, 4, 2, 2, 1, 1, 1]
        )[0]
        invalid_fields = {
            name: rng.choice(values)
            for name, values in INVALID_VALUES.items()
            if rng.random() < 0.012
        }
        row = {
            **version,
            **invalid_fields,
            "synced_at": version["created_at"] + timedelta(seconds=delay_s),
        }
        rows += [row] * rng.choices([1, 2], [20, 1])[0]
    return rows


def _generate_slot_ggr(rng: Random) -> list[Row]:
    rows = []
    for game_id, count, launch_day in (
        ("reels", 4_000, 6),
        ("twin", 500, 3),
        ("fresh", 40, 8),
        (None, 30, 6),
        ("", 9, 6),
    ):
        for _ in range(count):
            played_at = _random_timestamp(rng, at("00:00", launch_day), END)
            is_high_rtp = at("02:00") <= played_at < at("12:30")
            row = {
                "bucket_start": played_at,
                "game_id": game_id,
                "wl_id": rng.choice(["casino", "other", "sandbox", None]),
                "wl_user_id": rng.choice(
                    [None, *INVALID_VALUES["wl_user_id"], *map(str, range(90))]
                ),
                "bet_eur": rng.choices([200, 133.3333, 0, None, -50], [40, 9, 1, 1, 1])[
                    0
                ],
                "win_eur": rng.choices(
                    [0, None, 700 if is_high_rtp else 400, 90_000], [300, 9, 220, 1]
                )[0],
                "actions": rng.choices([120, 1, None], [40, 2, 1])[0],
            }
            rows += [row] * rng.choices([1, 2], [20, 1])[0]
    return rows


def _generate_ledger(rng: Random) -> list[Row]:
    rows = [
        ledger_row("fresh", on(-9), is_test=True),
        ledger_row("unborn", on(10)),
        ledger_row("retired", on(-80)),
    ]
    rows += [
        ledger_row("fresh", on(-3), 40),
        ledger_row("fresh", on(-3), -40),
        ledger_row(None, on(8)),
    ]
    for feed, games in BET_RATES.items():
        for game_id in games:
            for day in range({"fresh": 6, "ageing": 1}.get(game_id, -20), 10):
                amounts = {
                    "bet_eur": rng.choice([None, 900, 1234.5678]),
                    "win_eur": rng.choice([None, 870]),
                }
                flags = {
                    "is_test": rng.choice([None, False]),
                    "is_promo": rng.choice([None, False, True]),
                }
                rows += [
                    ledger_row(game_id, on(day), feed=feed, **amounts, **flags)
                ] * rng.randint(1, 2)
                rows.append(
                    ledger_row(game_id, on(day), rng.choice([None, -5, 0]), feed=feed)
                )
    return [
        row for row in rows if (row["game_id"], row["settle_day"]) != ("twin", on(5))
    ]


def _build_reference_tables() -> dict[str, list[Row]]:
    closed_casino = reference_row(wl_id="closed", is_test=True)
    promoted_casino = reference_row(wl_id="reformed", is_test=True)
    deleted_currency = reference_row(symbol="OLD", is_fun=True)
    deleted_game = reference_row(game_id="dropped")
    restored_game = reference_row(game_id="dice")
    rtp_targets = {"reels": 97.25, "wheel": math.nan, "twin": math.inf, "cards": 86.0}
    game_ids = [
        "",
        "reels",
        "wheel",
        "twin",
        "cards",
        "fresh",
        "ageing",
        "studio_a",
        "retired",
        "unborn",
        "planned",
    ]

    def mode_row(
        mode_id: int,
        game_id: str | None,
        start: datetime | None,
        end: datetime | None,
        name="MAINTENANCE",
    ) -> Row:
        return reference_row(
            mode_id=mode_id,
            game_id=game_id,
            game_mode=name,
            started_at=start,
            finished_at=end,
        )

    return {
        "casinos": [
            *[
                reference_row(wl_id="casino"),
                reference_row(wl_id="sandbox", is_test=True),
            ]
            * 2,
            *(
                reference_row(wl_id="other", is_test=False),
                updated(closed_casino, is_deleted=True),
                closed_casino,
            ),
            *(promoted_casino, updated(promoted_casino, is_test=None)),
        ],
        "currencies": [
            *(
                reference_row(symbol="EUR"),
                reference_row(symbol="FUN", is_fun=True),
                reference_row(symbol="", is_fun=True),
            ),
            *(deleted_currency, updated(deleted_currency, is_deleted=True)),
        ],
        "games": [
            *(
                reference_row(
                    game_id=game_id,
                    added_at=at("23:30", -30),
                    target_rtp_pct=rtp_targets.get(game_id),
                )
                for game_id in game_ids
            ),
            *(
                deleted_game,
                updated(deleted_game, is_deleted=True),
                {**restored_game, "is_deleted": True},
                updated(restored_game),
            ),
        ],
        "game_names": [
            {"game_id": game_id, "game_name": name}
            for game_id, name in {
                "reels": " Reels ",
                "twin": None,
                "dice": "",
                "ALL_GAMES": "Not the total",
            }.items()
        ],
        "game_modes": [
            *[
                mode_row(1, "dice", at("12:04"), None),
                mode_row(2, "dice", at("01:00"), at("11:30")),
            ]
            * 2,
            *(
                mode_row(3, "twin", at("12:05"), None),
                mode_row(4, "twin", at("09:00"), at("11:05")),
            ),
            *(
                mode_row(5, "twin", at("11:40"), at("11:20")),
                mode_row(6, "twin", None, None),
                mode_row(7, None, START, None),
            ),
            *(
                mode_row(8, "fresh", START, None),
                updated(mode_row(8, "fresh", START, None), is_deleted=True),
            ),
            mode_row(9, "cards", START, None, "TOURNAMENT"),
        ],
    }


def _generate_tickets(rng: Random) -> list[Row]:
    rows = [
        ticket(0, datetime(1999, 1, 1), None, game_id="reels"),
        ticket(1, datetime(2999, 1, 1), None),
    ]
    for incident_id in range(2, 120):
        started_at = _random_timestamp(rng, at("00:00", day=8), END)
        finished_at = rng.choice(
            [
                None,
                *(
                    started_at + timedelta(minutes=duration)
                    for duration in (-5, 0, 1, 90, 900)
                ),
            ]
        )
        kind = rng.choice(
            ["OUTAGE", "OUTAGE", "OVERPAYMENT", "BAD_DATA", "outage", None]
        )
        original = ticket(
            incident_id,
            started_at,
            finished_at,
            kind=kind,
            game_id=rng.choice([None, "", "reels", "wheel"]),
        )
        changes = rng.choice(
            [{"is_deleted": True}, {"finished_at": None}, {"started_at": START}]
        )
        rows += [
            original,
            *rng.choices(
                [original, updated(original, **changes)], k=rng.choice([0, 0, 2])
            ),
        ]
    return rows


def _generate_evaluation_log(rng: Random) -> dict[str, list[Row]]:
    templates = [
        None,
        "",
        "{game_name} is at {value_si}%",
        "100% {value_4f} {unknown} {{field}}\n%s {game_id",
        "$1 \\",
    ]
    values = [
        0.0,
        0.00005,
        0.8,
        1.0005,
        12.5,
        999.96,
        12345.6,
        2.5e9,
        -0.5,
        -1234.5,
        None,
        math.nan,
        math.inf,
    ]
    label_sets = [
        {"game_id": "reels", "game_name": "{game_id} at 5%"},
        {"game_id": "reels", "game_name": ""},
        {"game_id": "wheel", "window_label": "4h"},
        {"game_id": "", "lifecycle": "\U0001f3b2"},
        {"game_id": None, "field": "country", "feed_type": "live"},
        {"game_id": None},
    ]
    rules = [
        rule(
            rule_id,
            title=rng.choice([None, "", "Odd results"]),
            interval_s=rng.choice([0, 300, 600]),
            pending_s=rng.choice([0, 420, 900, 3600]),
            threshold=rng.choice([-1.0, 0.0, 0.8]),
            receiver=rng.choice(["desk", "", "night desk"]),
            team=rng.choice([None, "", "bi"]),
            severity=rng.choice([None, "high"]),
            summary_template=templates[rule_id % 5],
            description_template=templates[rule_id // 2 % 5],
            rule_url=rng.choice(
                [None, "", "ftp://alerts.example", "http://alerts.example/rule"]
            ),
            dashboard_url=rng.choice([None, "", "board"]),
        )
        for rule_id in range(12)
    ]
    ticks, samples = [], []
    for rule_id in range(1, 13):
        eval_ts, active_series = at("20:00", day=7), set()
        while eval_ts < at("03:00"):
            eval_ts += timedelta(
                seconds=rng.choices([600, 599.5, 1800, 90_000], [150, 30, 15, 1])[0]
            )
            ticks += [tick(eval_ts, rule_id, failed=rng.random() < 0.03)] * rng.choices(
                [1, 2, 0], [30, 3, 1]
            )[0]
            active_series ^= {
                series_index
                for series_index in range(len(label_sets))
                if rng.random() < 0.07
            }
            returned_series = [
                series_index
                for series_index in sorted(active_series)
                for _ in range(rng.randint(1, 3))
            ]
            for sample_no, series_index in enumerate(returned_series):
                value = rng.choice(values) if rng.random() < 0.3 else 7.25
                row = sample(
                    eval_ts,
                    value,
                    rule_id,
                    sample_no=sample_no,
                    **label_sets[series_index],
                )
                samples += [row] * rng.choices([1, 2], [20, 1])[0]
    return {
        "alert_rules": rules,
        "rule_ticks": ticks,
        "rule_samples": rng.sample(samples, len(samples)),
    }
