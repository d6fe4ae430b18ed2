"""Tests for loading and validating settings."""

from __future__ import annotations

import pytest

from pitboss.functions.clock import HOUR, MINUTE
from pitboss.settings import (
    InactivityRule,
    Minimums,
    QualityRule,
    RtpRule,
    RtpWindow,
    Settings,
    VolumeRule,
    load_settings,
)


def load_settings_from_text(tmp_path, text: str) -> Settings:
    path = tmp_path / "settings.toml"
    path.write_text(text)
    return load_settings(path)


def test_settings_file_overrides_only_specified_keys(tmp_path):
    text = """
        [volume]
        gap = "2h"
        excluded_games = ["night_show"]
        [[rtp.windows]]
        hours = 6
        offset_pp = 18.5
        slot = { bet_eur = 1, players = 2, actions = 3 }
        live = { bet_eur = 4, players = 5, actions = 6 }
    """
    assert load_settings_from_text(tmp_path, text) == Settings(
        volume=VolumeRule(gap=2 * HOUR, excluded_games=("night_show",)),
        rtp=RtpRule(
            windows=(RtpWindow(6, 18.5, Minimums(1, 2, 3), Minimums(4, 5, 6)),)
        ),
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[volume]\ntreshold = 3", "no setting treshold"),
        ("[volume]\ngap = 60", "not a duration"),
        ("[volume]\nexcluded_games = 'studio'", "must be a list"),
        ("[volume]\ngame_threshold_pct = 'low'", "must be a float"),
        ("[routing]\nrule_url = true", "must be a str"),
    ],
)
def test_invalid_settings_file_is_rejected(tmp_path, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_settings_from_text(tmp_path, text)


@pytest.mark.parametrize(
    ("rule", "values"),
    [
        (VolumeRule, {"gap": 20 * MINUTE}),
        (VolumeRule, {"every": 4 * MINUTE}),
        (VolumeRule, {"bucket": 0 * MINUTE}),
        (RtpRule, {"windows": ()}),
        (RtpRule, {"windows": RtpRule().windows * 2}),
        (InactivityRule, {"window": 25 * HOUR}),
        (InactivityRule, {"busy_bets": 0}),
        (QualityRule, {"checks": ()}),
    ],
)
def test_invalid_rule_parameters_are_rejected(rule, values):
    with pytest.raises(ValueError):
        rule(**values)
