"""Default job parameters, matching the site and last day of the sample dataset.

The CLI passes the current time instead of these timestamps.
"""

from datetime import UTC, datetime

from pitboss.settings import InactivityRule, Settings, VolumeRule

# The rule evaluation time and the end time for historical replays.
AS_OF = datetime(2024, 2, 9, 12, 7, tzinfo=UTC)
UNTIL = datetime(2024, 2, 9, 16, 0, tzinfo=UTC)

# Approximate number of micro-batches a stream uses to ingest a file backlog. Does not affect results.
BATCHES = 3

# Presenter studios take scheduled breaks, so their inactivity should not trigger alerts.
STUDIOS = ("studio_a", "studio_b")

SETTINGS = Settings(
    volume=VolumeRule(excluded_games=STUDIOS),
    inactivity=InactivityRule(excluded_games=STUDIOS),
)
