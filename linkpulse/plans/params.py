"""Default job parameters.

The recorded runs this library is usually pointed at replay a one-hour
simulation starting 31 March 2026 23:30 UTC, and the standard report window
is the half hour around midnight, which crosses a month boundary.
"""

# Inclusive report window, day-first text in UTC.
RANGE_START = "31/03/2026 23:45:00"
RANGE_END = "01/04/2026 00:15:00"

# Instant the replay's offset 0 maps to.
REPLAY_START = "2026-03-31 23:30:00"

# Instant of the standard snapshot.
SNAPSHOT_AT = "2026-04-01 00:00:00"

# Gap in seconds that separates two simulation runs in the stores.
RUN_GAP_SECONDS = 300
