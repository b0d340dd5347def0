"""Default timestamps for the plans, in epoch seconds, chosen to match the spring 2025 season."""

from bidroster.functions.times import instant

# Time range of the bid history, and the delivery time of the next bid file.
FIRST_DAY = instant("2025-03-03 00:00")
FIRST_DELIVERY = instant("2025-03-03 12:00")
LAST_DELIVERY = instant("2025-04-28 00:00")
NEWEST_FILE_DELIVERED = instant("2025-05-05 00:00")

# Next scheduled ranking run.
NEXT_RUN = instant("2025-05-05 12:00")

# Replay cutoffs: when a new advice job first starts, and when a running job is stopped or receives new snapshots.
FIRST_START = instant("2025-03-10 00:00")
CHANGEOVER = instant("2025-04-01 00:00")

# Train/test split: models and backtests train on data before this timestamp and are evaluated on the rest.
HOLD_OUT_FROM = instant("2025-04-14 00:00")
