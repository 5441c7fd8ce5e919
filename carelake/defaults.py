"""Default parameters for the predefined queries. The underlying jobs accept their own values as arguments."""

from datetime import date, datetime

# Start of reporting to the national marts.
GO_LIVE_DATE = datetime(2025, 2, 18)

# Snapshot time of the data; later timestamps are treated as data entry errors.
AS_OF_DATE = datetime(2025, 10, 1)

# Date that the monitoring reports cover.
REPORT_DATE = date(2025, 9, 16)

# The facility with a dedicated mart, and that mart's start date.
PILOT_FACILITY = "HF010101"
PILOT_START = datetime(2025, 1, 1)

SEED = 42
