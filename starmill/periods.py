"""The default reporting period for jobs, fixed so that reruns are reproducible."""

from datetime import date, datetime

REPORTING_DATE = date(2025, 1, 1)
REPORTING_TIME = datetime(2025, 1, 1)

# Models are backtested on the six months starting on this date.
BACKTEST_CUTOFF = date(2024, 7, 1)

# Order dates outside this range are treated as data entry errors.
MIN_PLAUSIBLE_DATE = date(1990, 1, 1)
MAX_PLAUSIBLE_DATE = date(2050, 1, 1)
