"""Default parameters for the predefined queries."""

from datetime import date

from shelfcast.period import HISTORY_START, Period

# The closed months in the history tables. Models are trained on the following day.
PERIOD = Period(HISTORY_START, date(2022, 1, 31))
TRAINING_DATE = date(2022, 2, 1)

# The date of the last fetch, and the complete days covered by the fetches.
FETCH_DATE = date(2022, 2, 15)
FETCHED_PERIOD = Period(HISTORY_START, date(2022, 2, 14))

# Subjects shown on the dashboards. The first one determines which days appear in the subject matrix.
DASHBOARD_SUBJECTS = (
    "lanterns",
    "kettles",
    "aprons",
    "rugs",
    "vases",
    "slippers",
    "planters",
    "candles",
    "scarves",
    "puzzles",
)
FEATURED_SUBJECT = "kettles"
