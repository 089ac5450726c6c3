"""Business constants shared by several jobs."""

from datetime import datetime

# Amounts in BRL. Values above the cap are data entry errors at the source; values below the
# floor are placeholders that would distort statistics.
AMOUNT_CAP = 10_000_000_000
AMOUNT_FLOOR = 1

# Default signing year range for reports, and the last year of the initial date dimension.
FIRST_YEAR = 2021
LAST_YEAR = 2026
LAST_CALENDAR_YEAR = 2030

# Lookback window for late-arriving data: a month's contracts can be published this much later.
LOOK_BACK_MONTHS = 6

# A contract published more than this many days after signing is late.
PUBLICATION_DEADLINE_DAYS = 20

# This many contracts between one agency and one supplier in a month suggest contract splitting.
SPLITTING_THRESHOLD = 5

# Reference timestamp for the predefined queries, fixed for reproducible results. Jobs take the
# timestamp as an argument, and the CLI defaults to the current time.
AS_OF = datetime(2026, 3, 21)
