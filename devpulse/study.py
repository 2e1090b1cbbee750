"""Date parameters of the standard study, passed to jobs and reports by the predefined queries.

The study asks whether public coding activity changed when people began to stay at home in March
2020, and which languages grew.
"""

from datetime import UTC, date, datetime

FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2020, 6, 13)

# The first day of the "after" period.
SPLIT_DATE = date(2020, 3, 11)

# The reference date for evaluating retention and catch-up.
AS_OF = date(2020, 6, 14)

# Run times of the scheduled model builds. Each build reads only the rows loaded before it ran.
FIRST_BUILD_AT = datetime(2020, 1, 2, tzinfo=UTC)
INCREMENTAL_BUILD_AT = datetime(2020, 4, 1, tzinfo=UTC)

# Forecasts start four weeks before the split date, so they can be validated on baseline days.
FORECAST_FIRST_DAY = date(2020, 2, 12)
FORECAST_LAST_DAY = date(2020, 6, 6)

# The survival model trains on outcomes that were known before the scored repositories were created.
SURVIVAL_TRAINING_CUTOFF = date(2019, 9, 1)
SURVIVAL_FIRST_DAY = date(2019, 12, 1)
SURVIVAL_LAST_DAY = date(2020, 2, 29)

# The Mondays of the first and last weeks in the year-over-year comparison.
COMPARISON_FIRST_WEEK = date(2020, 1, 6)
COMPARISON_LAST_WEEK = date(2020, 6, 1)

# The date range omitted from the initial load and backfilled after the models were built.
BACKFILL_FIRST_DAY = date(2019, 10, 1)
BACKFILL_LAST_DAY = date(2019, 12, 31)

# The first file date that is loaded with the fields `via`, `public` and `repo.url`.
EXPANDED_COVERAGE_FIRST_DAY = date(2020, 6, 11)
