"""Default reporting dates for the named queries."""

from datetime import date

# The existing warehouse runs through 2018, and growth is reported from its second full year.
WAREHOUSE_CLOSE = date(2019, 1, 1)
GROWTH_START_YEAR = 2016
# The Monday of the warehouse's last week, which contains only that day.
PARTIAL_WEEK_START = date(2018, 12, 31)
# Models are evaluated on the last quarter or half-year and trained only on earlier data.
LAST_QUARTER_START = date(2018, 10, 1)
LAST_HALF_START = date(2018, 7, 1)
# From this date on, loading a daily export is all-or-nothing.
STRICT_LOADS_START = date(2020, 7, 1)
# The extracts run through 2021.
EXTRACT_CLOSE = date(2022, 1, 1)
