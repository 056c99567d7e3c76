"""Default dates and symbols for the built-in queries. The library never reads the system clock."""

from datetime import date, datetime

AS_OF = date(2025, 6, 30)
RUN_STAMP = datetime(2025, 7, 4, 6)

POLICY_RATE = "POLRATE1D"
MARKET_INDEX = "^BROADMKT"

# Sample user input for a comma-separated source list. Case, surrounding whitespace and unknown names are ignored.
RAW_SOURCES_INPUT = " Yahoo,FRED , nosuch"
