"""Defaults for the business dates that jobs take as arguments.

Results never depend on the system clock, so the same inputs and dates always produce the same rows.
"""

from datetime import date, datetime

# End timestamp used to measure open-ended intervals.
NOW = datetime(2024, 4, 8)

# As-of date for point-in-time dimension reconstruction.
AS_OF_DAY = date(2024, 2, 28)

# Customers deleted before this timestamp and never restored are erased.
ERASURE_CUTOFF = datetime(2024, 3, 25)

# A rollback reverts the extracts taken after this timestamp.
ROLLBACK_TARGET = datetime(2024, 3, 20)

# Models are trained on orders placed before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2024, 3, 1)

# The last extract before this timestamp is treated as late-arriving.
MISSED_BEFORE = datetime(2024, 3, 20)

# The star mart's initial load uses the extracts before this timestamp.
FIRST_SYNC_BEFORE = datetime(2024, 3, 20)

# The customer satellite tracks an additional attribute from this timestamp onward.
ATTRIBUTE_ADDED_AT = datetime(2024, 3, 1)
