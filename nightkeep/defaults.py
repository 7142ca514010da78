"""Default job parameters for an example nightly run on 2024-01-16.

Jobs never read the system clock, so reruns are deterministic. Override these with the values for
the actual run date.
"""

from datetime import date, datetime

AS_OF = date(2024, 1, 16)
RUN_TS = datetime(2024, 1, 16, 2, 30)
ZONE = "Asia/Seoul"
PREVIOUS_RECOUNT = datetime(2024, 1, 15, 3, 0)
ARCHIVE_CUTOFF = datetime(2023, 12, 17)
RECENT_GOODS_FROM = date(2023, 12, 24)
LAPSE_FORECAST_DAY = date(2024, 1, 15)
RECENT_LIKES_FROM = date(2024, 1, 9)
