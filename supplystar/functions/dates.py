"""Parsing the extract's time text and deriving calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The extract writes times as month/day/year hour:minute without leading zeros;
# a few rows use ISO form with seconds. Anything else (empty text, "TBD",
# month 13, padded text) is not a time.
US_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def parse_event_time(text: Column | str) -> Column:
    """Zoneless timestamp from the extract's time text; NULL when it does not parse.

    The text is matched against the two layouts, cut into its numeric fields and
    rebuilt with ``try_make_timestamp_ntz``, so the result never depends on the session
    time zone (no daylight-saving shifts) and an impossible date gives NULL instead of an
    error. Fields are cut at fixed places or plain separators, which takes no further regular expression.
    """
    c = F.col(text) if isinstance(text, str) else text
    year_and_time = F.substring_index(c, "/", -1)
    us = [
        F.substring(year_and_time, 1, 4), F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1),
        F.substring_index(F.substring_index(c, " ", -1), ":", 1), F.substring(c, -2, 2), F.lit(0)]
    iso = [F.substring(c, start, size) for start, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]

    def built(parts: list[Column]) -> Column:
        return F.try_make_timestamp_ntz(*[part.cast("int") for part in parts])

    return F.when(c.rlike(US_TIME), built(us)).when(c.rlike(ISO_TIME), built(iso))


def day_start(ts: Column | str) -> Column:
    """The timestamp moved to midnight of its day, still zoneless."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c).cast("timestamp_ntz")


def date_key(day: Column | str) -> Column:
    """The day as the integer yyyyMMdd; NULL stays NULL."""
    c = F.col(day) if isinstance(day, str) else day
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
