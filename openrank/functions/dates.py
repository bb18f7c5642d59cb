"""Strict date and time parsing with nulls instead of errors.

All parsing is done with built-in expressions so it stays inside whole-stage
code generation, and none of it depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# An event time: yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 9 digits,
# and an optional zone suffix (Z or +HH:MM / -HH:MM) that is ignored.
EVENT_TIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:\.[0-9]{1,9})?(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def iso_date(text: Column) -> Column:
    """Read yyyy-MM-dd text as a date; any other layout or an impossible date gives null."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


# The fraction digits of a text already known to match EVENT_TIME_TEXT.
FRACTION_TEXT = r"^.{19}\.([0-9]{1,9})"


def event_time(text: Column) -> Column:
    """Local date-time written in an event timestamp, or null when the text is unusable.

    The zone suffix is dropped rather than applied, so the date part never
    shifts, and fraction digits beyond microseconds are cut, not rounded.
    One full pattern match decides the layout; the value is then assembled
    from fixed positions and cast, which also rejects impossible calendar
    dates such as April 31.
    """
    fraction = F.rpad(F.substring(F.regexp_extract(text, FRACTION_TEXT, 1), 1, 6), 6, "0")
    local = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("."), fraction)
    return F.when(text.rlike(EVENT_TIME_TEXT), local.try_cast("timestamp_ntz"))


_DAY = r"(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"


def file_date_pattern(feed: str) -> str:
    """Pattern of a landing file's name; its group is the run date.

    The name holds the feed word, somewhere after it a run of digits that begins
    with a date as yyyyMMdd, and ends in ``.json``. Digits that begin with no
    date, such as a version or part number, may stand before. The first date counts.
    """
    return feed + rf"(?:[^0-9]|(?!{_DAY})[0-9]+(?![0-9]))*({_DAY}).*\.json$"


def run_date_from_file_name(name: Column, feed: str) -> Column:
    """Run date of a landing file, or null when its name has none."""
    digits = F.regexp_extract(name, file_date_pattern(feed), 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
