"""Column expressions that clean raw victim and boundary records.

Every function maps Columns to a Column, so callers keep whole-stage code generation and
Catalyst can push filters through them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The published race categories, and the label for everything else.
RACE_CODES = ["H", "W", "B", "A"]
RACE_OTHER = "Other/Unknown"

# Published age groups: upper bounds (inclusive) and labels, then the label for a missing age.
AGE_BANDS = [(17, "Younger than 18"), (30, "18 to 30"), (45, "31 to 45")]
AGE_OLDEST = "Older than 45"
AGE_UNKNOWN = "Unknown"
AGE_GROUPS = [label for _, label in AGE_BANDS] + [AGE_OLDEST, AGE_UNKNOWN]

# Boundary layers whose labels are numbers, and those whose labels are names.
NUMERIC_LAYERS = ["zip_code", "police_district", "council_district", "house_district", "senate_district"]
TEXT_LAYERS = ["neighborhood", "school_name"]
AREA_LAYERS = ["zip_code", "council_district", "police_district", "neighborhood", "school_name",
               "house_district", "senate_district"]

NULL_TIME = "<Null>"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_number_text(col) -> Column:
    """Number-like text as whole-number digits, truncating toward zero; else null.

    Reads through a wide decimal, so keys of up to 15 digits stay exact with no exponent.
    Surrounding spaces are ignored; empty or non-numeric text gives null.
    """
    d = F.trim(_c(col)).try_cast("decimal(38,9)")
    return (d - d % F.lit(1)).cast("decimal(38,0)").cast("string")


def canonical_key(col) -> Column:
    """An incident key as plain digits: '202401000001.0' gives '202401000001', '007' gives '7'."""
    return whole_number_text(col)


def event_time(date_text, time_text) -> Column:
    """First 10 characters of the date, a space, then the time ('<Null>' or null is midnight).

    Parsed field by field into a timestamp without zone, so no session zone or daylight-saving
    rule can move it. Text that does not parse gives null.
    """
    t = F.coalesce(F.nullif(_c(time_text), F.lit(NULL_TIME)), F.lit("00:00:00"))
    s = F.concat(F.substring(_c(date_text), 1, 10), F.lit(" "), t)
    pattern = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"

    def part(i: int) -> Column:
        return F.regexp_extract(s, pattern, i).try_cast("int")

    ok = s.rlike(pattern)
    return F.when(ok, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)))


def published_date_text(ts) -> Column:
    """A timestamp written as yyyy/MM/dd HH:mm:ss, from its fields (zone independent). Null stays null."""
    ts = _c(ts)
    return F.when(ts.isNotNull(), F.format_string(
        "%04d/%02d/%02d %02d:%02d:%02d",
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts).cast("int"),
    ))


def race_category(race, latino) -> Column:
    """'H' when latino = 1; else the race when exactly H, W, B or A; else Other/Unknown."""
    race = _c(race)
    return (
        F.when(_c(latino) == 1, F.lit("H"))
        .when(race.isin(*RACE_CODES), race)
        .otherwise(F.lit(RACE_OTHER))
    )


def age_number(col) -> Column:
    """Age text as a double; anything but a decimal number gives null.

    A cast alone would also read type suffixes and hexadecimal notation, like '12d' or '0x1p3'.
    """
    text = F.trim(_c(col))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def age_group(age) -> Column:
    """The published age group of a numeric age (17.5 is '18 to 30'); null is Unknown."""
    age = _c(age)
    expr = F.when(age.isNull(), F.lit(AGE_UNKNOWN))
    for upper, label in AGE_BANDS:
        expr = expr.when(age <= upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_OLDEST))


def fatal_flag(col) -> Column:
    """True exactly when the code equals 1; never null."""
    return F.coalesce(_c(col) == 1, F.lit(False))


def normalised_label(layer, label) -> Column:
    """Numeric-layer labels as whole digits ('192.0' gives '192'); name labels unchanged."""
    return F.when(_c(layer).isin(*NUMERIC_LAYERS), whole_number_text(label)).otherwise(_c(label))


def hundred_block(col) -> Column:
    """floor(address / 100) * 100 in exact integer arithmetic (-50 gives -100)."""
    c = _c(col).cast("long")
    return c - F.pmod(c, F.lit(100))
