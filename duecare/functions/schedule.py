"""Visit schedule rules that derive reminder due dates from gestational age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecare.codes import PREGNANCY_WEEKS
from duecare.functions.dates import days_between, parse_date

# The programme's bands, which differ from the clinical trimesters:
# (trimester, exclusive end week, weeks between visits).
TRIMESTER_BANDS = ((1, 28, 4), (2, 36, 2), (3, PREGNANCY_WEEKS, 1))
LONGEST_CADENCE_DAYS = 7 * max(weeks for _, _, weeks in TRIMESTER_BANDS)


def get_trimester(age_weeks: Column) -> Column:
    """Map gestational age to its band. Returns 0 for age 0, and -1 if null or past the last band."""
    band = F.when(age_weeks == 0, 0)
    for trimester, end_week, _ in TRIMESTER_BANDS:
        band = band.when(age_weeks < end_week, trimester)
    return band.otherwise(-1).cast("long")


def cadence_weeks(trimester: Column) -> Column:
    """Return the number of weeks between visits for a trimester, or null outside the bands."""
    cases = (F.when(trimester == band, weeks) for band, _, weeks in TRIMESTER_BANDS)
    return F.coalesce(*cases).cast("long")


def days_to_visit(last_mens_date: Column, today: Column, lead_days: Column) -> Column:
    """Return days from the last menstrual period (LMP) to the upcoming visit; -1 without an LMP."""
    return F.coalesce(
        days_between(today, parse_date(last_mens_date)) + lead_days, F.lit(-1)
    )


def due_rule(
    day_diff: Column, trimester: Column, today: Column, lead_days: Column
) -> Column:
    """Return the rule that triggers a reminder today, or null if none is due.

    ``cadence``: the visit falls an exact multiple of the cadence after the last menstrual period.
    ``weekday``: that date is missing, so each trimester falls back to a fixed weekday.
    """
    on_cadence = day_diff % (7 * cadence_weeks(trimester)) == 0
    on_weekday = F.dayofweek(today) == trimester + lead_days - 1
    return F.when((day_diff > 0) & on_cadence, "cadence").when(
        (day_diff < 0) & on_weekday, "weekday"
    )
