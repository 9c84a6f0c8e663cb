"""Clinical codes and programme constants."""

LOINC = "http://loinc.org"

# LOINC codes: last menstrual period, and the two codes for a recorded gestational age.
LMP_CODE = "8665-2"
RECORDED_AGE_CODES = ("11885-1", "11888-5")
DATING_CODES = (LMP_CODE, *RECORDED_AGE_CODES)

# Source server codes for routine measurements.
FUNDAL_HEIGHT_CODE = "X4000-0"
WEIGHT_CODE = "X3000-0"
HAEMOGLOBIN_CODE = "X5000-0"

# Condition codes that exclude a patient from reminders, regardless of code system.
EXCLUDING_CODES = ("234234234", "86569001")

# An LMP date or a condition is attributed to the current pregnancy for 41 weeks.
PREGNANCY_WEEKS = 41
PREGNANCY_DAYS = 7 * PREGNANCY_WEEKS

# Placeholders that clinics enter for a missing identifier or phone number.
PLACEHOLDER_VALUES = ("", "0", "-", "none", "0000000000", "0800000000000")

# String representation of null in legacy ledger rows and the text preview.
MISSING_TEXT = "None"
