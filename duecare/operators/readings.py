"""Extract readings (coded values) from an observation's components and top-level value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.codes import DATING_CODES, LMP_CODE, LOINC
from duecare.functions.dates import parse_date
from duecare.functions.json_text import (
    NUMBER_PATTERN,
    PLAIN_STRING_PATTERN,
    substring_between,
    extract_last_string,
    may_contain_any,
    get_node,
    parse_root_node,
    get_scalar,
)
from duecare.functions.numbers import is_decimal, is_whole, parse_amount
from duecare.operators.relational import with_columns_computed_once, deduplicate_by_keys

# Rows with equal values in these columns are duplicates of the same observation version.
VERSION_KEY = ("observation_id", "last_updated")
TOP_LEVEL_POSITION = 0

_VALUE_COLUMNS = ("components", "value_x", "code", "code_system")

# Standard JSON layouts that servers use for nearly all values and components.
_QUANTITY_PATTERN = rf'\{{"value":{NUMBER_PATTERN},"unit":{PLAIN_STRING_PATTERN}\}}'
_STANDARD_VALUE_PATTERN = rf"^(?:{_QUANTITY_PATTERN}|{PLAIN_STRING_PATTERN})\z"
_STANDARD_COMPONENT_PATTERN = (
    rf'^\{{"code":\{{"coding":\[\{{"system":{PLAIN_STRING_PATTERN},"code":{PLAIN_STRING_PATTERN}\}}\]\}},'
    rf'"value(?:Quantity":{_QUANTITY_PATTERN}|DateTime":{PLAIN_STRING_PATTERN}|Integer":{NUMBER_PATTERN})\}}\z'
)


def visit_date() -> Column:
    """Return an observation's visit date, or null if it is unparseable."""
    return parse_date(F.col("last_visit_date"))


def is_top_level() -> Column:
    """Return whether a reading is the observation's top-level value rather than a component."""
    return F.col("position") == TOP_LEVEL_POSITION


def origin() -> Column:
    """Return a reading's origin: ``value`` or ``component``."""
    return F.when(is_top_level(), "value").otherwise("component")


def has_loinc_code(codes: Sequence[str]) -> Column:
    """Return whether a reading has one of the given LOINC codes."""
    return (F.col("code_system") == LOINC) & F.col("code").isin(*codes)


def extract_raw_readings(
    observations: DataFrame, loinc_codes: Sequence[str] | None = None
) -> DataFrame:
    """Explode observations into one row per reading.

    Rows have ``position``, ``code_system``, ``code``, ``date_text`` and ``number_text``. The
    top-level value has position 0 and components start at 1, so one scan covers both layouts.
    Components use their first coding. If ``loinc_codes`` is given, only matching readings are
    returned and JSON parsing is skipped for the rest. Other input columns are preserved.
    """
    top_level = is_top_level()
    json_text = F.col("json")
    if loinc_codes is None:
        prefilter = ~top_level | F.col("code").isNotNull()
    else:
        prefilter = F.when(top_level, has_loinc_code(loinc_codes)).otherwise(
            may_contain_any(json_text, loinc_codes)
        )
    readings = _parse_value_slots(_explode_value_slots(observations).filter(prefilter))
    return (
        readings
        if loinc_codes is None
        else readings.filter(has_loinc_code(loinc_codes))
    )


def extract_typed_readings(
    observations: DataFrame, loinc_codes: Sequence[str] | None = None
) -> DataFrame:
    """Extract readings with ``visit_date``, ``date_value`` and ``amount``, keeping duplicates."""
    return extract_raw_readings(observations, loinc_codes).withColumns(
        {
            "visit_date": visit_date(),
            "date_value": parse_date(F.col("date_text")),
            "amount": parse_amount(F.col("number_text")),
        }
    )


def extract_distinct_readings(observations: DataFrame) -> DataFrame:
    """Deduplicate observations and extract the typed readings of every version."""
    id_columns = (*VERSION_KEY, "source", "patient_id", "identifier")
    projected = observations.select(*id_columns, "last_visit_date", *_VALUE_COLUMNS)
    return extract_typed_readings(deduplicate_by_keys(projected, VERSION_KEY)).select(
        *VERSION_KEY,
        "position",
        "source",
        "patient_id",
        "identifier",
        "visit_date",
        "code_system",
        "code",
        "date_value",
        "amount",
    )


def find_unparseable_values(observations: DataFrame) -> DataFrame:
    """Find unparseable visit dates, LMP dates and recorded ages that could fail a strict run."""
    top_level = is_top_level()
    json_text = F.col("json")
    may_have_dating_code = F.when(top_level, has_loinc_code(DATING_CODES)).otherwise(
        may_contain_any(json_text, DATING_CODES)
    )
    # Validate the visit date on the top-level slot, since every observation has one.
    invalid_visit_date = F.when(
        top_level & visit_date().isNull(), F.col("last_visit_date")
    )
    readings = _parse_value_slots(
        _explode_value_slots(observations).filter(
            may_have_dating_code | invalid_visit_date.isNotNull()
        )
    )

    has_dating_code = has_loinc_code(DATING_CODES)
    is_lmp = F.col("code") == LMP_CODE
    date_text = F.col("date_text")
    number_text = F.col("number_text")
    is_valid_age = F.when(top_level, is_decimal(number_text)).otherwise(
        is_whole(number_text)
    )
    checked = readings.withColumns(
        {
            "visit_date": invalid_visit_date,
            "lmp": F.when(
                has_dating_code & is_lmp & parse_date(date_text).isNull(), date_text
            ),
            "age": F.when(has_dating_code & ~is_lmp & ~is_valid_age, number_text),
        }
    )
    id_columns = [*VERSION_KEY, "position", "source"]
    parse_errors = checked.unpivot(
        id_columns, ["visit_date", "lmp", "age"], "problem", "raw_value"
    )
    return (
        parse_errors.filter(F.col("raw_value").isNotNull())
        .select(*VERSION_KEY, "position", "problem", "raw_value", "source")
        .distinct()
    )


def _explode_value_slots(observations: DataFrame) -> DataFrame:
    json_values = F.concat(F.array("value_x"), F.coalesce("components", F.array()))
    slots = observations.select(
        "*", F.posexplode(json_values).alias("position", "json")
    )
    return slots.drop("value_x", "components")


def _parse_value_slots(slots: DataFrame) -> DataFrame:
    top_level = is_top_level()
    json_text = F.col("json")
    has_standard_layout = F.when(
        top_level, json_text.rlike(_STANDARD_VALUE_PATTERN)
    ).otherwise(json_text.rlike(_STANDARD_COMPONENT_PATTERN))
    is_standard, root = F.col("usual"), F.col("root")

    def extract_coding_field(top_level_column: str, field: str) -> Column:
        fast_path = F.when(top_level, F.col(top_level_column)).when(
            is_standard, substring_between(json_text, f'"{field}":"')
        )
        return fast_path.otherwise(get_scalar(get_node(F.col("coding"), field)))

    def extract_value(standard_value: Column, field: str, *path: str) -> Column:
        value_node = F.when(top_level, root).otherwise(get_node(root, field))
        return F.when(is_standard, standard_value).otherwise(
            get_scalar(get_node(value_node, *path))
        )

    # The standard layouts can be distinguished by their suffix.
    has_date = json_text.endswith(F.when(top_level, '"').otherwise('"}'))
    has_quantity = json_text.endswith(F.when(top_level, "}").otherwise("}}"))
    standard_date = F.when(has_date, extract_last_string(json_text))
    standard_number = F.when(
        has_quantity, substring_between(json_text, '"value":', ",")
    )
    return with_columns_computed_once(
        slots.withColumnsRenamed({"code": "own_code", "code_system": "own_system"})
        .withColumn("usual", has_standard_layout)
        .withColumn("root", F.when(~is_standard, parse_root_node(json_text)))
        .withColumn("coding", get_node(root, "code", "coding", 0)),
        code_system=extract_coding_field("own_system", "system"),
        code=extract_coding_field("own_code", "code"),
        date_text=extract_value(standard_date, "valueDateTime"),
        number_text=extract_value(standard_number, "valueQuantity", "value"),
    ).drop("json", "usual", "root", "coding", "own_code", "own_system")
