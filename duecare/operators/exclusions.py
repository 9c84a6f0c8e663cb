"""Reminder exclusions for patients who have an excluding condition or were already handled.

Patients are matched by identifier *or* by raw phone string. A single join on that condition would
compare every patient with every record. Instead, exclusions are aggregated to one row per
identifier or phone value, then joined to patients once on each key. Both joins reuse the same
shuffle, so the records are scanned and parsed only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.codes import PREGNANCY_DAYS
from duecare.functions.dates import utc_date
from duecare.functions.json_text import may_contain_any, extract_member_text
from duecare.operators.contacts import explode_telecoms
from duecare.operators.relational import (
    with_columns_computed_once,
    lookup,
    union_by_name,
)
from duecare.settings import RunSettings

_MATCH_KEYS = ("identifier", "telecom")
_HOT_KEYS = ("telecom",)


def filter_conditions_by_code(conditions: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return one row per condition and coding in ``codes``, adding ``code`` and ``updated_on``."""
    coding = F.col("coding")
    codings = conditions.withColumn("coding", F.explode("codings"))
    return (
        with_columns_computed_once(
            codings.filter(may_contain_any(coding, codes)),
            code=extract_member_text(coding, "code"),
        )
        .filter(F.col("code").isin(*codes))
        .withColumn("updated_on", utc_date(F.col("last_updated")))
    )


def explode_condition_contacts(
    conditions: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Filter conditions by code and explode telecoms. Those without telecoms exclude nobody."""
    return explode_telecoms(filter_conditions_by_code(conditions, codes))


def is_active_on(day: Column) -> Column:
    """Return a pushdown-friendly predicate for conditions recent enough to apply on ``day``.

    Condition dates are in UTC, although ``day`` is a local date.
    """
    cutoff_date = F.date_sub(day, PREGNANCY_DAYS - 1).cast("string")
    return F.col("last_updated") >= F.concat(cutoff_date, F.lit(" 00:00:00Z")).cast(
        "timestamp"
    )


def get_excluding_conditions(conditions: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the identifiers and raw phones excluded by conditions today, keeping duplicates."""
    recent = conditions.filter(is_active_on(F.lit(settings.today)))
    contacts = explode_condition_contacts(recent, settings.excluding_codes)
    return contacts.select(
        "condition_id", "identifier", "telecom", "code", "updated_on"
    )


def union_exclusions(
    condition_contacts: DataFrame, handled_contacts: DataFrame | None = None
) -> DataFrame:
    """Union condition contacts and ledger rows, with ``identifier``, ``telecom`` and ``kind``.

    ``kind`` is ``linked`` for a condition with an identifier, ``unlinked`` for one without, and
    ``handled`` for a ledger row.
    """
    kind = F.when(F.col("identifier").isNull(), "unlinked").otherwise("linked")
    condition_rows = condition_contacts.withColumn("kind", kind)
    if handled_contacts is None:
        return condition_rows
    ledger_rows = handled_contacts.withColumnRenamed("mobile_no", "telecom")
    return union_by_name(
        condition_rows, ledger_rows.withColumn("kind", F.lit("handled"))
    )


def with_matches(
    patients: DataFrame, todays_blockers: DataFrame, hot_keys: Sequence[str] = _HOT_KEYS
) -> DataFrame:
    """Add exclusion match counts as ``<kind>_by_identifier`` and ``<kind>_by_telecom``.

    Also add ``copies``, the patient's row count in the cohort: 1 if nothing matches, and 0 if a
    ledger row matches. A condition without an identifier can't be linked to a patient. The
    programme's rule lists the patient once per unlinked condition matching their phone, regardless
    of other conditions.

    Only ``hot_keys``, which many patients may share, incur the cost of a skew-aware join. Staged
    patients are unique by identifier and already partitioned by it.
    """
    counts = {
        name: F.count_if((F.col("match_key") == key) & (F.col("kind") == kind))
        for key in _MATCH_KEYS
        for name, kind in _get_count_columns(key).items()
    }
    # Pack counts into one array; otherwise column pruning would force a separate scan per join.
    counts_by_value = _explode_exclusion_keys(todays_blockers).groupBy("match_text")
    counts_by_value = counts_by_value.agg(F.array(*counts.values()).alias("counts"))
    count_columns = {
        name: F.coalesce(F.col("counts")[i], F.lit(0)) for i, name in enumerate(counts)
    }
    for key in _MATCH_KEYS:
        key_counts = {name: count_columns[name] for name in _get_count_columns(key)}
        patients = (
            _join_on_match_key(patients, counts_by_value, key, hot_keys)
            .withColumns(key_counts)
            .drop("counts")
        )
    return patients.withColumn("copies", _cohort_row_count())


def with_matches_per_run(patients: DataFrame, dated_blockers: DataFrame) -> DataFrame:
    """Add the :func:`with_matches` counts for each run, keyed by ``run_date`` and ``template_id``.

    Each exclusion applies from ``first_day`` to ``last_day``, and only to its ``template`` if set.
    Exclusions are aggregated per validity span instead of being replicated for every run. The size
    of a key's span array is bounded by the run dates and templates, regardless of its row count.
    """
    span_columns = ("first_day", "last_day", "template", "kind", "match_key")
    spans_by_value = (
        _explode_exclusion_keys(dated_blockers)
        .groupBy("match_text", *span_columns)
        .count()
        .groupBy("match_text")
        .agg(F.collect_list(F.struct(*span_columns, "count")).alias("spans"))
    )
    for key in _MATCH_KEYS:
        matched = _join_on_match_key(patients, spans_by_value, key).withColumn(
            "spans", F.filter("spans", _span_applies)
        )
        counts = {
            name: _sum_span_counts(key, kind)
            for name, kind in _get_count_columns(key).items()
        }
        patients = matched.withColumns(counts).drop("spans")
    return patients.withColumn("copies", _cohort_row_count())


def has_no_matches() -> Column:
    """Return whether a patient has no matching conditions or ledger rows."""
    return (
        sum(F.col(name) for key in _MATCH_KEYS for name in _get_count_columns(key)) == 0
    )


def _explode_exclusion_keys(df: DataFrame) -> DataFrame:
    """Explode each exclusion into one row per ``match_key``, with its value as ``match_text``."""
    keys = (F.struct(F.lit(key), F.col(key).alias("text")) for key in _MATCH_KEYS)
    return df.select("*", F.inline(F.array(*keys)).alias("match_key", "match_text"))


def _join_on_match_key(
    patients: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence[str] = _HOT_KEYS,
) -> DataFrame:
    join = lookup if key in hot_keys else DataFrame.join
    return join(patients, lookup_df.withColumnRenamed("match_text", key), key, "left")


def _cohort_row_count() -> Column:
    is_handled = F.col("handled_by_identifier") + F.col("handled_by_telecom") > 0
    return (
        F.when(has_no_matches(), 1)
        .when(is_handled, 0)
        .otherwise(F.col("unlinked_by_telecom"))
    )


def _get_count_columns(key: str) -> dict[str, str]:
    kinds = (
        ("linked", "handled")
        if key == "identifier"
        else ("linked", "unlinked", "handled")
    )
    return {f"{kind}_by_{key}": kind for kind in kinds}


def _span_applies(span: Column) -> Column:
    in_date_range = F.col("run_date").between(span["first_day"], span["last_day"])
    return in_date_range & (
        span["template"].isNull() | (span["template"] == F.col("template_id"))
    )


def _sum_span_counts(key: str, kind: str) -> Column:
    def add_span_count(acc: Column, span: Column) -> Column:
        is_match = (span["match_key"] == key) & (span["kind"] == kind)
        return acc + F.when(is_match, span["count"]).otherwise(0)

    zero = F.lit(0).cast("long")
    return F.coalesce(F.aggregate("spans", zero, add_span_count), zero)
