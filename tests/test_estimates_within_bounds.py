"""Test the error bounds of approximate queries against exact counts."""

from __future__ import annotations

import pytest

from duecare.analytics.deliveries import estimate_monthly_reach
from duecare.analytics.identities import find_frequent_match_keys
from duecare.plans import messaging, records
from duecare.plans.messaging_sql import EXACT_MONTHLY_REACH_SQL
from duecare.plans.records_sql import MATCH_KEYS_SQL, SYNC_LAGS_SQL
from duecare.sources.tables import read_table
from tests import builders as b
from tests.comparing import run_sql, values


@pytest.fixture(params=["largest", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def get_key_frequencies(data_dir: str) -> tuple[dict, int]:
    row_count = run_sql(data_dir, "SELECT 1 FROM observations").num_rows
    keys = run_sql(data_dir, MATCH_KEYS_SQL).to_pandas()
    return (
        keys.groupby(["key_kind", "key_value"]).size() / row_count
    ).to_dict(), row_count


def test_monthly_reach_is_within_five_percent(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in values(messaging.approx_monthly_reach(spark, data_dir))
    }
    exact_rows = run_sql(data_dir, EXACT_MONTHLY_REACH_SQL).to_pylist()
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        messages, patients, phones = estimates[row["template"], row["send_month"]]
        assert messages == row["messages"]
        assert patients == pytest.approx(row["patients"], rel=0.05)
        assert phones == pytest.approx(row["phones"], rel=0.05)


def test_reach_is_zero_when_all_recipients_are_placeholders(spark):
    rows = [b.ledger_row(identifier, mobile_no="") for identifier in (None, "", "None")]
    reach = estimate_monthly_reach(b.table(spark, "send_ledger", rows))
    assert values(reach, "messages", "patients", "phones") == [(3, 0, 0)] * 2


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags = run_sql(data_dir, SYNC_LAGS_SQL).to_pandas()
    actual = values(records.approx_sync_lag_quantiles(spark, data_dir))
    assert len(actual) == lags.source.nunique(dropna=False)
    for source, row_count, late_rows, *estimates in actual:
        source_lags = lags.lag[
            lags.source.isna() if source is None else lags.source == source
        ]
        assert (row_count, late_rows) == (
            len(source_lags),
            (source_lags >= 10_080).sum(),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (source_lags < estimate).mean() <= quantile + 0.005
            assert (source_lags <= estimate).mean() >= quantile - 0.005


def test_finds_all_frequent_keys_and_excludes_rare_keys(spark, data_dir):
    frequencies, row_count = get_key_frequencies(data_dir)
    actual = {
        row[:2]: row[2]
        for row in values(records.approx_heavy_match_keys(spark, data_dir))
    }
    assert (
        actual
        and {key for key, freq in frequencies.items() if freq >= 0.004} <= actual.keys()
    )
    for key, estimate in actual.items():
        assert frequencies[key] >= 0.002
        assert estimate / row_count == pytest.approx(frequencies[key], abs=0.001)


def test_frequent_keys_are_counted_exactly(spark, awkward_dir):
    frequencies, row_count = get_key_frequencies(awkward_dir)
    result_df = find_frequent_match_keys(
        read_table(spark, awkward_dir, "observations"), 0.01
    )
    expected = [
        (*key, round(freq * row_count))
        for key, freq in frequencies.items()
        if freq >= 0.01
    ]
    assert values(result_df) == sorted(expected)
