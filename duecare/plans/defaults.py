"""Default settings shared by the plans."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from duecare.settings import RunSettings
from duecare.sources.folders import create_scratch_dir

# Settings for the main campaign, as of the time the programme's data was extracted.
EXTRACT_RUN = RunSettings(
    run_at=datetime(2024, 1, 15, 1, tzinfo=timezone.utc),
    template_id="tpl-anc",
    channel_id="chn-main",
    test_number="800000000001",
)
LIVE_EXTRACT_RUN = replace(EXTRACT_RUN, testing=False)

# Train/test split date: models are trained on earlier data and evaluated on the rest.
PREDICT_FROM = date(2023, 12, 1)


def resolve_output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return ``out_dir`` if provided, otherwise create a scratch directory."""
    return str(out_dir) if out_dir else create_scratch_dir(spark, label)
