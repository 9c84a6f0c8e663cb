"""Load run settings from the campaign configuration table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from duecare.settings import RunSettings

_MAX_CAMPAIGNS = 10_000


def get_campaign_settings(
    campaigns: DataFrame, template_id: str, run_at: datetime, **overrides: object
) -> RunSettings:
    """Return one campaign's settings, ignoring None overrides and null column values."""
    campaign = campaigns.filter(F.col("template_id") == template_id).first()
    if campaign is None:
        raise LookupError(f"no campaign has the template {template_id!r}")
    return _build_run_settings(campaign, run_at, **overrides)


def get_all_campaign_settings(
    campaigns: DataFrame, run_at: datetime
) -> list[RunSettings]:
    """Return every campaign's settings, raising if the config table exceeds the row limit."""
    rows = campaigns.take(_MAX_CAMPAIGNS + 1)
    if len(rows) > _MAX_CAMPAIGNS:
        raise ValueError(f"more than {_MAX_CAMPAIGNS} campaigns are configured")
    return [_build_run_settings(campaign, run_at) for campaign in rows]


def _build_run_settings(
    campaign: Row, run_at: datetime, **overrides: object
) -> RunSettings:
    config_items = (*campaign.asDict().items(), *overrides.items())
    return RunSettings(
        run_at, **{name: value for name, value in config_items if value is not None}
    )
