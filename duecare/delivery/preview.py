"""Export a text preview of a cohort for staff to review before sending."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from duecare.functions.text import format_delimited_line
from duecare.operators.cohort import COHORT_COLUMNS
from duecare.sources.folders import materialize

_LOG = logging.getLogger(__name__)


class Preview(NamedTuple):
    """The exported lines and their row count."""

    lines: DataFrame
    rows: int


def export_preview(cohort: DataFrame, path: str) -> Preview:
    """Write one pipe-delimited UTF-8 line per cohort row to a new directory.

    Values may contain newlines, so the rows can't be read back from the text output. They are
    computed once and materialized separately instead.
    """
    lines = materialize(
        cohort.select(format_delimited_line(COHORT_COLUMNS).alias("line")), "preview"
    )
    lines.write.text(path)
    row_count = lines.count()
    _LOG.info("wrote %d cohort rows to %s", row_count, path)
    return Preview(lines, row_count)
