"""Antenatal visit reminders and analytics over flattened FHIR records, built on PySpark."""

from duecare.settings import RunSettings

__all__ = ["RunSettings"]
