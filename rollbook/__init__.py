"""Reporting on online courses with Spark: progress, groups, attendance, survey answers and credentials."""

from rollbook.plans.records import Records
from rollbook.rules import Rules
from rollbook.session import build_session
from rollbook.sources.tables import Tables

__all__ = ["Records", "Rules", "Tables", "build_session"]
