"""Cleaned views of the input tables, shared by all jobs."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import (
    LEARNER_KEY,
    attendance,
    courses,
    credentials,
    notices,
    progress,
    rosters,
    routing,
    surveys,
)
from rollbook.operators.further import EXTRA_CELLS_COLUMN, get_extra_headings
from rollbook.operators.layout import is_heading_visible
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.scaling.lookups import (
    collect_bounded,
    coalesce_if_small,
    create_local_df,
    broadcast_if_small,
    broadcast_each_if_small,
)
from rollbook.session import run_concurrently
from rollbook.sources.tables import Tables
from rollbook.storage import materialize

# Views that trigger a Spark job when built and don't depend on the course folders.
_CONFIG_VIEWS = frozenset(
    {
        "courses",
        "listing",
        "session_tabs",
        "sessions",
        "survey_tabs",
        "modules",
        "credentials",
    }
)
_CONFIG_TABLES = ("course_config", "course_catalog", "workbook_tabs")

_COURSE_COLUMNS = {
    "course_config": "course_name",
    "progress_rows": "course",
    "roster_rows": "course",
    "mailbox": "course",
}


@dataclass
class Records:
    """Cached views of a programme's data, optionally filtered to one course.

    Each view is built on first access, so a job reads only the tables it needs. Views with one row
    per course, tab or export are computed eagerly and broadcast if small; the others stay lazy.
    ``cut_exports`` holds the records of any exports whose extra cells were omitted from ``progress_rows``.
    """

    tables: Tables
    rules: Rules = DEFAULT_RULES
    course: str | None = None
    cut_exports: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Records:
        """Create ``Records`` from a path or ``Tables``. An existing instance is returned unchanged."""
        if isinstance(source, Records):
            return source
        return cls(
            source if isinstance(source, Tables) else Tables(spark, os.fspath(source))
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self.tables.spark

    def checked(self, *table_names: str) -> Records:
        """Validate that the given tables have their required columns and return a copy of these records."""
        return replace(self, tables=self.tables.checked(*table_names))

    def prepared(self, *views: str) -> Records:
        """Build the given views concurrently, so that their small Spark jobs don't run sequentially."""
        run_concurrently(self.spark, *(partial(getattr, self, view) for view in views))
        return self

    def prepared_for_reports(self, *views: str) -> Records:
        """Like ``prepared``, but also build all config, catalog and tab views concurrently."""
        run_concurrently(
            self.spark, self._fetch_config_views, lambda: self.prepared(*views)
        )
        return self

    def _fetch_config_views(self) -> None:
        """Collect the three small config tables in one job and their derived views in a second."""
        if _CONFIG_VIEWS.issubset(vars(self)):
            return
        config_dfs = coalesce_if_small(*map(self.table, _CONFIG_TABLES))
        local = replace(
            self, tables=self.tables.using(**dict(zip(_CONFIG_TABLES, config_dfs)))
        )
        self.settings, self.sessions, self.survey_tabs = broadcast_each_if_small(
            local.settings, local.session_tabs, local.survey_tabs
        )
        self.courses, self.listing = self.settings.drop("listed"), self.settings.select(
            "course", "listed"
        )
        self.session_tabs, self.modules = self.sessions, surveys.filter_module_tabs(
            self.survey_tabs
        )
        self.credentials = credentials.course_credentials(
            self.table("credential_rows"), self.courses
        )

    def with_exports(self, progress_rows: DataFrame, roster_rows: DataFrame) -> Records:
        """Return a copy with the progress and roster tables replaced."""
        return self.with_rows(progress_rows=progress_rows, roster_rows=roster_rows)

    def with_rows(self, **overrides: DataFrame) -> Records:
        """Return a copy with the given export, check-in or submission tables replaced, reusing cached config views."""
        updated = replace(self, tables=self.tables.using(**overrides))
        for view in vars(self).keys() & _CONFIG_VIEWS:
            setattr(updated, view, getattr(self, view))
        return updated

    def table(self, name: str) -> DataFrame:
        """Return an input table, filtered to the selected course if it has a course column."""
        return self._narrowed(self.tables[name], _COURSE_COLUMNS.get(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Like ``table``, but read the table's files as a streaming DataFrame."""
        return self._narrowed(
            self.tables.stream(name, files_per_batch), _COURSE_COLUMNS.get(name)
        )

    def _narrowed(self, df: DataFrame, course_column: str | None) -> DataFrame:
        if self.course is None or course_column is None:
            return df
        return df.where(F.col(course_column) == self.course)

    @cached_property
    def courses(self) -> DataFrame:
        """The configured courses and their data locations."""
        return courses.configured_courses(self.table("course_config"))

    @cached_property
    def settings(self) -> DataFrame:
        """The configured courses, with a ``listed`` flag for those in the platform catalog."""
        return courses.validate_courses(self.courses, self.table("course_catalog"))

    @cached_property
    def listing(self) -> DataFrame:
        """The name and ``listed`` flag of each configured course."""
        return broadcast_if_small(self.settings.select("course", "listed"))

    @cached_property
    def listed_courses(self) -> DataFrame:
        """The names of the configured courses that are in the platform catalog."""
        return self.listing.where("listed").select("course")

    @cached_property
    def roles(self) -> DataFrame:
        """The partner and participant groups of each course."""
        return self._narrowed(
            routing.group_roles(self.table("group_routing"), self.rules), "course"
        )

    @cached_property
    def partners(self) -> DataFrame:
        """The groups that receive a report, with the report name and destinations."""
        return routing.partner_groups(self.roles, self.rules)

    @cached_property
    def requests(self) -> DataFrame:
        """The exports to request from the platform."""
        participants = routing.participant_groups(self.roles)
        return routing.plan_export_requests(
            self.listed_courses, participants, self.table("group_catalog")
        )

    @cached_property
    def exports(self) -> DataFrame:
        """All stored progress exports for each course."""
        return progress.progress_exports(self.table("progress_rows"), self.rules)

    @cached_property
    def current_exports(self) -> DataFrame:
        """The latest progress export for each course."""
        return broadcast_if_small(progress.get_latest_exports(self.exports))

    @cached_property
    def progress(self) -> DataFrame:
        """The rows of each course's latest progress export."""
        return progress.scan_progress(self.table("progress_rows"), self.current_exports)

    @cached_property
    def further_headings(self) -> dict[str, list[str]]:
        """The visible extra headings of each course's latest export, in order. Courses with none are omitted."""
        headings_by_course: dict[str, list[str]] = {}
        for course, heading in self._export_headings:
            if is_heading_visible(heading, self.rules):
                headings_by_course.setdefault(course, []).append(heading)
        return headings_by_course

    @cached_property
    def dropped_headings(self) -> DataFrame:
        """The latest exports' headings excluded from reports, with a ``reason`` of ``hidden`` or ``not_asked_for``."""
        hidden_rows = [
            (*pair, "hidden")
            for pair in self._export_headings
            if not is_heading_visible(pair[1], self.rules)
        ]
        hidden_df = create_local_df(
            self.spark, hidden_rows, "course string, heading string, reason string"
        )
        if self.cut_exports is None:
            return hidden_df
        omitted_df = get_extra_headings(
            self.cut_exports.join(
                self.current_exports, progress.EXPORT_KEY, "left_semi"
            )
        )
        return hidden_df.union(
            omitted_df.select("course", "heading", F.lit("not_asked_for"))
        )

    @cached_property
    def _export_headings(self) -> list[tuple[str, str]]:
        if EXTRA_CELLS_COLUMN not in self.progress.columns:
            return []
        heading_rows = collect_bounded(
            get_extra_headings(self.progress), "further headings"
        )
        return [(course, heading) for course, _, heading in sorted(heading_rows)]

    @cached_property
    def enrolled(self) -> DataFrame:
        """One row per enrolled learner, with their ``pct_completed``."""
        return progress.enrolled_learners(self.progress)

    @cached_property
    def rosters(self) -> DataFrame:
        """One row per group and roster email, regardless of enrolment."""
        return rosters.scan_rosters(self.table("roster_rows"), self.rules)

    @cached_property
    def grouped_progress(self) -> DataFrame:
        """The current progress rows, repeated for each group the learner belongs to."""
        return progress.progress_by_group(self.progress, self.rosters)

    @cached_property
    def members(self) -> DataFrame:
        """One row per group and enrolled learner, with the learner's ``pct_completed``."""
        return progress.enrolled_members(self.rosters, self.enrolled)

    @cached_property
    def grouped_learners(self) -> DataFrame:
        """One row per enrolled learner who belongs to at least one group."""
        return self.enrolled.join(
            self.rosters.select(LEARNER_KEY).distinct(), LEARNER_KEY
        ).select(LEARNER_KEY)

    @cached_property
    def session_tabs(self) -> DataFrame:
        """The tabs of the attendance workbooks."""
        return attendance.session_tabs(
            self.courses, self.table("workbook_tabs"), self.rules
        )

    @cached_property
    def sessions(self) -> DataFrame:
        """The attendance tabs, broadcast if small for joining to check-ins."""
        return broadcast_if_small(self.session_tabs)

    @cached_property
    def attendance_log(self) -> DataFrame:
        """All check-ins, labelled with their course and session."""
        return attendance.label_checkins(self.table("checkins"), self.sessions)

    @cached_property
    def attendees(self) -> DataFrame:
        """One row per email that checked in, regardless of enrolment, with the sessions attended."""
        return attendance.count_sessions(self.attendance_log)

    @cached_property
    def survey_tabs(self) -> DataFrame:
        """The tabs of the survey workbooks, including skipped tabs."""
        return surveys.survey_tabs(self.courses, self.table("workbook_tabs"))

    @cached_property
    def modules(self) -> DataFrame:
        """The survey tabs that represent modules, broadcast if small for joining to submissions."""
        return broadcast_if_small(surveys.filter_module_tabs(self.survey_tabs))

    @cached_property
    def submissions(self) -> DataFrame:
        """All module submissions."""
        return surveys.label_submissions(self.table("survey_rows"), self.modules)

    @cached_property
    def latest_submissions(self) -> DataFrame:
        """The latest submissions per learner and module."""
        return surveys.latest_submission(self.submissions, self.rules)

    def submissions_to(self, module_name: str) -> DataFrame:
        """Return the submissions for the given module."""
        return self.submissions.where(F.col("module_name") == module_name)

    @cached_property
    def credentials(self) -> DataFrame:
        """The rows of each course's credential sheet."""
        return credentials.course_credentials(
            self.table("credential_rows"), broadcast_if_small(self.courses)
        )

    @cached_property
    def messages(self) -> DataFrame:
        """The unread messages, without their bodies. Materialized so that mail is parsed only once."""
        return materialize(
            notices.parse_unread_messages(self.table("mailbox"), self.rules)
        )

    @cached_property
    def notices(self) -> DataFrame:
        """The unread export notices."""
        return self.messages.where("is_notice").drop("is_notice", "unreadable")

    @cached_property
    def unreadable_mail(self) -> DataFrame:
        """The unread messages that cannot be parsed."""
        return self.messages.where("unreadable").select("course", "message_id")

    @cached_property
    def stopped_courses(self) -> DataFrame:
        """The courses with a notice that references a different course."""
        return broadcast_if_small(notices.stopped_courses(self.notices))

    @cached_property
    def manifest(self) -> DataFrame:
        """The exports listed in the notices, deduplicated by file name."""
        return notices.latest_export(self.notices, self.stopped_courses)


Source = str | os.PathLike | Tables | Records
