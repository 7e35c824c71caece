"""Registry of the jobs available from the CLI, grouped by topic."""

from __future__ import annotations

from rollbook.analytics import (
    activity,
    answers,
    engagement,
    feedback,
    links,
    modules,
    sessions,
    trends,
)
from rollbook.audits import emails, reports, rosters, sheets
from rollbook.incremental import download_stays, history, mail_ledger, scheduled_runs
from rollbook.incremental.submissions import latest_submissions_upsert
from rollbook.models import outcomes, segments, texts
from rollbook.plans import (
    attendance,
    checked_import,
    configuration,
    downloads,
    export_store,
    mail,
    partners,
    progress,
    publication,
    quarantine,
    reporting_run,
    steps,
    surveys,
    wide_reports,
)
from rollbook.streaming import checkins, notices, submissions

JOBS_BY_TOPIC = {
    "Reports": (
        reporting_run.master_report,
        reporting_run.report_from_mail,
        reporting_run.full_reporting_run,
        scheduled_runs.catch_up_run,
        scheduled_runs.scheduled_reporting_runs,
        publication.configured_publication,
        progress.grouped_progress,
        attendance.attendance_report,
        wide_reports.credential_report,
        wide_reports.master_report_layout,
        wide_reports.master_report_cells,
        wide_reports.all_courses_master,
        partners.partner_reports,
        partners.partner_folder_delivery,
    ),
    "Inputs": (
        configuration.course_settings,
        configuration.reporting_groups,
        progress.current_progress,
        progress.group_rosters,
        attendance.attendance_log,
        surveys.survey_submissions,
        surveys.latest_submissions,
        surveys.submission_counts,
        surveys.latest_answers,
        surveys.combined_answers,
        surveys.survey_eligibility,
        quarantine.rejected_inputs,
        checked_import.checked_import,
    ),
    "Mail and downloads": (
        configuration.export_requests,
        mail.mail_parts,
        mail.export_notices,
        mail.classified_exports,
        mail.wrong_course_notices,
        mail.export_manifest,
        downloads.new_downloads,
        downloads.downloaded_records,
        downloads.download_layouts,
        export_store.export_store_refresh,
        mail_ledger.handled_mail_ledger,
        download_stays.download_folder_sync,
    ),
    "Stored tables and streams": (
        history.progress_history,
        latest_submissions_upsert,
        notices.export_notice_stream,
        notices.notice_download_stream,
        checkins.attendance_count_stream,
        checkins.checkin_rate_stream,
        submissions.latest_submission_stream,
        submissions.study_sittings_stream,
        submissions.partner_activity_stream,
    ),
    "Analytics": (
        engagement.learner_engagement,
        engagement.group_scorecard,
        engagement.attendance_and_completion,
        engagement.inactive_learners,
        engagement.credential_backlog,
        sessions.session_turnout,
        sessions.attendance_streaks,
        activity.weekly_retention,
        activity.active_learners_approx,
        modules.module_funnel,
        modules.module_pace_quantiles,
        modules.module_path_outlook,
        answers.question_summary,
        answers.frequent_answers_approx,
        answers.answer_revisions,
        feedback.feedback_ratings,
        feedback.cohort_profile,
        feedback.quotable_reflections,
        trends.progress_changes,
        trends.returning_learners,
        trends.group_trend_backfill,
        links.group_overlap,
        links.group_families,
        links.learner_identities,
        links.credited_attendance,
    ),
    "Audits": (
        emails.roster_reconciliation,
        emails.unmatched_emails,
        sheets.routing_audit,
        sheets.delivery_conflicts,
        sheets.export_fulfilment,
        sheets.question_drift,
        reports.report_row_inflation,
        reports.master_report_changes,
        rosters.stale_rosters,
    ),
    "Models": (
        outcomes.credential_prediction,
        outcomes.completion_forecast,
        segments.engagement_segments,
        texts.story_kind_prediction,
        texts.reflection_themes,
    ),
    "Single steps": (
        steps.partner_destinations,
        steps.participants,
        steps.routed_learners,
        steps.stored_records,
        steps.distinct_progress,
        steps.sorted_progress,
        steps.session_counts,
        steps.presence_matrix,
        steps.combined_modules,
        steps.platform_messages,
        steps.offered_links,
        steps.subject_readings,
        steps.group_name_readings,
        steps.folder_link_readings,
        steps.file_name_readings,
        steps.session_title_readings,
        steps.module_title_readings,
        steps.time_readings,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}

# These jobs open the export store themselves. The CLI opens it for all other jobs.
STATEFUL_JOBS = (
    reporting_run.master_report,
    reporting_run.report_from_mail,
    reporting_run.full_reporting_run,
    scheduled_runs.catch_up_run,
    scheduled_runs.scheduled_reporting_runs,
    export_store.export_store_refresh,
)
