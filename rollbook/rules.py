"""Naming conventions and business rules for a programme's reports.

Every operator that depends on a convention takes a ``Rules`` instance, so different tab titles or
eligibility answers require only a configuration change.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from typing import NamedTuple

from rollbook.errors import UnknownSettingError


class CombineRule(NamedTuple):
    """For modules whose name contains any phrase, concatenate the answers to questions containing any keyword."""

    module_phrases: tuple[str, ...]
    question_keywords: tuple[str, ...]


class EligibilityRule(NamedTuple):
    """The answer under the first heading with this ending must be one of the allowed ones."""

    heading_suffix: str
    allowed_answers: tuple[str, ...]


# Lowercase patterns for the reflective questions of each module type. The first matching rule applies.
COMBINE_RULES = (
    CombineRule(
        ("share a story",),
        (
            "what kind of story do you want to share this week?",
            "describe the situation",
            "how does",
            "what opportunities",
        ),
    ),
    CombineRule(
        ("advance understanding", "deliberate values"),
        ("what questions are you currently", "what stood", "how was"),
    ),
    CombineRule(
        ("career management",), ("situation", "new opportunity", "small action")
    ),
)

# A learner's welcome survey answers must satisfy all three rules to qualify for the extended survey.
STUDY_LEVEL_RULE = EligibilityRule(
    "..._1",
    (
        "Completing a Bachelor's degree",
        "Completing an apprenticeship or trades qualification",
        "Completing a College/CEGEP certificate or diploma",
        "Completing a University certificate or diploma",
    ),
)
RESIDENCY_RULE = EligibilityRule(
    "..._2",
    (
        "A Canadian citizen studying at a Canadian post-secondary institution",
        "A Canadian permanent resident studying at a Canadian post-secondary institution",
        "An international student studying at a Canadian post-secondary institution",
    ),
)
PLACEMENT_RULE = EligibilityRule(
    "this semester:",
    (
        "I will not have a current experiential or work integrated learning experience this semester",
    ),
)


@dataclass(frozen=True)
class Rules:
    """Configuration for input naming conventions and values that need special handling."""

    # File layout of the course folders and the download folder.
    exports_subfolder: str = "Downloaded Reports"
    reports_subfolder: str = "Reports"
    progress_file_prefix: str = "Progress Report"
    roster_file_prefix: str = "Group"
    unfinished_suffix: str = ".crdownload"

    # Routing sheet cell values and partner report naming.
    participant_mark: str = "x"
    partner_url_prefix: str = "https://files.example.org/drive/"
    partner_report_suffix: str = " Progress Report.csv"

    # Lowercase substrings that identify an export notice by its sender and subject.
    notice_sender: str = "lms.example"
    notice_subject_word: str = "export"

    # Workbook tabs, modules and questions.
    session_prefix: str = "Session - "
    welcome_module: str = "Before You Begin + Welcome Survey"
    feedback_module: str = "Feedback"
    request_module: str = "Request a micro-credential"
    story_module_phrase: str = "share a story"
    story_kind_heading: str = "What kind of story do you want to share this week?"
    rating_heading_prefix: str = "Overall how do you rate"
    consent_heading_prefix: str = "Thank"
    combine_rules: tuple[CombineRule, ...] = COMBINE_RULES

    # Whether to keep all submissions tied for latest (same second). Ties fan out a learner's
    # report rows across modules. If false, the highest row ID breaks the tie.
    keep_ties: bool = True

    # Extended survey eligibility. The survey was not offered in courses whose name contains the exempt term.
    study_level: EligibilityRule = STUDY_LEVEL_RULE
    residency: EligibilityRule = RESIDENCY_RULE
    placement: EligibilityRule = PLACEMENT_RULE
    exempt_term: str = "Fall 2022"

    # Report columns whose name contains any of these words are never published.
    hidden_column_words: tuple[str, ...] = ("Token", "first_name", "last_name")

    @classmethod
    def from_json(cls, json_text: str) -> Rules:
        """Build rules from a JSON object of overrides to the default settings."""
        settings = json.loads(json_text)
        unknown_keys = settings.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise UnknownSettingError(
                f"There is no rule named {', '.join(map(repr, sorted(unknown_keys)))}."
            )
        for name in settings.keys() & {"study_level", "residency", "placement"}:
            settings[name] = EligibilityRule(**settings[name])
        if "combine_rules" in settings:
            settings["combine_rules"] = tuple(
                CombineRule(**rule) for rule in settings["combine_rules"]
            )
        return cls(**settings)


DEFAULT_RULES = Rules()
