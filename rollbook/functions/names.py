"""Column expressions that parse file names, tab titles and folder URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import text_after
from rollbook.rules import DEFAULT_RULES, Rules


def name_from_file(file_name: Column | str) -> Column:
    """Extract the course or group from a file name: the last ``_``-delimited token, without a ``.csv`` suffix."""
    return F.regexp_replace(F.substring_index(file_name, "_", -1), r"\.csv\z", "")


def is_progress_file(
    file_name: Column, course: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Check whether a file is the given course's progress export, rather than a copy or another course's export."""
    matches_course = F.lower(name_from_file(file_name)) == F.lower(course)
    return file_name.startswith(rules.progress_file_prefix) & matches_course


def is_roster_file(file_name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a file name has the group roster prefix."""
    return file_name.startswith(rules.roster_file_prefix)


def classify_export_file(
    file_name: Column, course: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Classify a file by name as ``progress`` or ``roster``. Return null for any other file."""
    is_progress = is_progress_file(file_name, course, rules)
    return F.when(is_progress, "progress").when(
        is_roster_file(file_name, rules), "roster"
    )


def is_download_complete(file_name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the browser has finished downloading a file, based on its suffix."""
    return ~file_name.endswith(rules.unfinished_suffix)


def session_label(title: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Strip one leading session prefix from an attendance tab's title, if present."""
    without_prefix = F.substr(title, F.lit(len(rules.session_prefix) + 1))
    return F.when(title.startswith(rules.session_prefix), without_prefix).otherwise(
        title
    )


def module_name(title: Column | str) -> Column:
    """Extract the module name from a tab title like ``W2 - Share a Story``. Return null for other formats."""
    return text_after(title, " - ")


def folder_id(url: Column | str) -> Column:
    """Extract the path segment after the first ``/folders/`` in a URL. Return null if it is missing or empty."""
    return F.nullif(F.regexp_extract(url, "/folders/([^/?#]*)", 1), F.lit(""))
