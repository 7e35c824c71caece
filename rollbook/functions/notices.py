"""Column expressions that parse the subject and body of the platform's export notices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# These match the platform's email template text around a download link and around a survey export's course name.
_DOWNLOAD_LINK_PATTERN = r"(?sU)Click here[^\n]*+\n\(\s(.*?)\s\)\n\sto download"
_SURVEY_COURSE_PATTERN = r"(?sU)Survey Results For\s(\S*+\s.*[0-9]{4})\s-\s"


def extract_link(body: Column | str) -> Column:
    """Extract the first download link from an email body, removing line breaks. Return null if there is none."""
    link = F.get(F.regexp_extract_all(body, F.lit(_DOWNLOAD_LINK_PATTERN), 1), 0)
    return F.translate(link, "\r\n", "")


def subject_course(subject: Column | str) -> Column:
    """The course that a survey export's subject names; null unless the name ends in a year."""
    return F.nullif(F.regexp_extract(subject, _SURVEY_COURSE_PATTERN, 1), F.lit(""))
