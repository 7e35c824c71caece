"""Pure-Python reference implementation of email parsing, used to validate the Spark jobs."""

from __future__ import annotations

import email
import email.policy
import re

import pyarrow as pa

NOTICE_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        "linked_parts": pa.int32(),
        "wrong_course": pa.bool_(),
        **dict.fromkeys(
            [
                "course",
                "subject",
                "link",
                "kind",
                "report_type",
                "report_name",
                "file_name",
                "named_course",
            ],
            pa.string(),
        ),
    }
)


def parse_message(row: dict) -> dict:
    """Return the mailbox row with its parsed sender, subject and plain-text bodies added."""
    message = email.message_from_bytes(
        row["raw_message"].encode(), policy=email.policy.default
    )
    text_parts = [
        part for part in message.walk() if part.get_content_type() == "text/plain"
    ]
    sender, subject = (
        None if message[header] is None else str(message[header])
        for header in ("From", "Subject")
    )
    bodies = [part.get_content().replace("\r\n", "\n").rstrip() for part in text_parts]
    return {
        **row,
        "seen": bool(row["seen"]),
        "sender": sender,
        "subject": subject,
        "bodies": bodies,
    }


def parse_notices(mailbox: list[dict]) -> list[dict]:
    """Return the unread export notices with their download links and classification."""
    notices = []
    for message in map(parse_message, mailbox):
        sender = message["sender"] or ""
        subject = message["subject"] or ""
        if (
            message["seen"]
            or "lms.example" not in sender.lower()
            or "export" not in subject.lower()
        ):
            continue
        links = [link for link in map(link_in, message["bodies"]) if link is not None]
        named_course = extract_course(subject)
        notices.append(
            {
                **message,
                **_classify_notice(subject.lower(), message["course"]),
                "link": links[0] if links else None,
                "linked_parts": len(links),
                "named_course": named_course,
                "wrong_course": "Survey Results" in subject
                and named_course != message["course"],
            }
        )
    return notices


def link_in(body: str) -> str | None:
    """Return the first download link in a message body, or None if there is none."""
    match = re.search(r"Click here.*\n\(\s([\s\S]*?)\s\)\n\sto download", body)
    return match and "".join(match[1].splitlines())


def extract_course(subject: str) -> str | None:
    """Extract the course name from a subject, trying candidates from longest to shortest."""
    remainder = subject.partition("Survey Results For")[2]
    for end in range(len(remainder), 1, -1):
        candidate = remainder[1:end]
        if (
            remainder[0].isspace()
            and re.search(r"\s.*\d{4}$", candidate)
            and re.match(r"\s-\s", remainder[end:])
        ):
            return candidate
    return None


def _classify_notice(subject: str, course: str) -> dict:
    report_type, has_name, name = subject.partition(": ")[2].partition(" for ")
    report_fields = {
        "report_type": report_type.title(),
        "report_name": name.title() if has_name else None,
    }
    file_name = f"{report_type.title()}_{name.title()}.csv"
    if report_type == "users":
        return {**report_fields, "kind": "users", "file_name": "User Report.csv"}
    if not has_name:
        return {"kind": "unknown"}
    if "survey results" in subject:
        return {**report_fields, "kind": "survey", "file_name": file_name}
    if name == course.lower():
        return {**report_fields, "kind": "course", "file_name": file_name}
    return {**report_fields, "kind": "group", "file_name": f"Group_{file_name}"}
