"""Test data for a small programme with many edge cases.

All people, addresses, links, credential records and messages are synthetic, and malformed text is
intentional. ``DEMO_COURSE`` is simple enough to compute its report by hand. ``MESSY_COURSE`` covers
the edge cases, and each remaining course is excluded from a run for one specific reason.
"""

from __future__ import annotations

import base64
from datetime import datetime, timedelta

DEMO_COURSE = "Demo Course 2023"
MESSY_COURSE = "Arts & Craft: 50% Été Fall 2022"
UNGROUPED_COURSE = "Ungrouped 2023"
UNLISTED_COURSE = "Unlisted 2023"
STOPPED_COURSE = "Stopped 2023"
UNSTARTED_COURSE = "Unstarted 2024"

ADA, BO, CY, DI, GHOST, KIOSK = (
    f"{name}@example.org" for name in ("ada", "bo", "cy", "di", "ghost", "kiosk")
)
EARLY = datetime(2023, 9, 1, 9)
MIDDLE = datetime(2023, 10, 1, 9)
LATE = datetime(2023, 10, 22, 9)
SPECIAL_CHARS_TEXT = ' "Quoted", with a comma,\r\na back\\slash, #hash and an emoji 🙂 '
LONG_TEXT = 'Said "again".\n' * 3_000

DRIVE_URL = "https://files.example.org/drive"
FORM_HEADERS = ["email", "first_name", "last_name", "Submitted At", "Token"]
CHECKIN_HEADERS = ["First name", "Last name", "Email", "Submitted At"]
WELCOME_QUESTIONS = [
    "Level?  Are you..._1",
    "Residency..._2",
    "Your placement this semester:",
]
QUALIFYING_ANSWERS = [
    "Completing a Bachelor's degree",
    "A Canadian citizen studying at a Canadian post-secondary institution",
    "I will not have a current experiential or work integrated learning experience this semester",
]


def make_config_row(row_no: int, course: str | None, link_suffix: str) -> tuple:
    """Build a course config row whose five links end in ``link_suffix``."""
    kinds = ("answers", "attendance", "progress", "master", "credentials")
    return (row_no, course, *(f"{kind}/{link_suffix}" for kind in kinds))


def make_progress_row(
    course: str,
    email: str | None,
    pct: str | None,
    saved_at: datetime = LATE,
    **overrides: str | None,
) -> tuple:
    """Build a row of a course's progress export."""
    name = (email or "nobody").partition("@")[0].title()
    return (
        course,
        overrides.get(
            "file_name",
            f"Progress Report{'' if saved_at == LATE else '_old'}_{course.title()}.csv",
        ),
        saved_at,
        overrides.get("first_name", name),
        overrides.get("last_name", f"{name}son"),
        email,
        overrides.get("company"),
        pct,
        overrides.get("last_sign_in"),
        overrides.get("started_at", "2023-08-01 10:00:00 UTC"),
    )


def make_roster_rows(
    course: str,
    group: str,
    emails: list[str | None],
    headers: tuple[str, ...] = ("Email",),
) -> list[tuple]:
    """Build a group's roster, with one row per email address."""
    return [
        (
            course,
            f"Group_Progress Report_{group}.csv",
            EARLY,
            list(headers),
            email,
            None,
            None,
        )
        for email in emails
    ]


def make_checkin_row(
    tab_id: int,
    email: str | None,
    submitted_at: str | None,
    name: str = "",
    loaded_at: datetime = MIDDLE,
) -> tuple:
    """Build a check-in row for an attendance tab."""
    return (tab_id, name, name and f"{name.strip()}son", email, submitted_at, loaded_at)


def make_submission_row(
    row_id: int,
    tab_id: int,
    email: str | None,
    submitted_at: str | None,
    answers: list | None,
    token: str | None = None,
) -> tuple:
    """Build a survey submission row, loaded ``row_id`` days after the earliest export."""
    return (
        row_id,
        tab_id,
        email,
        "F",
        None,
        submitted_at,
        token or f"t{row_id}",
        answers,
        EARLY + timedelta(days=row_id),
    )


def make_export_url(export_id: int) -> str:
    """Build the download URL for an export."""
    return f"https://lms.example/exports/{export_id}?format=csv"


def make_notice_body(url: str) -> str:
    """Build the body of an export notice that links to ``url``."""
    return f"Hello,\r\nClick here\r\n( {url} )\r\n to download your file.\r\n"


def make_mime_message(
    subject: str,
    body: str,
    headers: str = "Content-Type: text/plain; charset=utf-8\r\n",
) -> str:
    """Build a raw MIME message sent by the LMS."""
    return f"From: Platform <notify@LMS.example>\r\nSubject: {subject}\r\n{headers}\r\n{body}"


def make_message_row(
    message_id: int, course: str, raw_message: str, seen: bool | None = False
) -> tuple:
    """Build a mailbox row, received ``message_id`` hours after the latest stored export."""
    return (message_id, course, LATE + timedelta(hours=message_id), seen, raw_message)


def make_notice_row(
    message_id: int, course: str, subject: str, seen: bool | None = False
) -> tuple:
    """Build a mailbox row for a plain-text notice that uses ``message_id`` as its export ID."""
    return make_message_row(
        message_id,
        course,
        make_mime_message(
            f"Export ready: {subject}", make_notice_body(make_export_url(message_id))
        ),
        seen,
    )


def make_download_row(
    file_id: int,
    message_id: int,
    text: str | None,
    delay_hours: float = 1,
    name: str | None = None,
) -> tuple:
    """Build a row for a file downloaded from a notice's link ``delay_hours`` after the notice was received."""
    saved_at = LATE + timedelta(hours=message_id + delay_hours)
    return (
        file_id,
        make_export_url(message_id),
        name or f"export-{message_id}.csv",
        saved_at,
        [file_id, None, file_id + 1],
        text,
    )


_MULTIPART_BODY = (
    f"--b\r\nContent-Type: text/html\r\n\r\n<p>Hello</p>\r\n--b\r\n\r\nNo link here.\r\n"
    f"--b\r\nContent-Type: text/plain; charset=iso-8859-1\r\nContent-Transfer-Encoding: base64\r\n\r\n"
    f"{base64.b64encode((make_notice_body(make_export_url(10)) + make_notice_body(make_export_url(99)) + 'À bientôt').encode('latin-1')).decode()}\r\n--b--\r\n"
)

TABLES = {
    "course_config": [
        make_config_row(2, DEMO_COURSE, "demo"),
        make_config_row(7, DEMO_COURSE, "ignored"),
        make_config_row(1, MESSY_COURSE, "messy"),
        make_config_row(3, UNLISTED_COURSE, "messy"),
        make_config_row(4, STOPPED_COURSE, "stopped"),
        make_config_row(5, UNSTARTED_COURSE, "unstarted"),
        (6, UNGROUPED_COURSE, None, "", None, None, None),
        make_config_row(8, "", "blank"),
        make_config_row(9, None, "blank"),
    ],
    "course_catalog": [
        (
            1,
            [
                (DEMO_COURSE, "a"),
                (MESSY_COURSE, "b"),
                (None, "c"),
                (UNLISTED_COURSE.upper(), "d"),
                (f"{UNLISTED_COURSE} ", "e"),
                None,
            ],
        ),
        (
            2,
            [
                (DEMO_COURSE, "a"),
                (STOPPED_COURSE, "f"),
                (UNSTARTED_COURSE, "g"),
                (UNGROUPED_COURSE, "h"),
            ],
        ),
        (3, []),
        (4, None),
    ],
    "workbook_tabs": [
        (1, "attendance/demo", 1, "Session - Jan 10", CHECKIN_HEADERS),
        (2, "attendance/demo", 4, "Session - Sept 12", CHECKIN_HEADERS),
        (3, "attendance/demo", 2, "Session - Feb 7", CHECKIN_HEADERS),
        (4, "attendance/demo", 3, "Session - Mar 7", []),
        (5, "attendance/messy", 1, "Session - Kick-off (a.m.)", CHECKIN_HEADERS),
        (6, "attendance/messy", 3, "Kick-off (a.m.)", CHECKIN_HEADERS),
        (7, "attendance/messy", 2, "Session - KICK-OFF (A.M.)", CHECKIN_HEADERS),
        (8, "attendance/messy", 4, "Session - Session - `${x}`, it's", CHECKIN_HEADERS),
        (9, "attendance/ignored", 1, "Session - Never", CHECKIN_HEADERS),
        (
            11,
            "answers/demo",
            1,
            "W0 - Before You Begin + Welcome Survey",
            [*WELCOME_QUESTIONS, *FORM_HEADERS],
        ),
        (
            12,
            "answers/demo",
            2,
            "W1 - Share a Story",
            ["How does it feel?", "Describe the situation", "Thank you", *FORM_HEADERS],
        ),
        (
            13,
            "answers/demo",
            3,
            "W2 - Feedback",
            ["Overall how do you rate it?", *FORM_HEADERS],
        ),
        (14, "answers/demo", 4, "W3 - Anonymous", ["Pace?", "Email"]),
        (15, "answers/demo", 5, "Scratch", ["Test", *FORM_HEADERS]),
        (
            21,
            "answers/messy",
            1,
            "W1 - Deliberate Values - A",
            ["What stood out?", "Thanks!", "How was it?", *FORM_HEADERS],
        ),
        (
            22,
            "answers/messy",
            5,
            "W9 - Deliberate Values - A",
            ["How was it?", "A `new`.one, ok? ", *FORM_HEADERS],
        ),
        (
            23,
            "answers/messy",
            2,
            "W2 - Career Management",
            ["Token of thanks", "Mentor?", *FORM_HEADERS],
        ),
        (24, "answers/messy", 3, "W3 - Request a micro-credential", FORM_HEADERS),
        (
            25,
            "answers/messy",
            4,
            "W4 - Feedback",
            ["Change?", "Overall how do you rate it?", *FORM_HEADERS],
        ),
        (26, "answers/messy", 6, "W5 - Unanswered", ["Anyone?", *FORM_HEADERS]),
    ],
    "group_catalog": [
        ("https://lms.example/groups/1", "South Campus\n3 seats"),
        ("https://lms.example/groups/1", "South Campus\n3 seats"),
        ("https://lms.example/groups/2", "South Campus"),
        ("https://lms.example/groups/3", "centre for ethics\nExport"),
        ("", "East Campus\nExport"),
        (None, None),
    ],
    "group_routing": [
        (
            1,
            "NORTH CAMPUS",
            [
                (DEMO_COURSE, f"{DRIVE_URL}/folders/sales01?x=1"),
                (MESSY_COURSE, f"{DRIVE_URL}/u/0/folders/sales01/"),
            ],
        ),
        (
            2,
            "o'neil-lab",
            [
                (DEMO_COURSE, f"{DRIVE_URL}/folders/lab02"),
                (STOPPED_COURSE, f"{DRIVE_URL}/folders/lab04"),
                (None, "x"),
                None,
            ],
        ),
        (
            3,
            "o'neil-lab",
            [
                (DEMO_COURSE, f"{DRIVE_URL}/folders/lab03#top"),
                (UNLISTED_COURSE, f"{DRIVE_URL}/folders/lab05"),
            ],
        ),
        (
            4,
            "Empty Org",
            [
                (DEMO_COURSE, f"{DRIVE_URL}/folders/e03"),
                (UNGROUPED_COURSE, f"{DRIVE_URL}/folders/e04"),
            ],
        ),
        (
            5,
            "South Campus",
            [(DEMO_COURSE, "x"), (MESSY_COURSE, "x "), (UNLISTED_COURSE, "x")],
        ),
        (6, "West Campus", [(DEMO_COURSE, "X"), (MESSY_COURSE, None)]),
        (
            7,
            "centre for ethics",
            [(DEMO_COURSE, "x"), (MESSY_COURSE, f"{DRIVE_URL}/my-drive")],
        ),
        (8, "../école 2nd: a+b", [(MESSY_COURSE, f"{DRIVE_URL}/folders/..")]),
        (
            9,
            "East Campus",
            [(DEMO_COURSE, "x"), (MESSY_COURSE, "https://elsewhere.example/folders/f")],
        ),
        (10, None, [(DEMO_COURSE, "x")]),
        (11, "", []),
    ],
    "progress_rows": [
        make_progress_row(
            DEMO_COURSE,
            ADA,
            "100",
            last_name="Young",
            company="Acme, Inc.",
            last_sign_in="2023-10-02",
        ),
        make_progress_row(DEMO_COURSE, BO, "50", last_name="Xu"),
        make_progress_row(DEMO_COURSE, CY, "0", last_name=None, company="Beta"),
        make_progress_row(DEMO_COURSE, DI, "75.5", company="Beta"),
        make_progress_row(DEMO_COURSE, ADA, "20", EARLY),
        make_progress_row(DEMO_COURSE, ADA, "20", MIDDLE),
        make_progress_row(DEMO_COURSE, BO, "50", EARLY),
        make_progress_row(DEMO_COURSE, CY, "0", MIDDLE, company="Beta"),
        make_progress_row(DEMO_COURSE, GHOST, None, MIDDLE),
        make_progress_row(
            DEMO_COURSE,
            GHOST,
            "1",
            LATE + timedelta(days=9),
            file_name=f"Copy of Progress Report_{DEMO_COURSE}.csv",
        ),
        make_progress_row(
            DEMO_COURSE,
            GHOST,
            "1",
            LATE + timedelta(days=9),
            file_name=f"Progress Report_{STOPPED_COURSE}.csv",
        ),
        *[
            make_progress_row(
                MESSY_COURSE,
                ADA,
                "85%",
                company=SPECIAL_CHARS_TEXT,
                started_at="2022-08-01 10:00:00 UTC",
            )
        ]
        * 2,
        make_progress_row(
            MESSY_COURSE, ADA, "pending", company=SPECIAL_CHARS_TEXT, started_at=None
        ),
        make_progress_row(MESSY_COURSE, BO, "100.0", first_name="Bö"),
        make_progress_row(MESSY_COURSE, f" {CY.upper()}", "12.\n"),
        make_progress_row(MESSY_COURSE, None, "5"),
        make_progress_row(MESSY_COURSE, "", "5"),
        make_progress_row(UNGROUPED_COURSE, DI, "10"),
        make_progress_row(UNLISTED_COURSE, ADA, "10"),
        make_progress_row(STOPPED_COURSE, CY, "10"),
    ],
    "roster_rows": [
        *make_roster_rows(DEMO_COURSE, "North Campus", [ADA, BO, BO, GHOST]),
        *make_roster_rows(DEMO_COURSE, "O'Neil-Lab", [BO, CY], ("Seat", "Email")),
        *make_roster_rows(DEMO_COURSE, "Broken", [None, None], ("Mail",)),
        *make_roster_rows(MESSY_COURSE, "North Campus", [ADA, CY, None, "", "unknown"]),
        *make_roster_rows(MESSY_COURSE, "Lab_École 100% A+B", [ADA, BO]),
        *make_roster_rows(MESSY_COURSE, "Nobody", ["unknown"]),
        *make_roster_rows(UNLISTED_COURSE, "Solo", [ADA]),
        *make_roster_rows(STOPPED_COURSE, "O'Neil-Lab", [CY]),
        (DEMO_COURSE, "User Report.csv", EARLY, ["Email"], DI, "Di", "Dison"),
    ],
    "checkins": [
        *[
            make_checkin_row(
                1, ADA, "1/10/2023 9:09:59", "Ada", datetime(2023, 1, 11, 9, 9, 59)
            )
        ]
        * 2,
        make_checkin_row(
            1, BO, "01/10/2023 09:10:00", "Bo", datetime(2023, 1, 11, 9, 10, 1)
        ),
        make_checkin_row(2, ADA, "#VALUE!", loaded_at=LATE),
        make_checkin_row(2, "BO@example.org", "9/12/2023 9:00:00", "Bo"),
        make_checkin_row(3, GHOST, "2/30/2023 10:00:00"),
        make_checkin_row(3, "di.private@example.net", "2/7/2023 10:00:00", " DI "),
        make_checkin_row(5, ADA, "3/12/2023 2:35:00"),
        make_checkin_row(6, ADA, "11/5/2023 1:30:00"),
        make_checkin_row(6, None, "3/12/2023 3:05:00"),
        make_checkin_row(7, ADA, None),
        make_checkin_row(7, "", ""),
        make_checkin_row(7, "ad@example.org", "3/13/2023 0:00:00", "Ada"),
        make_checkin_row(8, BO, "3/19/2023 23:59:59"),
        make_checkin_row(9, ADA, "1/1/2023 1:01:01"),
        make_checkin_row(404, ADA, "1/1/2023 1:01:01"),
        *(
            make_checkin_row(5, KIOSK, "3/12/2023 1:00:00", name)
            for name in ("Ada", "Bö", "Eve", "Fay", "Gus", "Hal")
        ),
    ],
    "survey_rows": [
        make_submission_row(1, 11, ADA, "1/2/2023 9:00:00", QUALIFYING_ANSWERS),
        make_submission_row(
            2, 11, BO, "not a date", [*QUALIFYING_ANSWERS[:2], "Co-op"]
        ),
        make_submission_row(5, 12, ADA, "9/5/2023 9:00:00", ["old", "draft", "no"]),
        make_submission_row(
            40, 12, ADA, "10/1/2023 8:00:00", ["good", "launch", " Yes"]
        ),
        make_submission_row(
            6, 12, BO, "9/6/2023 9:00:00", [None, "42", "yes", "surplus"]
        ),
        make_submission_row(7, 13, BO, "09/05/2023 09:00:00", ["2"]),
        make_submission_row(8, 13, BO, "09/06/2023 09:30:00", ["3"]),
        make_submission_row(9, 13, CY, "9/1/2023 12:00:00", ["4"]),
        make_submission_row(10, 13, CY, "09/01/2023 12:00:00", ["5"]),
        make_submission_row(11, 14, None, "9/1/2023 12:00:00", ["fast"]),
        make_submission_row(12, 15, ADA, "9/1/2023 12:00:00", ["test"]),
        make_submission_row(13, 12, "", "9/1/2023 12:00:00", ["lost"]),
        make_submission_row(
            20, 21, ADA, "9/10/2023 10:00:00", [SPECIAL_CHARS_TEXT, "YES", LONG_TEXT]
        ),
        make_submission_row(21, 22, ADA, "9/10/2023 10:00:00", ["  ", "second tab"]),
        make_submission_row(22, 23, ADA, "9/10/2023 10:30:01", None, "same"),
        make_submission_row(150, 23, ADA, "9/10/2023 10:30:01", ["", None], "same"),
        make_submission_row(24, 25, ADA, None, ["a", "5"]),
        make_submission_row(25, 25, ADA, "", ["b", " 5"]),
        make_submission_row(26, 25, ADA, "9/31/2023 1:00:00", ["c"]),
        make_submission_row(27, 24, ADA, "3/12/2023 2:30:00", []),
        make_submission_row(28, 24, BO, "3/12/2023 3:15:00", []),
        make_submission_row(29, 24, BO, "3/12/2023 2:30:00", []),
        make_submission_row(30, 24, BO, "3/12/2023 23:59:60", []),
        make_submission_row(31, 21, KIOSK, "9/20/2023 10:00:00", ["one", "yes"]),
        make_submission_row(32, 21, KIOSK, "9/20/2023 11:00:00", ["two", "yes"]),
        make_submission_row(33, 25, KIOSK, "9/20/2023 10:30:00", ["three"]),
    ],
    "credential_rows": [
        ("credentials/demo", ADA, "Issued", "ok"),
        ("credentials/demo", GHOST, "Pending", None),
        ("credentials/ignored", BO, "Issued", None),
        *[("credentials/messy", ADA, " issued ", SPECIAL_CHARS_TEXT)] * 2,
        ("credentials/messy", BO, None, ""),
        ("credentials/messy", "boo@example.org", "Declined", None),
        ("credentials/messy", None, "Issued", None),
        ("credentials/messy", "", "Issued", None),
    ],
    "mailbox": [
        make_notice_row(1, DEMO_COURSE, f"Progress Report for {DEMO_COURSE}"),
        make_message_row(
            2,
            DEMO_COURSE,
            make_mime_message(
                "Export ready: Progress Report for South Campus", "It will come later."
            ),
        ),
        make_message_row(
            3,
            DEMO_COURSE,
            make_mime_message(
                "Export ready: Progress Report for Centre for Ethics",
                make_notice_body("https://lms.example/expo=\r\nrts/3?format=3Dcsv"),
                "Content-Transfer-Encoding: quoted-printable\r\n",
            ),
        ),
        make_notice_row(4, DEMO_COURSE, "Users", seen=None),
        make_notice_row(
            5, DEMO_COURSE, f"Survey Results For\r\n {DEMO_COURSE} - Feedback"
        ),
        make_notice_row(6, DEMO_COURSE, f"PROGRESS REPORT FOR {DEMO_COURSE.upper()}"),
        make_notice_row(7, DEMO_COURSE, "Progress Report for West Campus", seen=True),
        make_notice_row(8, DEMO_COURSE, "Monthly Summary"),
        make_notice_row(9, DEMO_COURSE, "Progress Report for o'neil-lab"),
        make_message_row(
            10,
            MESSY_COURSE,
            make_mime_message(
                "=?UTF-8?Q?Export_ready:_Progress_Report_?=\r\n =?UTF-8?Q?for_=C3=A9cole:_2nd?=",
                _MULTIPART_BODY,
                'Content-Type: multipart/mixed; boundary="b"\r\n',
            ),
        ),
        make_message_row(
            11,
            MESSY_COURSE,
            make_mime_message(
                "Export ready: Users", "<p>Hello</p>", "Content-Type: text/html\r\n"
            ),
        ),
        make_message_row(12, MESSY_COURSE, "No headers at all"),
        make_message_row(
            13,
            MESSY_COURSE,
            make_mime_message(
                "Export ready: Enrollments for Café",
                make_notice_body("https://lms.example/\r\nexports/13"),
            ),
        ),
        make_notice_row(
            14, STOPPED_COURSE, "Survey Results For Other Course 2022 - Feedback"
        ),
        make_notice_row(15, STOPPED_COURSE, f"Progress Report for {STOPPED_COURSE}"),
        make_notice_row(16, UNLISTED_COURSE, "Progress Report for Solo"),
        make_message_row(17, MESSY_COURSE, ""),
    ],
    "downloads": [
        make_download_row(
            1,
            6,
            f'\ufeffEmail,% Completed,Company\r\n{ADA},100,"Acme, ""Inc.""\r\nLtd"\r\n\r\n{DI},80\r\n',
            0,
        ),
        make_download_row(
            2, 6, f'"% Completed","Email",Email\n60,{BO},second,surplus\n,\n', 24
        ),
        make_download_row(
            3, 6, f'Email\n{GHOST}\n"cut', name="export-6.csv.crdownload"
        ),
        make_download_row(5, 3, f"Seat,Email\n1,{DI}\n2, {DI}", 24.001, "export-6.csv"),
        make_download_row(6, 9, "<html>This link has expired.</html>"),
        make_download_row(7, 4, "Email,First", name="users.crdownload"),
        make_download_row(8, 5, None, -1),
        make_download_row(9, 10, "\ufeff\r\n\n"),
        make_download_row(10, 15, f"Email\n{ADA}\n"),
        make_download_row(11, 16, f"Email\n{BO}\n"),
        (12, None, "stray.csv", LATE, [], "Email\n"),
    ],
}
