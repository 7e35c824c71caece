"""DataFrame transformations used to build reports.

A learner is keyed by ``(course, email)``. Emails are matched exactly, and a blank email never matches.
Every operator processes all courses at once.
"""

LEARNER_KEY = ["course", "email"]
