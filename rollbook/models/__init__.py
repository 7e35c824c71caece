"""Spark ML models of learner behaviour and written responses.

Each prediction job trains on past courses, saves its model under ``output_dir`` and scores the latest term.
With ``train=False`` it skips training and scores with the saved model.
"""

LATEST_TERM = "Fall 2023"
SEED = 7
