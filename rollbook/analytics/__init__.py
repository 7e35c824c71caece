"""Analytics queries for programme staff: learner participation, drop-off and feedback."""
