"""Basketball pipelines: a player-game fact table built from box scores, plus player and team reports."""
