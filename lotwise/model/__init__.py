"""Linear utilisation model: statistics, training, persistence and evaluation."""
