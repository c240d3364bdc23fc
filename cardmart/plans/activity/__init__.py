"""Card timelines: gaps, bursts, velocity and decline streaks."""
