"""Column expressions for frames, envelopes, timestamps, statistics and the power model."""
