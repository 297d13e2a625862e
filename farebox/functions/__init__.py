"""Column expressions: positional fields and strict decoders, event time,
wall-clock durations, days and text. Native Spark expressions only."""
