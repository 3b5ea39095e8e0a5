"""Job entry points that run operators, write outputs and report metrics. Every job is safe to rerun."""
