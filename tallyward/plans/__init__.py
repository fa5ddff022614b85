"""End-to-end batch jobs, from sources to persisted output. All can be interrupted and rerun."""
