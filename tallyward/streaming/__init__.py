"""Tables updated incrementally with Structured Streaming. Late-arriving rows are never dropped."""
