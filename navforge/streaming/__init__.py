"""Structured Streaming jobs: day-grain fund NAV and source-check counts kept current as exports arrive."""
