"""Multi-step jobs: layer builds with their checks, the full refresh, incremental merges."""
