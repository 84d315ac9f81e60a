"""Report scheduling and assembly jobs."""
