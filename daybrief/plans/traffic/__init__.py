"""Web traffic analytics jobs."""
