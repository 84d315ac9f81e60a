"""Input table readers and parsers for their JSON and email payloads."""
