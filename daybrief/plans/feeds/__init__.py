"""Jobs that process stored responses from the news search service."""
