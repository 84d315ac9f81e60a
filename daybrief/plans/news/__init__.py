"""Jobs that process the article index and the reports' watch lists."""
