"""Machine learning jobs over historical relevance verdicts and article text."""
