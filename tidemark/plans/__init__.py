"""The change feed, the article feed and multi-run replay, composed from the operators."""
