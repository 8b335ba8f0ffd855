"""Models that predict post categories, tags, topics, view counts and answer probability."""
