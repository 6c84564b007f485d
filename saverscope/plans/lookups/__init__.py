"""Single and batch lookups against the stored series and the marts."""
