"""MLlib pipelines, splits and metrics."""
