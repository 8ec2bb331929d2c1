"""Silver, Gold, report, measure, quality and pipeline plans."""
