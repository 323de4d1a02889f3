"""Individual steps of the summary and report pipelines, run on full statements to trace a reported value."""
