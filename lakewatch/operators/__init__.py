"""DataFrame -> DataFrame operators over records, readings, the curated lake and submissions."""
