"""Restartable file streaming jobs for the daily feeds.

Unlike a catch-up load, a stream tracks processed files rather than dates, so late-arriving files are never skipped.
Each job processes all available files in its input table's directory, stops, and returns its target table. Rerun it
with the same output directory to ingest new files: the checkpoint stored there prevents data loss and duplicates.
"""
