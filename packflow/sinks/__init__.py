"""Writers for device files, the archive, the log and merged tables."""
