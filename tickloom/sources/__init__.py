"""Storage layer: time-partitioned catalog tables, quarantines and folders of line files."""
