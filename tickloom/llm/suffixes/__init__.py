"""Exact substring deduplication using a sparse suffix array sorted in independent buckets."""
