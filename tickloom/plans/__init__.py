"""Workflows that run several Spark actions against a store: loading, routing, exporting, merging and retention.

Every workflow that writes takes a `load` name, which makes it idempotent: rerunning an interrupted workflow with the
same name completes the remaining work without duplicating writes.
"""
