"""Stored tables that are updated incrementally instead of being rebuilt.

Merges are idempotent and give the same table however the updates are batched or ordered.
"""
