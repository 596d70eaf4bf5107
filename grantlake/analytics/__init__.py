"""Reports on funding, people, terms and networks.

Silver tables have one row per key, and null join keys never match. Every ranking has
tie-breakers, so reports are deterministic.
"""
