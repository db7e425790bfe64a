"""Analyses implemented as DataFrame transformations.

All of them expect one row per `user_id` in the users table. Fact tables may contain duplicates
and null or unknown user ids, and may be heavily skewed towards a single account, so facts are
aggregated per user, with map-side combining, before they are joined to the users table.
"""
