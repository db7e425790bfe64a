"""Structured Streaming jobs that update results incrementally as events and payments arrive.

Spark's built-in streaming deduplication, session windows and stream-stream joins send all rows
for a key to one task, which a hot key such as a high-volume account would overload. These jobs
keep state in streaming aggregations, which pre-aggregate before the shuffle, or in stored tables.
"""
