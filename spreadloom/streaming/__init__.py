"""Structured Streaming versions of the jobs, reading from file sources.

Market data can arrive days late and must still be processed, so no job uses a watermark. To avoid unbounded
growth, Spark's state store holds only state that is bounded per symbol. All other state is kept in tables
partitioned by day, where each micro-batch reads the affected hours and writes only the changed rows.
"""
