"""Structured Streaming jobs that process files as they arrive.

Reviews can arrive weeks late and must still be counted, so no job sets a watermark. Spark's state store
holds only daily aggregates. State that grows with the number of reviews, such as deduplication keys, is
stored in Parquet tables, and each micro-batch reads only the partitions it affects.
"""
