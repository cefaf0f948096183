"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of Parquet files as a stream, keeps its progress in a checkpoint
folder (so a restart neither loses nor repeats rows) and is run with ``availableNow`` to
drain what has arrived, or with a processing-time trigger to run continuously.
"""
