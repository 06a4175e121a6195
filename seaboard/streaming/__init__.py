"""Structured Streaming versions of the incremental jobs.

Each job reads a stored table as a file stream, writes its results to saved
tables below an output folder and keeps its progress in a checkpoint there;
running it again with the same folder resumes where it stopped.  Sinks are
either Spark's exactly-once file sink or keyed tables committed once per
micro-batch id, so a replayed batch neither loses nor repeats rows.
"""
