"""Structured Streaming jobs that update tables incrementally.

Each job reads the files added to its input tables since the last run, updates its tables under
``output_dir``, and returns their contents. Rerunning with the same folder, even after a crash,
resumes from the checkpoint without losing or duplicating input.

Lines can arrive weeks late and must still be reported, so no job sets a watermark. State that
grows with the number of stores and dates lives in Spark's state store. State that grows with the
number of lines is stored in tables, from which each micro-batch reads only the relevant subset.
"""
