"""Continuous versions of the cleansing and viewing jobs (Structured Streaming).

Progress lives in a checkpoint folder, so a stopped job resumes where it left
off: each landing file is processed exactly once into the sink.
"""
