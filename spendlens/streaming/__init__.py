"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job processes the available files, stops, and returns its output table. Rerunning with the same
``output_dir`` resumes from the checkpoint and processes only new files.
"""
