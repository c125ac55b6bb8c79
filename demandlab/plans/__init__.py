"""Batch jobs. Each reads its input paths, writes under ``out_dir`` and returns its result.

A job raises ``DemandLabError`` before writing any output if an input is missing or invalid.
"""
