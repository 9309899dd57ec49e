"""Structured Streaming versions of the running reports.

Every stream keeps its progress in a checkpoint folder and writes results per
micro-batch into a folder for each attempt, of which only finished ones count,
so a restart after a stop neither loses nor repeats rows.
"""
