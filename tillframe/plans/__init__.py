"""Multi-step jobs that write tables: report runs, loads, merges and deletes.

Each job takes a read-only data directory and an output directory, which defaults to a new scratch directory.
A job can be interrupted at any point and rerun: readers never see partial or duplicated output.
"""
