"""Preparation of training text: quality, near-duplicates, toxicity, personal
data, token counts, mixing and packing.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.  Heavy per-text work runs in Arrow
batches inside Spark tasks, while Spark partitions, shuffles and stores the
rows.  Intermediate tables are written to the cluster's shared folder, so a
lost executor costs a re-read; ``strata.sources.materialize.release_stored``
deletes them once results are written.
"""
