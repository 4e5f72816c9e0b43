"""Training-data operators: packing, privacy and secret scans, language and
URL filters, near-duplicate detection and benchmark decontamination.

Each module takes DataFrames and returns DataFrames; ``jobs`` applies the
operators to whole landed tables.  Nothing else in the library imports this
subpackage.
"""
