"""Operators that prepare a training corpus: filtering, scoring, de-duplication, mixing and tokenising.

Each module holds one operator with its own general interface, and a job of
``(spark, tables_dir)`` that applies it to a whole table. Nothing outside this
subpackage imports it.
"""
