"""Whole jobs: catalogue runs over captured pages, feed loads, and views over accepted feeds.

Each module ends with query functions of ``(spark, base)`` that read the input tables under the
folder ``base`` and return a DataFrame.
"""
