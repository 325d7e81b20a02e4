"""The tables, loads and reports of each subject area.

In every area, ``queries`` holds the end-to-end jobs, which take a session and the folder of raw tables, and
``sql`` states their results a second time in DuckDB's SQL for the tests to compare with.
"""
