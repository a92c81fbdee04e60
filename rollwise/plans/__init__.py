"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)`` and returns its result as a lazy
DataFrame; jobs that own a stored output also take ``out``, a folder they
replace. The SQL constants beside the jobs state the same results in plain SQL
over the raw tables; the test suite checks each job against them.
"""
