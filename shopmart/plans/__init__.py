"""Jobs over a folder of source tables: builds, loads, history and reports.

Every job function takes the Spark session and the folder holding the source
tables (one Parquet file per table) and returns its result as a DataFrame.
Jobs that store tables write them below a fresh folder under the session's
work root (see ``shopmart.session``).
"""
