"""Entry points that run each of the library's jobs and reports on a dataset directory.

Each function takes a SparkSession and the dataset path (see :mod:`shelfwatch.sources.dataset`) and
returns a DataFrame. The dataset is read-only: jobs write to new directories under the shared scratch
directory. Where possible, ``sql/<name>.sql`` provides an equivalent DuckDB query for cross-checking.
"""
