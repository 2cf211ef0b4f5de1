"""carelake: hospital and intensive-care analytics on Apache Spark.

The package turns raw clinical extracts (patients, hospital stays, ICD-9
diagnoses, ICU stays, bedside charting) and broker-shaped message tables into
cleaned tables, reports, training sets, models, windowed alerts and serving
tables. Every transformation is a DataFrame -> DataFrame function so the same
code serves batch backfills and Structured Streaming jobs.

Layout:

* ``sources``    readers for raw tables, CSV/text files and message topics
* ``sinks``      Parquet/CSV/TSV writers, catalog tables, message publishing
* ``functions``  column expressions (dates, ages, text tidying, JSON)
* ``operators``  DataFrame operators (cleaning, joins, reports, windows, alerts)
* ``ml``         readmission and length-of-stay models
* ``streaming``  restartable Structured Streaming jobs and loaders
* ``plans``      named jobs that read a table folder and return a DataFrame
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
