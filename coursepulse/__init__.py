"""Engagement, text and log analytics for an online-course platform, built on Spark DataFrames.

Subpackages:

* ``sources``   – readers for the platform's raw tables, files and streams.
* ``functions`` – column expressions: business rules, text cleaning, time handling, decoding.
* ``operators`` – reusable DataFrame operators: size-checked joins, ranking, statistics.
* ``plans``     – the batch jobs (popularity, keywords, log reports, exam and trial reports, ...).
* ``models``    – MLlib workflows: regression, classification, clustering and recommendation.
* ``streaming`` – Structured Streaming jobs over the log feed and the view-record topic.
"""

__version__ = "0.1.0"
