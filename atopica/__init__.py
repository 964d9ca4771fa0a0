"""atopica: allergy-cohort and symptom-exposure analytics on Spark DataFrames.

The package is organised by the kind of work a piece of code does:

- ``sources``   read the raw tables with explicit schemas and parse stored feed payloads;
- ``functions`` Column -> Column expressions (grades, labels, timestamps, text tags, scores);
- ``operators`` DataFrame -> DataFrame building blocks (cleaning, statistics, as-of lookups,
  sampling, clustering, classification);
- ``plans``     the named jobs that read tables from a folder and return a result DataFrame;
- ``streaming`` Structured Streaming versions of the jobs that keep results current.
"""

__version__ = "0.1.0"
