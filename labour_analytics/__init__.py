"""Labour-force survey analytics on Spark.

Reads survey microdata (Parquet tables or the original delimited files),
decodes province codes, joins canton names and computes rankings,
year-by-category cross-tabulations, shares, labour-market indicators,
data-quality reports and delivery ingestion as plain DataFrame functions.
"""

__version__ = "0.1.0"
