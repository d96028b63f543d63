"""Spark jobs for a national company registry.

Raw delimited extracts are loaded into a bronze Parquet layer, validated,
typed and deduplicated into silver tables, and published as gold count
marts.  Beyond the marts, the package carries the registry analyses a data
team runs on the same tables: data-quality reports, company and partner
networks, version merges of later extracts and time series of openings and
closures.  Everything is expressed with the DataFrame API so that Catalyst
plans it; no session is created at import time.
"""

__version__ = "0.1.0"
