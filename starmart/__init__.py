"""starmart: a Spark-native star-schema build for daily travel-arrival records.

Raw arrival records, port and country code lists, city demographics and an
airport list go in; three staged tables, an arrivals fact table and four
dimensions come out, together with quality checks, profiles and analytical
queries.  Everything is expressed with DataFrame operations and built-in
column functions so that Catalyst can prune, push down and pipeline the work.

Sub-packages:

* ``functions``  column-level expressions (casts, dates, keys, decoders)
* ``sources``    readers, writers, declared schemas and the code-list loader
* ``operators``  generic DataFrame operators (dedup, ranking, profiles, checks,
                 sketches, size-checked broadcast, forward fill)
* ``plans``      the travel-domain jobs: staging, star, queries, loads
* ``streaming``  Structured Streaming versions of the load and counters
"""

__version__ = "0.1.0"
