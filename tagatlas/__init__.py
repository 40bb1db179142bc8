"""tagatlas: word counts and per-region tag rankings over text and geotagged photo records.

Every operator is a function from DataFrame to DataFrame built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the scan
and combine partial aggregates before each shuffle.

Modules:

- ``functions``: column expressions (splitting rules, number parsing, URL decoding, labels).
- ``sources``: readers and writers (text lines, photo TSV records, region boxes, count stores, sinks).
- ``operators``: table operators (tokenizing, reverse geocoding, counting, ranking, sketches).
- ``plans``: whole jobs that chain the operators from input tables to written output.
- ``streaming``: the same jobs over continuously arriving files.
"""

__version__ = "0.1.0"
