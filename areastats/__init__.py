"""areastats: statistics published by geographic area, as Spark jobs.

The package conforms area fact tables to a gazetteer, attaches each area's
ancestors and qualified name, rolls measures up the hierarchy by their own
rules, computes natural-break classes for maps and keeps a catalog of tables
and variables that can be carried from one year to the next.

Subpackages:

* ``sources``   -- readers and writers (Parquet tables, CSV sheets, catalog documents).
* ``functions`` -- column expressions (codes, names, ids, rule parsing).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- whole jobs over a folder of tables, one function per job.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
