"""rivulet: batch and streaming data jobs written as plain Spark DataFrame code.

Sub-packages:

* ``sources``   -- readers and writers (parquet tables, text, CSV, JSON, keyed tables).
* ``functions`` -- column-expression builders (tokenising, log parsing, colour maths, money).
* ``operators`` -- reusable DataFrame operators (arg-max with ties, upserts, moments,
  frontier search, size-checked broadcast).
* ``plans``     -- the jobs themselves, one module per domain.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
