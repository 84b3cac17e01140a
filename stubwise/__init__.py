"""stubwise: analyse large corpora of Python source code as Spark tables.

From a table of scanned source files the library finds libraries, catalogs
their tests and unimplemented functions, builds the import dependency graph,
detects and breaks cycles and produces a dependency-ordered work plan.  It also
rewrites imports in bulk and summarises captured test and tool logs.  Source
code is only parsed, never imported or executed.

Layout:

* ``stubwise.sources``   – table schemas and readers, corpus snapshot, edit
  merge, decoding, and a Python data source that lists a mounted tree.
* ``stubwise.functions`` – column helpers (paths, globs, summaries) and the
  small per-file syntax flattener used inside one Arrow-batched task.
* ``stubwise.operators`` – DataFrame -> DataFrame operators.
* ``stubwise.plans``     – whole jobs and the query functions of
  ``(spark, tables_dir)``.
* ``stubwise.streaming`` – Structured Streaming versions of the incremental
  jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
