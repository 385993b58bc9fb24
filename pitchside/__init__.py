"""pitchside: a PySpark library for football-competition ELT and analytics.

Raw JSON snapshots of matches, teams, scorers and standings are kept as one
row per source file in staging tables.  The library flattens them into typed
entity tables, builds a star schema of dimensions and facts, checks it with
declarative data-quality rules, and answers analytics questions over it.
Every operator takes and returns Spark DataFrames; only the readers and
writers in ``pitchside.sources`` and ``pitchside.plans`` touch paths.
"""

from pitchside.session import configure, shared_dir

__all__ = ["configure", "shared_dir"]
