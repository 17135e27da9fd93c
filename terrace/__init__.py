"""terrace: layered batch and streaming analytics on Apache Spark.

Landed files flow through four tables: raw (the file as delivered, plus
provenance), base (typed and renamed columns with required fields present),
curated (business rules applied, codes labelled) and enriched (a checked
reporting aggregate). Every step is a DataFrame operator; tables are written
through a stage-then-swap protocol so a failed write never damages the table
it was meant to replace.
"""

__version__ = "0.1.0"
