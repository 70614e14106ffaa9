"""mercato: an online shop's data jobs written as Spark DataFrame and SQL operations.

Raw feeds are cleaned into typed core tables, reported on, loaded into a star
schema, kept current from a row-change stream, searched by vector similarity,
turned into nested documents and governed with masking, lineage and quality
records. Every job is a function from DataFrames to DataFrames; reading and
writing happen at the edges (``mercato.sources``) and in the jobs that publish
tables (``mercato.plans``).
"""

__version__ = "0.1.0"
