"""Campaign-measurement feature tables on Apache Spark.

Links cookies to people and people to households, combines demographics,
purchases and online ad activity, and computes per-household campaign
features, audits, read-outs, approximate answers, streams and models.
Jobs live in ``adreach.jobs``; the command line is ``python -m adreach``.
"""
