"""Household assistance caseload analytics on Spark.

From a case register of any size the library produces eligibility and follow-up worklists,
coverage and gap reports by camp, aid type and cycle, vulnerability profiles, data-quality
audits, status-report merges and streams, anomaly flags, household segments and delivery-delay
predictions. Operators are plain functions from DataFrame to DataFrame (``caseload.operators``);
jobs that read a data folder and run them live in ``caseload.plans`` and ``caseload.streaming``.
"""

__version__ = "0.1.0"
