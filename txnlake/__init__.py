"""txnlake: payment-risk analytics on Spark.

Validates raw payment events, scores them with a per-user velocity rule,
refines them into Bronze, Silver and Gold tables, computes pipeline-health
metrics, and trains and applies classifiers, all as DataFrame, Structured
Streaming and Spark ML jobs.
"""

__version__ = "0.1.0"
