"""starsift: review analytics on Spark.

Ingest raw business-review exports, profile ratings and text, build
point-in-time rating features, train and evaluate rating, sentiment and
text-versus-stars mismatch models with MLlib, and score reviews in batch
or as they arrive.  Every job is a DataFrame plan; nothing large passes
through the driver.
"""

__version__ = "0.1.0"
