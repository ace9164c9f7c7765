"""txmon: payment-transaction monitoring on Apache Spark.

The package turns payment ledgers (CSV exports and XML wire messages) into
anti-money-laundering outputs: detection-rule alerts, per-account window
analyses, behavioural account profiles, an isolation-forest anomaly scan, a
random-forest account risk score and a formatted monitoring report.

Every operator is a function from DataFrames to a DataFrame and stays lazy;
only sinks and model fitting run Spark actions.

Layout:

- ``txmon.sources``    readers and writers: stored tables, CSV ledger lines,
                       XML wire batches.
- ``txmon.functions``  column helpers: exact money sums, rounding, text
                       formatting, skew-safe ordered windows.
- ``txmon.operators``  the analyses: summaries, rules, windows, features,
                       anomaly forest, risk model, report lines.
- ``txmon.plans``      runnable jobs over a folder of tables.
- ``txmon.streaming``  Structured Streaming versions of the ingest, rule and
                       scoring jobs.
"""

__version__ = "0.1.0"
