"""ledgerflow: a Spark-native daily ETL for bank transactions.

Landed transaction, customer and exchange-rate feeds are staged, validated,
converted to US dollars, merged into one fact row per transaction id, and
summarised into daily and monthly marts, reports, data-quality gates and
threshold alerts.  Every step is a DataFrame-to-DataFrame function built from
Spark SQL expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
