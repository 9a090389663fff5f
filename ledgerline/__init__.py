"""ledgerline: a Spark-native sales data warehouse ETL library.

Stages customer, product and order extracts from CRM, ERP, the order system
and the product master; validates, standardizes and de-duplicates them; keeps
date, customer and product dimensions, a sales fact table and daily
aggregates; and reports on data quality, reconciliation and run health.

Every operator is a DataFrame-to-DataFrame transformation made of built-in
Spark expressions, so Catalyst can prune, push down and plan the whole job.
"""

from ledgerline.context import RunContext, work_root

__all__ = ["RunContext", "work_root"]
