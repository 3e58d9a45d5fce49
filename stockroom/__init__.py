"""stockroom: multi-tenant wholesale analytics on Spark.

Stock health, FIFO valuation and turnover, sales trends and rankings, overdue
receivables, client scoring, rule-based insights and dashboards, plus batch and
streaming application of orders and stock changes -- all as DataFrame jobs over
every tenant at once.
"""

__version__ = "0.1.0"
