"""orderflow: checkout and payment correlation on Spark.

Validates checkout and payment events, pairs them by order within an
event-time interval, decides each pair by the payment rules, routes the
result to fulfilment or review and keeps windowed outcome tables, over
batch tables and Structured Streaming alike.
"""

__version__ = "0.1.0"
