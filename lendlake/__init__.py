"""lendlake: Spark jobs for lending and customer-contact data.

The package types raw loan applications, flattens loan-application messages
read from a Kafka topic, loads call records into a table keyed on call_id, and
builds marts, dashboard tables, data-quality reports, streaming aggregates and
models on top of them.  Every step is a lazy ``DataFrame -> DataFrame``
function built from Spark built-ins; only the jobs in :mod:`lendlake.plans`
and :mod:`lendlake.streaming` write outputs.
"""

__version__ = "0.1.0"
