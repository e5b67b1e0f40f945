"""tessera: multi-tenant customer analytics on Spark.

Behavioural events and store webhooks become trailing-window counters, account
metrics, feature vectors, value and churn scores and rule-based segments; those
feed campaign audiences, a contextual bandit that picks one action per customer,
reward attribution and reports.  Every operator is a DataFrame (or Structured
Streaming) transformation, so Catalyst plans the work and it scales out with
the cluster.

Layout:
  functions/  column expressions and fixed vocabularies (event types, windows, arms)
  sources/    table readers, versioned tables, the broker decoder, feature hashes
  operators/  DataFrame -> DataFrame operators, one module per domain
  plans/      end-to-end jobs over a folder of tables: ``job(spark, data_dir)``
  streaming/  Structured Streaming versions of the counter, metric and reward jobs
"""

__version__ = "0.1.0"
