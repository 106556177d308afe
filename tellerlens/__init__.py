"""Customer analytics for retail banking on Apache Spark.

Raw customers, accounts and transactions are validated, typed, aggregated, scored and clustered.

- `functions`: column expressions for parsing, date arithmetic and exact monetary arithmetic
- `sources`: table schemas, Parquet directories, CSV files and the catalog namespace
- `operators`: DataFrame transformations
- `models`: behavioural clustering and lapse (churn) risk
- `plans`: batch jobs that read and write tables
- `streaming`: streaming updates to the same tables
- `queries`: predefined queries over a directory of raw Parquet tables
"""
