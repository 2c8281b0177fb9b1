"""cargoscope: order-line analytics on Spark.

A DataFrame-in, DataFrame-out library that profiles, cleans and validates a wide
order-line export, builds dashboard aggregates, runs hypothesis tests with effect
sizes, fits least-squares and logistic models with inference and diagnostics, and
evaluates classifiers for late deliveries and loss-making lines.

Sub-packages:
    sources    -- table loading, CSV export and read-back checks
    functions  -- reusable Column expressions and scalar distribution tails
    operators  -- generic DataFrame operators (profiling, cleaning, statistics, models)
    plans      -- the order-line jobs: one function of (spark, data_dir) per result table
    streaming  -- incrementally maintained aggregates over arriving order-line files
"""

__version__ = "0.1.0"
