"""Jobs that fit models to the statement data, using Spark ML or plain aggregations."""
