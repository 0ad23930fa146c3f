"""DataFrame operators that preserve parallelism where the standard Spark idiom would not."""
