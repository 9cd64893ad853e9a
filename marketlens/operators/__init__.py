"""DataFrame-to-DataFrame building blocks; each composes built-in Spark expressions."""
