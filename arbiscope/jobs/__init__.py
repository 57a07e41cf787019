"""Ready-to-run jobs: each takes a SparkSession and a data root and returns a
DataFrame over the landed tables found there."""
