"""DataFrame operators that Spark lacks, or whose naive implementation would process a skewed key in a single task."""
