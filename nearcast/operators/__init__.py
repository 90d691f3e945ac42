"""General-purpose DataFrame operators that Spark lacks, each designed to handle data skew from hot keys."""
