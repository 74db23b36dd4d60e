"""Machine learning models. Features are built with DataFrames and models are fitted with Spark ML."""
